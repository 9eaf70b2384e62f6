"""Classifier, licences, surrogates and web-archive revisits on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adpulse.llm import licence_texts, licences, revisits, surrogates, weak_labels
from adpulse.llm.licence_texts import MIT
from tests.conftest import data_folder


def test_classifier_agrees_with_held_out_labels(spark):
    """The labels are never used for training."""
    folder = data_folder("sf0.01")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    rows = weak_labels.scored(docs).join(labels, "doc_id").select("kept", "quality").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.93 * len(good) and sum(bad) <= 0.1 * len(bad)


def test_classifier_takes_odd_rows(spark):
    rows = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "a word " * 5000)], "doc_id long, text string")
    assert weak_labels.scored(rows).count() == 4
    assert weak_labels.scored(rows.where("doc_id = 7")).count() == 0


def test_licences_match_in_other_spellings(spark):
    other = "Copyright (c) 2020 Somebody\n\n" + MIT.upper().replace("SUBLICENSE", "SUB-LICENCE").replace("\n", "  \r\n")
    rows = spark.createDataFrame([(1, other), (2, "My text.\nReleased under the MIT licence!\n"), (3, MIT[:-9]), (4, None), (5, ""), (6, "...")],
                                 "doc_id long, text string")
    found = licences.scan(rows, licences.known_licences(spark)).select("doc_id", "line", "licence").collect()
    assert sorted(map(tuple, found)) == [(1, 0, "MIT"), (2, 2, "MIT")]


def test_whole_licences_and_notices_in_any_wording(spark):
    files = {p.stem: p.read_text() for p in (Path(licence_texts.__file__).parent / "licence_files").glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(files)
    whole = files | {"BSD-3-Clause": "Copyright (c) 2021, Somebody\nAll rights reserved.\n\n" + licence_texts.BSD_3}
    lines = {
        "This project is licensed under the MIT License": "MIT", "# Licensed under the Apache License, Version 2.0 (the \"License\");": "Apache-2.0",
        "The source code is released under the terms of the GNU GPL v3 or later.": "GPL-3.0", "SPDX-License-Identifier: MPL-2.0": "MPL-2.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "All rights reserved.": "All-rights-reserved", "Copyright (c) 2020 Somebody. All rights reserved.": "All-rights-reserved",
        "House rules: no smoking": "House-1", "This project is not licensed under the MIT License": None, "All rights matter.": None,
    }
    rows = [(name, text) for name, text in whole.items()] + [(line, "Some text.\n" + line) for line in lines]
    more = spark.createDataFrame([("House-1", "House rules - no smoking!")], "licence string, text string")
    found = licences.scan(spark.createDataFrame(rows, "doc_id string, text string"), licences.known_licences(spark, more)).collect()
    assert {r.doc_id: r.licence for r in found if r.line == 0} == {name: name for name in whole}
    assert {r.doc_id: r.licence for r in found if r.line == 2 and r.doc_id in lines} == {k: v for k, v in lines.items() if v}


@pytest.fixture(scope="module")
def personal(spark):
    """Invented people, addresses and numbers."""
    return spark.createDataFrame([
        (1, "Anna Smith wrote to bob.7@mail.example.com from 10.1.2.3, phone +1 (017) 555-7713.", "x"),
        (2, "Call +1 017 555 7713 or ask Anna Smith, John Smith and Ольга Петрова!", "x"),
        (3, 'token = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b" and 4111 1111 1111 1111', "x"),
        (4, "Version 2.0 of 12 chapters, nothing personal.", "x"), (5, None, "x"), (6, "", "x"), (None, "10.1.2.3", "x"), (None, "10.1.2.3", "x"),
    ], "doc_id long, text string, changes string")


def test_surrogates_are_consistent_and_keep_the_format(personal):
    result = surrogates.pseudonymised(personal, "k")
    assert result.columns == [*personal.columns, "n_replaced"]
    new = {r.doc_id: r.text for r in result.collect()}
    assert new[4] == "Version 2.0 of 12 chapters, nothing personal." and new[5] is None and new[6] == ""
    for text in filter(None, new.values()):
        assert not re.search(r"Smith|Петрова|bob\.7|10\.1\.2\.3|555.7713|9233a8ec|4111 1111", text)
    name = re.match(r"(\w+ \w+) wrote to \S+@\S+ from (\S+), phone (\+\d \(\d{3}\) \d{3}-\d{4})\.", new[1])
    assert name[1].split()[0] in surrogates.FEMALE_LATIN and name[2] == new[None]
    phone, anna, john, olga = re.match(r"Call (\+\d \d{3} \d{3} \d{4}) or ask (\w+ \w+), (\w+ \w+) and (\w+ \w+)!", new[2]).groups()
    assert re.sub(r"\D", "", phone) == re.sub(r"\D", "", name[3]) and anna == name[1] != john
    assert john.split()[0] in surrogates.MALE_LATIN and olga.split()[0] in surrogates.FEMALE_CYRILLIC
    assert re.fullmatch(r'token = "[0-9a-f]{40}" and \d{4} \d{4} \d{4} \d{4}', new[3])


def test_people_and_phones_in_common_forms_are_replaced(spark):
    """Invented people and numbers."""
    found = ["Robert Miller", "Emily Clark", "Jean-Pierre O'Neil", "Robert J. McDonald", "Anna Maria Schmidt", "Ludwig van der Berg", "(555) 123-4567",
             "555-123-4567", "030 1234 5678", "0170/1234567", "01 23 45 67 89", "612 345 678"]
    kept = ["01.02.2024 13:00", "2024-01-02 03:04", "Annabelle Street", "3.0123456789", "612 345 678 people", "Version 10.2"]
    rows = [(k, f"Yesterday {x} came, tel. {x}!") for k, x in enumerate(found)] + [(100 + k, f"On {x}.") for k, x in enumerate(kept)]
    new = {r.doc_id: r.text for r in surrogates.pseudonymised(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    for k, x in enumerate(found):
        assert not new[k].endswith(f"{x}!") and new[k].startswith("Yesterday ") and (x[0] == "6" or x not in new[k]), new[k]
    assert new[0].split()[1] in surrogates.MALE_LATIN and new[1].split()[1] in surrogates.FEMALE_LATIN
    assert [new[100 + k] for k in range(len(kept))] == [f"On {x}." for x in kept]


def test_colliding_surrogates_are_drawn_again(spark):
    """Two thousand made-up numbers share ten thousand surrogates, none of
    which may be another entity."""
    entities = spark.range(1000, 3000).select(F.lit("card").alias("kind"), F.col("id").cast("string").alias("plain"))
    rows = surrogates.assign(entities, "k").collect()
    given = {r.surrogate for r in rows}
    assert len(rows) == len(given) == 2000 and not given & {r.plain for r in rows}


def test_revisits_take_the_latest_earlier_response(spark):
    """Invented fetches; minutes count from one noon."""
    def record(name, kind, url, minute, etag, headers):
        time = None if minute is None else dt.datetime(2025, 6, 1, 12) + dt.timedelta(minutes=minute)
        return name, kind, url, time, etag, None, None, headers

    rows = spark.createDataFrame([
        record("a", "response", "http://www.Site.example/p/?utm_source=x&b=2&a=1#top", 0, '"1"', [("Content-Length", "5"), ("Age", "1")]),
        record("b", "response", "https://site.example/p?a=1&b=2", 90, '"2"', [("Content-Length", "7"), ("Age", "2")]),
        record("c", "response", "https://site.example/p?a=1&b=2", 100, '"3"', None),
        record("r1", "revisit", "site.example/p/?b=2&a=1", 30, 'W/"1"', [("age", "9"), ("content-length", "0")]),
        record("r2", "revisit", "site.example/p?a=1&b=2", 100, '"2"', None),
        record("r3", "revisit", "site.example/p?a=1&b=2", 500, '"2"', None),
        record("r4", "revisit", "site.example/p?a=1&b=2", 0, '"1"', None),
        record("r5", "revisit", None, 30, None, None), record("r6", "revisit", "site.example/p?a=1&b=2", None, None, None),
    ], "record_id string, kind string, url string, time timestamp, etag string, last_modified string, digest string, "
       "headers array<struct<name:string,value:string>>")
    got = {r.record_id: (r.status, r.payload_record_id, r.headers and [tuple(h) for h in r.headers]) for r in revisits.resolve(rows).collect()}
    assert got == {
        "r1": ("resolved", "a", [("Content-Length", "5"), ("age", "9")]), "r2": ("resolved", "b", [("Content-Length", "7"), ("Age", "2")]),
        "r3": ("changed", None, None), "r4": ("missing", None, None), "r5": ("missing", None, None), "r6": ("missing", None, None)}
    assert revisits.resolve(rows.where("false")).count() == 0
