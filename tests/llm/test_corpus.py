"""Each corpus operator against a plain Python version, on small made-up
documents with odd rows: nulls, empty and long texts, repeated rows and
columns named like the operators' own."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from adpulse.llm import curriculum, decontamination, line_dedup, passages, quality_rules, simhash

SCHEMA = "doc_id long, text string, source string, row string, doc string, position double"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPACES = " \t\n\x0b\x0c\r"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up_texts():
    """Invented prose with copies, near copies, shared lines and passages."""
    rng = random.Random(7)
    vocabulary = ["the", "of", "Straße", "été", "I#", "run", "über", "a", "word", "x", "и", "tree", "stone", "river", "cloud"]

    def prose(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n"]) for _ in range(n))

    shared, passage = "  This LINE is shared by many texts ", prose(70)
    texts = [prose(rng.choice([1, 4, 30, 120, 400])) for _ in range(30)]
    texts += [t + "\n" + shared + "\n" + prose(5) for t in texts[:8]]
    texts += [prose(20) + passage + prose(k) for k in range(8)]
    texts += ["a " * 130, "a " * 90, "a b " * 60, texts[3], texts[3], texts[4].replace("tree", "stone", 1), None, None, "", " \n\t", prose(3000)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 4}", "own", "own", 1.5) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4, "doc_id")


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_counts(docs, texts):
    got = {r.doc_id: tuple(r)[1:7] for r in quality_rules.judged(docs).collect()}
    for i, text in texts.items():
        own, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        windows = Counter(tuple(own[k:k + 5]) for k in range(len(own) - 4))
        hit = {k + j for k in range(len(own) - 4) if windows[tuple(own[k:k + 5])] > 1 for j in range(5)}
        want = (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit),
                len(own) < 10 or 100 * len(hit) > 20 * len(own))
        assert got[i] == want, i


def test_stop_words_judge_only_long_texts_in_covered_languages(spark):
    """Made-up sentences, repeated between running numbers to reach their length."""
    def long(sentence):
        return " ".join(f"{word} {k}" if k % 3 == 0 else word for k, word in enumerate(sentence.split() * 12))

    texts = {
        "short": ("Harbour lights shine, boats return, fishermen sing, children wave, night falls.", "en", True),
        "punctuated": (long('Boats, (the) harbour: fishermen sing "and," children wave'), "en", True),
        "russian": (long("Рыбаки поют вечером, дети машут руками"), None, True),
        "finnish": (long("Kalastajat laulavat illalla, lapset vilkuttavat"), "fi", True),
        "list": (long("Harbour lights boats fishermen children"), "en-GB", False),
        "unstated": (long("Harbour lights boats fishermen children"), None, False),
    }
    rows = spark.createDataFrame([(k, t, lang) for k, (t, lang, _) in texts.items()], "doc_id string, text string, lang string")
    assert {r.doc_id: r.kept for r in quality_rules.judged(rows).collect()} == {k: kept for k, (_, _, kept) in texts.items()}
    assert {r.doc_id for r in quality_rules.passing(rows).collect()} == {k for k, (_, _, kept) in texts.items() if kept}


def test_shared_lines(docs, texts):
    def key(line):
        return line.strip(SPACES).translate(LOWER)

    holders = {}
    for i, text in texts.items():
        for k in {key(x) for x in (text or "").split("\n")}:
            holders.setdefault(k, []).append(i)
    got = {r.i: (r.n_lines, r.n_dropped, r.kept_text) for r in line_dedup.dedup_lines(docs).select(
        F.col("row.doc_id").alias("i"), "n_lines", "n_dropped", "kept_text").collect()}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert got[i] == (len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept)), i
    assert sum(x[1] for x in got.values()) >= 7


def test_near_duplicates(docs, texts):
    prints = {}
    for i, text in texts.items():
        own = words((text or "").translate(LOWER))
        shingles = [" ".join(own[k:k + 3]) for k in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    kept = simhash.one_of_each_group(docs.withColumn("first_of_group", F.lit(1)).withColumn("doc", F.lit("x")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_dense_near_duplicates_meet_in_one_component():
    """All fingerprints within a few bits of one another, found without error."""
    import numpy as np
    rng = np.random.default_rng(1)
    prints = np.unique(np.array([sum(1 << int(b) for b in rng.choice(12, rng.integers(0, 4), False)) for _ in range(400)]
                                + rng.integers(0, 2 ** 63, 300).tolist(), dtype=np.uint64))
    prints = prints[np.argsort(simhash.gray_rank(prints))]
    want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints)) if int(prints[i] ^ prints[j]).bit_count() <= 2}
    got = [pair for block in simhash.linked_pairs(prints) for pair in zip(*(x.tolist() for x in block))]
    assert len(got) == len(set(got)) and set(got) == want


def test_benchmark_passages(spark, docs, texts):
    def simple(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    long = next(t for t in texts.values() if t and len(simple(t)) > 300)
    items = {1: " ".join(simple(long)[40:62]), 20: "Tree, stone", 3: None, 4: "", 5: "nowhere at all", 11: " ".join(simple(long)[45:55]).upper()}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    windows = {}
    for i, text in items.items():
        own = simple(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[k:k + 10]), set()).add(str(i))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(docs, benchmark).collect()}
    for i, text in texts.items():
        own, hit, found = simple(text), set(), set()
        for window, names in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= names
        assert got[i] == (len(own), len(hit), sorted(found)), i
    clean = decontamination.without_passages(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(texts)


def test_repeated_passages(docs, texts):
    first, got = {}, {r.i: (r.n_words, r.n_removed, r.kept_text) for r in passages.dedup_passages(docs).select(
        F.col("row.doc_id").alias("i"), "n_words", "n_removed", "kept_text").collect()}
    for i, text in texts.items():
        own = words(text)
        gone = set()
        for k in range(len(own) - 49):
            if first.setdefault(tuple(own[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        assert got[i] == (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)), i
    assert sum(x[1] for x in got.values()) > 300


def test_mix_meets_its_targets(docs, texts):
    rows = curriculum.with_positions(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "positions").collect()
    sizes = Counter()
    for r in rows:
        assert r.size == len(words(texts[r.doc_id]))
        sizes[r.source] += r.size
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[k % 3] for k, s in enumerate(names)}
    target, left = {}, set(names)
    while left:
        rest = sum(sizes.values()) - sum(target.values())
        over = [s for s in left if rest * weight[s] / sum(weight[x] for x in left) > 3 * sizes[s]]
        for s in over or left:
            target[s] = 3 * sizes[s] if over else rest * weight[s] / sum(weight[x] for x in left)
        left = left - set(over) if over else set()
    for s in names:
        own = [r for r in rows if r.source == s]
        assert all(r.target == pytest.approx(target[s]) and r.source_size == sizes[s] and len(r.positions) <= 3 for r in own)
        assert abs(sum(r.size * len(r.positions) for r in own) - target[s]) <= max(r.size for r in own)
        assert all(0 <= p <= 1 for r in own for p in r.positions)
    mixed = curriculum.mixed(docs)
    at = [r.position for r in mixed.collect()]
    assert at == sorted(at) and len(at) == sum(len(r.positions) for r in rows)


def test_empty_tables(spark, nothing):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [quality_rules.judged(nothing), line_dedup.without_repeated_lines(nothing), simhash.one_of_each_group(nothing),
               decontamination.without_passages(nothing, benchmark), passages.dedup_passages(nothing), curriculum.mixed(nothing)]
    assert [r.count() for r in results] == [0] * len(results)


def test_null_ids_and_repeated_rows(spark):
    text = "one line that is long enough to count\n" + " ".join(f"w{k}" for k in range(60))
    rows = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text), (9, None)], "doc_id long, text string")
    assert line_dedup.without_repeated_lines(rows).count() == 5
    assert {r.component_id for r in simhash.near_duplicates(rows).where("doc_id = 5").collect()} == {None}
    removed = passages.dedup_passages(rows).select("row.doc_id", "n_removed").collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in removed) == [(0, 0), (0, 0), (5, 68), (5, 68), (9, 0)]
    assert decontamination.contamination(rows, rows.select(F.col("doc_id").alias("item_id"), "text")).where("n_hit > 0").count() == 4


def test_one_id_with_several_texts(spark):
    """Each text of a repeated id loses its own repeated words and no others."""
    passage, other = (" ".join(f"{c}{k}" for k in range(60)) for c in "pq")
    texts = [(1, passage), (2, "before " + passage), (2, other), (2, "short"), (3, other + " after"), (3, "x " * 10 + passage)]
    got = passages.dedup_passages(spark.createDataFrame(texts, "doc_id long, text string")).select("row.doc_id", "kept_text").collect()
    want = [(1, passage), (2, "before"), (2, other), (2, "short"), (3, "after"), (3, " ".join("x" * 10))]
    assert sorted(map(tuple, got)) == sorted(want)


def test_near_duplicate_groups_keep_one_row_though_ids_repeat(spark):
    one, two, three = (" ".join(f"{c}{k}" for k in range(80)) for c in "abc")
    rows = [(1, one, "x"), (1, one, "x"), (5, one, "y"), (5, two, "y"), (5, two, "y"), (5, three, "y"), (None, two, "z"), (7, three, "z")]
    kept = simhash.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, group string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, one, "x"), (5, three, "y"), (None, two, "z")], key=str)


def test_pipeline_from_documents_to_mix(spark, tmp_path):
    """Made-up documents, each of which one stage must treat."""
    draw = random.Random(3)
    vocabulary = ["the", "of", "and", "to", "in", "is"] * 20 + ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(800)]

    def prose(n):
        return " ".join(draw.choices(vocabulary, k=n))

    footer, passage, long = "Read more of our stories on the front page", prose(30), prose(400)
    texts = {i: prose(150) + "\n" + footer for i in range(10)}
    texts |= {20: long, 21: long, 22: "buy now " * 60, 23: prose(80) + " " + passage + " " + prose(80), 24: None}
    spark.createDataFrame([(i, t, "web") for i, t in texts.items()], "doc_id long, text string, source string") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*range(10), 20, 23}
    assert all((footer in text) == (i == 9) for i, text in found.items())
    assert all(passage not in text for text in found.values())


def test_digest_of_kept_text_is_plain_sha256(docs):
    row = passages.dedup_passages(docs).select("kept_text", F.sha2("kept_text", 256).alias("h")).first()
    assert row.h == hashlib.sha256(row.kept_text.encode()).hexdigest()
