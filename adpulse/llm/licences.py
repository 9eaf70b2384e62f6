"""Finding known licences by the digest of their canonical text.

A text is made canonical by lowering its case, dropping copyright lines,
turning punctuation into single spaces and choosing one of several equivalent
spellings. Its digest is then joined with the digests of known licences. Whole
documents are looked up, and each line of a document as a notice of its own.
Notices are reduced to "licensed under" and the licence's name, whatever they
call the work and wherever they send the reader for details. Rights notices
("All rights reserved") are matches of their own, also behind a copyright, and
do not count as part of a whole text.

Null texts and texts without letters or digits match nothing. Equal rows give
equal matches, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.licence_texts import RIGHTS, known_texts
from adpulse.llm.words import bind

# Spellings that count as equal; the second one is used.
EQUIVALENT = (
    ("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"), ("sub license", "sublicense"),
    ("sublicence", "sublicense"), ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("artefact", "artifact"),
    ("authorisation", "authorization"), ("authorised", "authorized"), ("favour", "favor"), ("fulfil", "fulfill"),
    ("initialise", "initialize"), ("judgement", "judgment"), ("labelling", "labeling"), ("merchantibility", "merchantability"),
    ("modelling", "modeling"), ("non infringement", "noninfringement"), ("organisation", "organization"), ("per cent", "percent"),
    ("programme", "program"), ("recognise", "recognize"), ("utilisation", "utilization"), ("whilst", "while"), ("wilful", "willful"),
    ("https", "http"),
)
_WORK = ("project|work|software|program|library|code|source|package|repository|module|file|files|document|documentation|article|text|content|"
         "contents|page|site|website|data|dataset|material|book|image|photo|plugin|tool|framework|app|application")
_NOTICE_START = (rf"^(?:(?:(?:this|the|all|our|these) )?(?:(?:{_WORK}) ){{1,2}}(?:is |are ))?(?:free software )?"
                 r"(?:licensed|released|distributed|available|made available|provided|published|shared) under (?:the )?(?:terms of )?(?:the |an? )?"
                 r"|^(?:spdx )?license identifier |^license (?=[a-z0-9]+ [0-9]|mit$|isc$|zlib$|unlicense$)")
_NOTICE_END = (r" (?:see (?:the )?(?:license|copying)(?: file| md| txt)* for (?:more |the )?(?:details|information|full license text)"
               r"|the license(?: you may not use this file except in compliance with the license)?)$")
#: Longer texts are no notices.
_NOTICE_CHARS = 250
_COPYRIGHT = r"\bcopyright (\(c\)|©|\d{4})|^\W*(\(c\)|©)"
# White space, punctuation and symbols of ASCII, Latin-1, the general blocks and CJK.
_PUNCTUATION = r"[\x00-\x2F\x3A-\x60\x7B-\xBF\u2000-\u206F\u20A0-\u2BFF\u3000-\u303F]+"
#: Choosing the other spelling never shortens a text by more than this.
_SHRINKS = 1.5


def _plain_lines(text: Column) -> Column:
    """The lines in lower case with single spaces. Of copyright lines only a
    rights notice is left."""
    rights = "|".join(map(str.lower, RIGHTS))

    def plain(line: Column) -> Column:
        marked = line.contains("copyright") | line.contains("(c)") | line.contains("©")
        return F.when(marked & line.rlike(_COPYRIGHT), F.regexp_extract(line, rights, 0)).otherwise(F.trim(F.regexp_replace(line, _PUNCTUATION, " ")))

    return F.transform(F.split(F.lower(text), "\n"), plain)


def _joined(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: ~line.isin("", *map(str.lower, RIGHTS))), " ")


def _notice(plain: Column) -> Column:
    short = F.regexp_replace(F.regexp_replace(plain, _NOTICE_START, "licensed under "), _NOTICE_END, "")
    return F.when((F.length(plain) <= _NOTICE_CHARS) & (plain.contains("under ") | plain.contains("license ")), short).otherwise(plain)


def _digest(plain: Column) -> Column:
    padded = F.concat(F.lit(" "), plain, F.lit(" "))
    for other, chosen in EQUIVALENT:
        padded = F.replace(padded, F.lit(f" {other} "), F.lit(f" {chosen} "))
    return bind(F.trim(padded), lambda x: F.sha2(_notice(x), 256))


def known_licences(spark: SparkSession, more: DataFrame | None = None) -> DataFrame:
    """``digest``, ``length`` and ``licence`` of the known texts and notices,
    and of those in ``more``: a table with the columns ``licence`` and ``text``."""
    texts = spark.createDataFrame(known_texts(), "licence string, text string")
    if more is not None:
        texts = texts.unionByName(more.select("licence", "text"))
    plain = bind(_plain_lines(F.btrim("text")), lambda lines: F.when(F.size(lines) > 1, _joined(lines)).otherwise(lines[0]))
    return texts.select("licence", plain.alias("plain")).where("plain != ''") \
        .groupBy(_digest(F.col("plain")).alias("digest")).agg(F.min("licence").alias("licence"), F.max(F.length("plain")).alias("length"))


def scan(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """One row per match: ``doc_id``, ``line`` (from 1; 0 is the whole text),
    ``licence`` and ``digest``. Texts far longer than any licence are not
    hashed."""
    longest = licences.agg(F.max("length")).first()[0] or 0

    def digest(plain: Column) -> Column:
        return F.when((plain != "") & (F.length(plain) <= longest * _SHRINKS), _digest(plain))

    units = bind(_plain_lines(F.col("text")), lambda lines: F.transform(F.when(F.size(lines) > 1, F.concat(F.array(_joined(lines)), lines))
                                                                       .otherwise(lines), digest))
    return docs.select("doc_id", F.posexplode(units).alias("line", "digest")).where("digest is not null") \
        .join(F.broadcast(licences.select("digest", "licence")), "digest").select("doc_id", "line", "licence", "digest")
