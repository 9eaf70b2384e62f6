"""Quality rules: a table of thresholds compiled into one projection.

Every metric is an expression over the text, every rule a row
``(name, metric, least, most)``; ``judged`` turns the table into one select
without user functions. A null or empty text has no words and fails.

A share of stop words says something only about texts of ``JUDGED_WORDS`` words
and more, in a language that ``STOP_WORDS`` covers. The language is taken from
the column ``lang`` if the table has one, and any text that is mostly in
another script than Latin counts as not covered. Other texts have a null share,
which breaks no rule.

Repeated rows are judged one by one, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import SPACES, bind, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Trimmed from both ends of a word before it is looked up.
PUNCTUATION = ".,;:!?\"'()[]{}<>*_-/…“”„‘’‚«»‹›¡¿–—"

#: Frequent function words by language code.
STOP_WORDS = {
    "en": "the of and to in a is that for it on with as was are by this at be from or an have not you he she they we his her but which",
    "de": "der die das und zu den von mit ist des für im ein eine nicht auf in dem sich es er sie als auch an aus wie oder wird bei war",
    "fr": "le la les de et un une du en que est pour dans des il elle qui ne pas au sur par plus avec ce se sont ou nous vous",
    "es": "el los las y por para con del se al no la de que en un una es su lo como más o pero sus le ha",
    "it": "il lo la gli di che e è un una per non in con del della dei sono da si al le i anche come nel alla",
    "pt": "o a os as de que e do da em um uma para com não por mais se na no dos ao como foi é são",
    "nl": "de het een en van in is dat op te zijn met voor niet die aan er om ook als bij door maar naar",
    "sv": "och att det som en på är av för med till den har inte ett om jag de var i men",
    "da": "og at det som en på er af for med til den har ikke et om jeg de var i men",
    "no": "og at det som en på er av for med til den har ikke et om jeg de var i men",
    "pl": "i w na z do się nie to że jest o jak po ale za od przez dla są był",
}
ALL_STOP_WORDS = tuple(sorted({w for words in STOP_WORDS.values() for w in words.split()}))
#: Fewest words to judge by stop words: with fewer, the least share asks for less than one.
JUDGED_WORDS = 50
_OTHER_SCRIPT = r"[\p{L}\p{M}&&[^\p{IsLatin}\p{IsInherited}]]+"


class Rule(NamedTuple):
    """A text passes when ``least <= metric <= most``; None leaves a side open,
    and a null metric breaks no rule."""

    name: str
    metric: str
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    Rule("too_few_words", "n_words", least=10),
    Rule("repeated_passages", "repeat_share", most=0.20),
)

RULES = (
    Rule("odd_word_length", "word_length", least=2, most=20),
    Rule("many_symbols", "symbol_share", most=0.10),
    Rule("shouting", "capital_share", most=0.40),
    Rule("no_running_text", "stop_share", least=0.02),
    Rule("repeated_lines", "dup_line_share", most=0.50),
)


def _repeat_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more.

    Windows are compared by 64-bit hash. Sorting (hash, position) pairs
    brings equal windows together, so a text costs n log n at any length.
    """
    windows = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))

    def covered(order: Column) -> Column:
        twice = F.filter(order, lambda x, k: F.get(order, k - 1)["h"].eqNullSafe(x["h"]) | F.get(order, k + 1)["h"].eqNullSafe(x["h"]))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        end = F.aggregate(
            starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")))
        return end["n"]

    def count(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), bind(pairs, covered)).otherwise(F.lit(0))

    return F.coalesce(bind(windows, count), F.lit(0))


def _covered(docs: DataFrame) -> Column:
    """Whether the stop words cover a document's stated language, if it has one."""
    if "lang" not in docs.columns:
        return F.lit(True)
    code = F.lower(F.regexp_extract(docs["lang"].cast("string"), "^[A-Za-z]*", 0))
    return F.coalesce((code == "") | code.isin(*STOP_WORDS), F.lit(True))


def text_metrics(text: Column, covered: Column) -> Column:
    """A struct of counts and ratios of one text. ``covered``: whether stop
    words can be expected in its language."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)

    def chars_in(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            chars_in(f"[{SYMBOLS}]+").cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            chars_in("[A-Z]+").cast("long").alias("n_capitals"),
            chars_in(_OTHER_SCRIPT).cast("long").alias("n_other_script"),
            F.size(F.filter(words, lambda w: F.btrim(F.lower(w), F.lit(PUNCTUATION)).isin(*ALL_STOP_WORDS))).cast("long").alias("n_stop_words"))

    def with_ratios(c: Column) -> Column:
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        judged_by_stops = covered & (c["n_words"] >= JUDGED_WORDS) & (2 * c["n_other_script"] <= c["word_chars"])
        return F.struct(
            *[c[n].alias(n) for n in names],
            ratio(c["word_chars"], c["n_words"]).alias("word_length"),
            ratio(c["n_symbols"], c["word_chars"]).alias("symbol_share"),
            ratio(c["n_capitals"], c["word_chars"]).alias("capital_share"),
            F.when(judged_by_stops, c["n_stop_words"] / c["n_words"]).alias("stop_share"),
            ratio(c["n_dup_lines"], c["n_lines"]).alias("dup_line_share"),
            ratio(c["n_repeat_words"], c["n_words"]).alias("repeat_share"))

    return bind(bind(words_of(text), counts), with_ratios)


def broken(metrics: Column, rules: Sequence[Rule]) -> Column:
    """Whether any rule of the table is broken."""
    tests = [metrics[r.metric] < r.least for r in rules if r.least is not None]
    tests += [metrics[r.metric] > r.most for r in rules if r.most is not None]
    return reduce(lambda a, b: a | F.coalesce(b, F.lit(False)), tests, F.lit(False))


def judged(docs: DataFrame, rules: Sequence[Rule] = RULES, base: Sequence[Rule] = BASE_RULES) -> DataFrame:
    """One row per document: its id, counts, and whether it stays."""
    def verdict(m: Column) -> Column:
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return F.struct(*[m[n].alias(n) for n in names], broken(m, base).alias("base_failed"),
                        (~broken(m, [*base, *rules])).alias("kept"))

    return docs.select("doc_id", bind(text_metrics(docs["text"], _covered(docs)), verdict).alias("v")).select("doc_id", "v.*")


def passing(docs: DataFrame, rules: Sequence[Rule] = RULES, base: Sequence[Rule] = BASE_RULES) -> DataFrame:
    """The documents that break no rule, with all their columns."""
    return docs.where(bind(text_metrics(docs["text"], _covered(docs)), lambda m: ~broken(m, [*base, *rules])))
