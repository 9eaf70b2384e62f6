"""A quality classifier trained on weak labels.

Heuristic labellers vote good, bad or nothing on every document.
Expectation-maximisation over the counts of vote patterns estimates how
accurate each labeller is and gives every pattern a posterior. Posteriors are
the targets of a linear scorer over hashed word features, fitted on about
``TRAIN_DOCS`` texts chosen by hash, each counted once; all documents are scored.

Only pattern counts (at most 3 to the number of labellers) and the training
features reach the driver. A null or empty text gets votes and a score like
any other short text. Equal texts get equal scores. An empty table gives an
empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.quality_rules import ALL_STOP_WORDS, SYMBOLS

TRAIN_DOCS = 10_000
BUCKETS = 1 << 14
THRESHOLD = 0.5
#: Word scores kept from batch to batch.
KNOWN_WORDS = 500_000
GOOD, BAD, NOTHING = 1, 0, 2

_STOP = {w.encode() for w in ALL_STOP_WORDS} | {w.capitalize().encode() for w in ALL_STOP_WORDS}
_SYMBOLS, _CAPITALS = SYMBOLS.encode(), bytes(range(65, 91))
_SHAPE = bytes.maketrans(bytes(range(48, 58)) + _CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256)),
                         b"0" * 10 + b"A" * 26 + b"a" * 154)


def _band(value: float, bad_below: float, good_from: float) -> int:
    return BAD if value < bad_below else GOOD if value >= good_from else NOTHING


def _few_symbols(text: bytes, words: list[bytes]) -> int:
    return _band(-(len(text) - len(text.translate(None, _SYMBOLS))) / (len(text) + 1), -0.05, -0.002)


def _few_capitals(text: bytes, words: list[bytes]) -> int:
    return _band(-(len(text) - len(text.translate(None, _CAPITALS))) / (len(text) + 1), -0.3, -0.08)


def _function_words(text: bytes, words: list[bytes]) -> int:
    return NOTHING if len(words) < 20 else _band(sum(map(_STOP.__contains__, words)) / len(words), 0.03, 0.1)


def _varied_words(text: bytes, words: list[bytes]) -> int:
    """Distinct words against their usual number, which grows like a power."""
    return NOTHING if len(words) < 20 else _band(len(set(words)) / len(words) ** 0.9, 0.35, 0.7)


def _no_stutter(text: bytes, words: list[bytes]) -> int:
    return NOTHING if len(words) < 20 else _band(-sum(map(bytes.__eq__, words, words[1:])) / len(words), -0.1, -0.02)


def _varied_lines(text: bytes, words: list[bytes]) -> int:
    lines = text.split(b"\n")
    return NOTHING if len(lines) < 4 else _band(len(set(lines)) / len(lines), 0.6, 0.9)


def _enough_words(text: bytes, words: list[bytes]) -> int:
    return _band(len(words), 1, 50)


LABELLERS: tuple[Callable[[bytes, list[bytes]], int], ...] = (
    _few_symbols, _few_capitals, _function_words, _varied_words, _no_stutter, _varied_lines, _enough_words)


def votes(text: bytes, words: list[bytes]) -> str:
    return "".join(str(label(text, words)) for label in LABELLERS)


def posteriors(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """The probability of good for each vote pattern, by EM. Each labeller has
    its own chances of each vote for good and for bad texts."""
    if not patterns:
        return {}
    cast = np.array([[int(v) for v in p] for p in patterns])
    weight = np.array(list(patterns.values()), float)
    good = ((cast == GOOD).sum(1) + 1) / ((cast != NOTHING).sum(1) + 2)
    good = np.where((cast == BAD).any(1), np.minimum(good, 0.3), good)
    for _ in range(rounds):
        log = []
        for belief in (1 - good, good):
            own = weight * belief
            chance = np.stack([np.bincount(c, own, 3) + 0.5 for c in cast.T])
            chance /= chance.sum(1, keepdims=True)
            log.append(np.log(own.sum() + 1) + np.log(chance[np.arange(cast.shape[1]), cast]).sum(1))
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -500, 500)))
    return dict(zip(patterns, good.tolist()))


def _bucket(feature: bytes) -> int:
    return zlib.crc32(feature) % BUCKETS


def word_features(word: bytes) -> tuple[int, int, int]:
    """The word, its ending, and the kinds of its first and last characters."""
    shape = word.translate(_SHAPE)
    return _bucket(b"w" + word), _bucket(b"e" + word[-3:]), _bucket(b"s" + shape[:2] + shape[-3:])


class _Features(dict):
    """Features of words already seen."""

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        self[word] = found = word_features(word)
        return found


def _text_features(text: bytes, words: list[bytes]) -> list[int]:
    """Features of the whole text: its length, variety and repeats by band."""
    n = max(1, len(words))
    return [_bucket(b"n%d" % n.bit_length()), _bucket(b"v%d" % (10 * len(set(words)) / n ** 0.9)),
            _bucket(b"r%d" % (20 * sum(map(bytes.__eq__, words, words[1:])) / n))]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[bytes, list[bytes]]]:
    for text in batch["text"]:
        text = text.as_py() or b""
        yield text, text.split()


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([votes(*t) for t in _texts(batch)], pa.string())], ["votes"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Votes, and the distinct features with their shares of the text."""
    for batch in batches:
        known, out = _Features(), []
        for text, words in _texts(batch):
            counts = np.bincount([b for w in words for b in known[w]] or [0], minlength=BUCKETS) / max(1, len(words))
            np.add.at(counts, _text_features(text, words), 1)
            used = np.flatnonzero(counts)
            out.append((votes(text, words), used.astype("<i4").tobytes(), counts[used].astype("<f4").tobytes()))
        columns = list(zip(*out)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())],
                                         ["votes", "buckets", "shares"])


def fit(examples: list[tuple[bytes, bytes]], target: np.ndarray, rounds: int = 200, rate: float = 0.5, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft targets by adaptive gradient steps. The last
    weight is the constant."""
    weights = np.zeros(BUCKETS + 1)
    if not examples:
        return weights
    parts = [np.frombuffer(b, "<i4") for b, _ in examples]
    row = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    column, share = np.concatenate(parts), np.concatenate([np.frombuffer(s, "<f4") for _, s in examples]).astype(float)
    seen = np.full(BUCKETS + 1, 1e-8)
    for _ in range(rounds):
        score = np.bincount(row, share * weights[column], len(parts)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target
        slope = np.append(np.bincount(column, share * error[row], BUCKETS), error.sum()) / len(parts) + decay * weights
        seen += slope ** 2
        weights -= rate * slope / np.sqrt(seen)
    return weights


def _score(weights: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plain = weights.tolist()

    class Scores(dict):
        def __missing__(self, word: bytes) -> float:
            a, b, c = word_features(word)
            self[word] = score = plain[a] + plain[b] + plain[c]
            return score

    known = Scores()
    for batch in batches:
        scores = []
        if len(known) > KNOWN_WORDS:
            known.clear()
        for text, words in _texts(batch):
            total = sum(map(known.__getitem__, words)) / max(1, len(words)) + weights[_text_features(text, words)].sum() + weights[-1]
            scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])


def scored(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, its ``score`` between 0 and 1, and
    whether it is good enough to keep."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counted = texts.select("text").mapInArrow(_vote, "votes string").groupBy("votes").count().collect()
    patterns = posteriors({r["votes"]: r["count"] for r in sorted(counted)})
    total = max(1, sum(r["count"] for r in counted))
    chosen = F.pmod(F.xxhash64("text", F.lit("train")), F.lit(total)) < TRAIN_DOCS
    examples = sorted(texts.where(chosen).select("text").mapInArrow(_examples, "votes string, buckets binary, shares binary")
                      .distinct().collect())
    weights = fit([(r["buckets"], r["shares"]) for r in examples], np.array([patterns[r["votes"]] for r in examples]))
    return texts.mapInArrow(lambda batches: _score(weights, batches), "doc_id long, score double") \
        .withColumn("kept", F.col("score") >= THRESHOLD)
