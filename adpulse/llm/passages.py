"""Removing long passages that an earlier document already has.

Every window of ``WINDOW`` consecutive words that also starts in a document
with a smaller id is removed; overlapping windows remove each word once.

Texts are recompressed in rounds: runs of one symbol and pairs of a left and
a right symbol get a name, the hash of what they are made of. Names are
therefore global without a dictionary, and because a name depends only on
nearby words, equal windows are cut alike away from their ends. The smallest
name inside a window is its anchor, so equal windows have equal anchors at
equal places, and consecutive windows mostly share one.

Only anchors are compared between documents. An anchor's ``key`` hashes the
words around it that all its windows have, its ``context`` the words of all
its windows together. Where a whole context occurred earlier, all its windows
go. The first documents with each context of a shared key are compared window
by window. Context and window digests have 128 bits.

A null text has no words and a null id is smaller than all others. Rows with
equal ids do not count as earlier than one another; their texts are told apart
by hash. Texts shorter than a window stay whole, and an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import doc_key
from adpulse.session import fresh_dir

WINDOW = 50
#: Longest symbol, in words, after each round.
ROUNDS = (2, 4)
#: Words from either end of a window within which cuts depend on words
#: outside it: for each round, a run with its neighbour and then a pair.
MARGIN = sum((most + before) + most for most, before in zip(ROUNDS, (1, *ROUNDS)))
#: Texts are put together to about this many words for each numpy pass.
CHUNK_WORDS = 1 << 19
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class _Names(dict):
    """Word names, hashed once each."""

    def __missing__(self, word: bytes) -> int:
        self[word] = name = xxhash.xxh64_intdigest(word)
        return name


def _name(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + np.asarray(b, np.uint64) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(29)
    return x * np.uint64(0x9E3779B97F4A7C15)


def _compress(names: np.ndarray, lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: short runs first, then pairs."""
    start = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    count = np.diff(np.append(start, len(names)))
    whole = (count == 1) | (count * lengths[start] > most)
    size = np.where(whole, 1, count)
    first = np.ones(len(names), bool)
    first[np.flatnonzero(np.repeat(~whole, count))] = False
    first[start] = True
    named = np.where(size > 1, _name(names[start], size), names[start])
    names = names.copy()
    names[start] = named
    lengths = lengths.copy()
    lengths[start] *= size
    names, lengths = names[first], lengths[first]

    left = (names >> np.uint64(17) & np.uint64(1)).astype(bool)
    pair = np.flatnonzero(left[:-1] & ~left[1:] & (lengths[:-1] + lengths[1:] <= most))
    names[pair] = _name(names[pair], names[pair + 1])
    lengths[pair] += lengths[pair + 1]
    keep = np.ones(len(names), bool)
    keep[pair + 1] = False
    return names[keep], lengths[keep]


class Digests:
    """Digests of any stretch of a word sequence, from running sums."""

    def __init__(self, names: np.ndarray):
        self.sums, self.inverse = [], []
        for base in BASES:
            power = np.cumprod(np.append(np.uint64(1), np.full(len(names), base, np.uint64)))
            self.sums.append(np.append(np.uint64(0), np.cumsum(names * power[:-1])))
            self.inverse.append(np.cumprod(np.append(np.uint64(1), np.full(len(names), pow(base, -1, 1 << 64), np.uint64))))

    def of(self, start: np.ndarray, end: np.ndarray, which: int) -> np.ndarray:
        return ((self.sums[which][end] - self.sums[which][start]) * self.inverse[which][start]).view(np.int64)


def anchors(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of the sequence, the start of its anchor; and the names
    that were compared."""
    symbols, lengths = names, np.ones(len(names), np.int64)
    for most in ROUNDS:
        symbols, lengths = _compress(symbols, lengths, most)
    value = np.full(len(names), ~np.uint64(0))
    value[np.cumsum(lengths) - lengths] = symbols
    windows = len(names) - WINDOW + 1
    best, place = value[MARGIN:MARGIN + windows].copy(), np.arange(MARGIN, MARGIN + windows)
    for step in range(1, WINDOW - 2 * MARGIN - ROUNDS[-1] + 1):
        own = value[MARGIN + step:MARGIN + step + windows]
        less = own < best
        best[less] = own[less]
        place[less] = np.flatnonzero(less) + MARGIN + step
    return place, value


def _chunks(batches: Iterator[pa.RecordBatch], *others: str) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """(rows, start of each text, word names), a bounded number of words at a
    time. A word that occurs nowhere else follows each text."""
    for batch in batches:
        known, rows, texts, size = _Names(), [], [], 0
        for row in zip(*(batch[c].to_pylist() for c in ("doc", *others)), batch["text"]):
            words = (row[-1].as_py() or b"").split()
            if len(words) < WINDOW:
                continue
            rows.append(row[:-1])
            texts.append(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)))
            size += len(words)
            if size >= CHUNK_WORDS:
                yield _joined(rows, texts)
                rows, texts, size = [], [], 0
        if rows:
            yield _joined(rows, texts)


def _joined(rows: list, texts: list[np.ndarray]) -> tuple[list, np.ndarray, np.ndarray]:
    starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
    ends = _name(np.arange(len(texts), dtype=np.uint64), len(texts))
    return rows, starts, np.concatenate([x for t, e in zip(texts, ends) for x in (t, [e])])


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, starts, names in _chunks(batches, "digest"):
        place, _ = anchors(names)
        first = np.arange(len(place))
        text = np.searchsorted(starts, first, side="right") - 1
        inside = first + WINDOW < starts[text + 1]
        new = inside & np.append(True, (place[1:] != place[:-1]) | ~inside[:-1])
        low = np.flatnonzero(new)
        count = np.add.reduceat(inside, low) if len(low) else low
        at, digests = place[low], Digests(names)
        doc, digest = np.array(rows, np.int64)[text[low]].T
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(digest), pa.array(digests.of(at - MARGIN, at + MARGIN + ROUNDS[-1], 0)),
             pa.array(digests.of(low, low + count + WINDOW - 1, 1) ^ count), pa.array((low - starts[text[low]]).astype(np.int32)),
             pa.array(count.astype(np.int32))], ["doc", "digest", "key", "context", "first", "count"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, starts, names in _chunks(batches, "digest", "stretches"):
        digests = Digests(names)
        text = np.repeat(np.arange(len(rows)), [len(r[2]) for r in rows])
        first, count = (np.array([s[c] for r in rows for s in r[2]], np.int64) for c in ("first", "count"))
        at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        text = np.repeat(text, count)
        start = starts[text] + at
        doc, digest = np.array([r[:2] for r in rows], np.int64)[text].T
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(digest), pa.array(at.astype(np.int32)),
             pa.array(digests.of(start, start + WINDOW, 0)), pa.array(digests.of(start, start + WINDOW, 1))], ["doc", "digest", "first", "h1", "h2"])


def _saved(frame: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _with_key(docs: DataFrame) -> DataFrame:
    """``row`` (the document without its text), ``doc``, ``digest`` and ``text``.
    Only ids that repeat need their texts' hashes; a constant elsewhere keeps
    the tables of anchors small."""
    key, text = doc_key(docs), F.col("text").cast("binary")
    repeated = _saved(docs.groupBy(key.alias("repeated")).count().where("count > 1").select("repeated"), "repeated-ids")
    others = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    return docs.select(others.alias("row"), key.alias("doc"), text.alias("text")) \
        .join(repeated, F.col("doc") == F.col("repeated"), "left") \
        .select("row", "doc", F.when(F.col("repeated").isNotNull(), F.xxhash64("text")).otherwise(0).alias("digest"), "text")


def repeated_windows(texts: DataFrame) -> DataFrame:
    """Per text that loses words: ``doc``, ``digest`` and its ``stretches`` of
    (``first`` window, ``count``) that an earlier document has."""
    texts = texts.select("doc", "digest", "text")
    found = _saved(texts.mapInArrow(_anchor_rows, "doc long, digest long, key long, context long, first int, count int"), "anchors")
    shared = found.groupBy("key").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high").select("key")
    found = _saved(found.join(shared, "key"), "shared-anchors")
    contexts = found.groupBy("key", "context").agg(F.min("doc").alias("earliest"))
    several = contexts.groupBy("key").agg(F.count(F.lit(1)).alias("contexts"))
    known = found.join(contexts, ["key", "context"])
    repeated = known.where("doc > earliest").select("doc", "digest", "first", "count")

    stretch = F.struct("first", "count")
    unclear = known.where("doc = earliest").join(several.where("contexts > 1"), "key") \
        .groupBy("doc", "digest").agg(F.collect_set(stretch).alias("stretches"))
    windows = _saved(texts.join(unclear, ["doc", "digest"]).mapInArrow(_window_rows, "doc long, digest long, first int, h1 long, h2 long"), "windows")
    earliest = windows.groupBy("h1", "h2").agg(F.min("doc").alias("earliest"), F.max("doc").alias("latest")).where("earliest < latest")
    later = windows.join(earliest, ["h1", "h2"]).where("doc > earliest").select("doc", "digest", "first", F.lit(1).alias("count"))
    return repeated.unionByName(later).groupBy("doc", "digest").agg(F.collect_set(stretch).alias("stretches"))


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, losses = [], [], []
        for text, stretches in zip(batch["text"], batch["stretches"].to_pylist()):
            words = (text.as_py() or b"").split()
            kept = words
            if stretches:
                edge = np.zeros(len(words) + 1, np.int64)
                np.add.at(edge, [s["first"] for s in stretches], 1)
                np.add.at(edge, [s["first"] + s["count"] + WINDOW - 1 for s in stretches], -1)
                kept = [w for w, covered in zip(words, np.cumsum(edge).tolist()) if not covered]
            texts.append(b" ".join(kept))
            totals.append(len(words))
            losses.append(len(words) - len(kept))
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.binary()), pa.array(totals, pa.int64()), pa.array(losses, pa.int64())],
                                         ["row", "kept", "n_words", "n_removed"])


def dedup_passages(docs: DataFrame) -> DataFrame:
    """Each document as ``row`` (without its text), with ``kept_text`` (the
    kept words joined by one space), ``n_words`` and ``n_removed``."""
    texts = _with_key(docs)
    rows = texts.join(repeated_windows(texts), ["doc", "digest"], "left").select("row", "text", "stretches")
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_keep, f"row {kind}, kept binary, n_words long, n_removed long") \
        .select("row", F.col("kept").cast("string").alias("kept_text"), "n_words", "n_removed")
