"""Near-duplicate documents by MinHash.

A document's set holds its distinct shingles of ``SHINGLE_WORDS`` words with
A-Z lowered; with fewer words it holds the whole sequence. Documents link when
their sets' similarity, intersection by union, is ``PERCENT`` or more.

Documents with equal sets form a class, so copies count once from here on.
``MINIMA`` universal hash functions each keep their minimum over the set, and
``BAND`` of them make a bucket. In every bucket the classes are tied to one of
them, if their signatures agree in ``LOOSE`` of the minima; components of
these ties are blocks. Inside a block all sets are compared in full, which
gives the links. A large block is cut into chunks and each pair of chunks is
one task's work, so no task holds more than two chunks and only spanning
forests leave it. Links form components by alternating large-star and
small-star rounds.

Two classes at the limit share no bucket with a chance of 1e-9. They share 16
buckets on average, and lose the tie between them only if in all of them the
third class to which both are tied is unlike one of them.

A null or empty text has an empty set and links with nothing. A null id is
smaller than all others. Every row is a document of its own; rows with equal
ids and sets are in one component. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import smallest_reachable
from adpulse.llm.words import doc_key, id_of
from adpulse.session import fresh_dir

SHINGLE_WORDS = 5
PERCENT = 85
BAND = 6
BANDS = 44
MINIMA = BAND * BANDS
#: Share of equal minima from which two classes of a bucket are tied. Links
#: have 0.85 and more, with a deviation of 0.02.
LOOSE = 0.45
#: Which class of a bucket the others are tied to goes by this many orders.
ORDERS = 4
#: Classes of a block in one chunk.
CHUNK = 2048
#: Hashes compared at a time.
COLUMNS = 4096
_random = np.random.default_rng(11)
_FACTOR = _random.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32) | np.uint32(1)
_OFFSET = _random.integers(0, 1 << 32, (MINIMA, 1), dtype=np.uint32)


class _Hashes(dict):
    """Word hashes, computed once each."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def shingle_hashes(text: bytes | None, hashes: dict[bytes, int]) -> np.ndarray:
    """Distinct hashes of a text's shingles, ascending."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    named = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        found = (found ^ (found >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + named[k:k + len(found)]
    return np.unique((found ^ (found >> np.uint64(32))) * np.uint64(0x94D049BB133111EB))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The minimum of each hash function ``factor * x + offset``."""
    short, lowest = (hashes >> np.uint64(32)).astype(np.uint32), np.full(MINIMA, ~np.uint32(0))
    for k in range(0, len(short), COLUMNS):
        np.minimum(lowest, (_FACTOR * short[k:k + COLUMNS] + _OFFSET).min(axis=1), out=lowest)
    return lowest


def class_of(hashes: np.ndarray) -> int:
    return int.from_bytes(xxhash.xxh64_digest(hashes.tobytes()), "big", signed=True)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A document's class, and its signature of one byte for each minimum."""
    for batch in batches:
        known, rows = _Hashes(), []
        for text in batch["text"]:
            found = shingle_hashes(text.as_py(), known)
            if len(found):
                lowest = minima(found)
                buckets = np.frombuffer(b"".join(xxhash.xxh64_digest(b.tobytes(), k) for k, b in enumerate(lowest.reshape(BANDS, BAND))), "<i8")
                rows.append((len(found), class_of(found), buckets, lowest.astype(np.uint8).tobytes()))
            else:
                rows.append((0, None, None, None))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([batch["doc"], *[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()))]],
                                         ["doc", "n_shingles", "class", "buckets", "signature"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties whose signatures agree well enough."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, MINIMA) for c in ("left", "right"))
        near = (left == right).mean(axis=1) >= LOOSE
        yield pa.RecordBatch.from_arrays([batch["a"].filter(pa.array(near)), batch["b"].filter(pa.array(near))], ["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known = _Hashes()
        found = [shingle_hashes(t.as_py(), known) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([pa.array([class_of(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
                                         ["class", "shingles"])


def linked(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first one it is linked to, over any number of links."""
    size, root = np.array([len(s) for s in sets]), np.arange(len(sets))
    owner = np.repeat(root, size)
    values, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    place = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        common += has @ has.T
    for k in range(len(sets)):
        other = np.flatnonzero(100 * common[k].astype(np.int64) >= PERCENT * (size[k] + size - common[k].astype(np.int64)))
        roots = np.unique(root[other])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
    return root


def _forest(table: pa.Table) -> pa.Table:
    """Links of one pair of chunks, as a spanning forest."""
    classes, first = np.unique(table["class"].to_numpy(), return_index=True)
    payload = table["shingles"].take(pa.array(first)).to_pylist()
    low = classes[linked([np.frombuffer(p, np.uint64) for p in payload])]
    apart = classes != low
    return pa.table({"a": classes[apart], "b": low[apart]})


def _saved(frame: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def blocks(classes: DataFrame) -> DataFrame:
    """(``class``, ``block``) of the classes that may have links."""
    order = F.pmod(F.col("bucket"), F.lit(ORDERS))
    members = classes.select(F.explode("buckets").alias("bucket"), "class") \
        .select("bucket", F.struct(F.xxhash64("class", order).alias("at"), F.col("class").alias("own")).alias("member"))
    centres = members.groupBy("bucket").agg(F.min("member").alias("centre"), F.max("member").alias("last")).where("centre != last").select("bucket", "centre")
    ties = members.join(centres, "bucket").select(F.greatest("member.own", "centre.own").alias("a"), F.least("member.own", "centre.own").alias("b")) \
        .where("a != b").distinct()
    signature = [classes.select(F.col("class").alias(c), F.col("signature").alias(s)) for c, s in (("a", "left"), ("b", "right"))]
    near = ties.join(signature[0], "a").join(signature[1], "b").select("a", "b", "left", "right").mapInArrow(_alike, "a long, b long")
    found = smallest_reachable(near)
    return found.select(F.col("node").alias("class"), F.col("component").alias("block")) \
        .unionByName(found.select(F.col("component").alias("class"), F.col("component").alias("block")).distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc`` (its key), ``doc_id``, ``n_shingles``,
    ``component`` (a key) and ``component_id``, the smallest id reachable."""
    texts = docs.select(doc_key(docs).alias("doc"), F.col("text").cast("binary").alias("text"))
    sketches = _saved(texts.mapInArrow(_sketches, "doc long, n_shingles long, class long, buckets array<long>, signature binary"), "sketches")
    classes = _saved(sketches.where("class is not null").select("class", "buckets", "signature").distinct(), "classes")
    holders = sketches.where("class is not null").groupBy("class").agg(F.min("doc").alias("doc"))

    block = _saved(blocks(classes), "blocks")
    chunks = block.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
    wanted = block.join(chunks, "block").join(holders, "class").select("doc", F.col("class").alias("wanted"), "block", "chunks")
    own = F.pmod(F.xxhash64("class"), F.col("chunks"))
    sets = texts.join(wanted.select("doc").distinct(), "doc", "left_semi").select("text").mapInArrow(_sets, "class long, shingles binary")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda k: F.struct(F.least(own, k).alias("i"), F.greatest(own, k).alias("j")))
    links = sets.join(wanted, F.col("class") == F.col("wanted")).select("block", "class", "shingles", F.explode(pairs).alias("pair")) \
        .select("block", "pair.i", "pair.j", "class", "shingles").groupBy("block", "i", "j").applyInArrow(_forest, "a long, b long")

    component = holders.join(smallest_reachable(links.distinct()), F.col("class") == F.col("node"), "left") \
        .select("class", "doc", F.coalesce("component", "class").alias("group"))
    lowest = component.groupBy("group").agg(F.min("doc").alias("component"))
    of_class = component.join(lowest, "group").select("class", "component")
    found = sketches.select("doc", "n_shingles", "class").join(of_class, "class", "left").withColumn("component", F.coalesce("component", "doc"))
    return found.select("doc", id_of(F.col("doc")).alias("doc_id"), "n_shingles", "component", id_of(F.col("component")).alias("component_id"))
