"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

A fingerprint bit is set if more than half of the hashes of a text's word
shingles have it set. Two fingerprints link when they differ in at most
``MAX_BITS`` bits; linked documents form components.

Equal fingerprints are one entry of the index. Its upper nodes are masked bit
patterns: 64 bits are cut into ``MAX_BITS + 2`` bands, and any two
fingerprints that link agree on two whole bands at least, so they share one of
the nodes given by a pair of bands. Below such a node, fingerprints are sorted
by Gray rank and grouped; a group's node holds the bits that all its members
share. Two groups are compared by the shared bits alone, differences add up
from level to level, and pairs of groups beyond the limit are pruned whole.
Each node returns a spanning forest of its links, never all pairs.

Null and empty texts have fingerprint zero and link like any other. A null id
is smaller than all others, so its component has a null id. Texts that share an
id are linked by their fingerprints alone. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import smallest_reachable
from adpulse.llm.words import doc_key, id_of
from adpulse.session import fresh_dir, saved

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Members of a lowest group, and groups under a higher one.
FAN_OUT = 8
#: Pairs of groups compared at a time.
BLOCK = 1 << 20


def fingerprint(text: bytes | None) -> int:
    words = (text or b"").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    joined, last = b" ".join(words), min(SHINGLE_WORDS, len(words)) - 1
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:len(words) - last].tolist(), ends[last:].tolist())],
                      dtype=">u8")
    ones = np.zeros(64, np.int64)
    for block in range(0, len(hashes), 1 << 16):
        part = hashes[block:block + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8)).reshape(len(part), 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py()) for t in batch["text"]], dtype=np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["doc"], batch["text_hash"], pa.array(prints)], ["doc", "text_hash", "print"])


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each fingerprint in the Gray sequence, where neighbours differ
    in one bit."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(shared bits' mask, their pattern) of the groups, lowest level first."""
    ones, zeros = prints, ~prints
    levels = [(np.full(len(prints), ~np.uint64(0)), prints)]
    while len(ones) > 1:
        starts = np.arange(0, len(ones), FAN_OUT)
        ones, zeros = np.bitwise_and.reduceat(ones, starts), np.bitwise_and.reduceat(zeros, starts)
        levels.append((ones | zeros, ones))
    return levels


def linked_pairs(prints: np.ndarray, max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j), i < j, of the Gray-sorted fingerprints that differ
    in at most ``max_bits`` bits, in blocks."""
    levels = _levels(prints)
    zero = np.zeros(1, np.int64)
    todo = [(len(levels) - 1, zero, zero, zero, np.zeros(1, np.uint64))]
    step, size = np.arange(FAN_OUT), max(1, BLOCK // FAN_OUT ** 2)
    while todo:
        level, left, right, differences, seen = todo.pop()
        if level == 0:
            yield left, right
            continue
        if len(left) > size:
            todo.append((level, left[size:], right[size:], differences[size:], seen[size:]))
            left, right = left[:size], right[:size]
        mask, pattern = levels[level - 1]
        shape = (len(left), FAN_OUT, FAN_OUT)
        a = np.broadcast_to((left[:, None] * FAN_OUT + step)[:, :, None], shape)
        b = np.broadcast_to((right[:, None] * FAN_OUT + step)[:, None, :], shape)
        real = (b < len(mask)) & ((a <= b) if level > 1 else (a < b))
        parent = np.nonzero(real)[0]
        a, b = a[real], b[real]
        shared = mask[a] & mask[b]
        so_far = differences[parent] + np.bitwise_count((pattern[a] ^ pattern[b]) & shared & ~seen[parent])
        near = so_far <= max_bits
        if near.any():
            todo.append((level - 1, a[near], b[near], so_far[near], shared[near]))


def forest(prints: np.ndarray) -> np.ndarray:
    """For each Gray-sorted fingerprint the first one it is linked to, over
    any number of links."""
    root = np.arange(len(prints))
    for left, right in linked_pairs(prints):
        while (root[left] != root[right]).any():
            a, b = root[left], root[right]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def _node_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links below each upper node; rows come sorted by node."""
    def links(prints: np.ndarray) -> pa.RecordBatch:
        prints = prints[np.argsort(gray_rank(prints))]
        own, first = prints.view(np.int64), prints[forest(prints)].view(np.int64)
        apart = own != first
        a, b = np.maximum(own, first)[apart], np.minimum(own, first)[apart]
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    kept: list[np.ndarray] = []
    for batch in batches:
        rows = np.stack([batch[c].to_numpy() for c in ("mask", "pattern", "print")])
        rows = np.concatenate([*kept, rows], axis=1)
        cut = np.flatnonzero((np.diff(rows[:2], axis=1) != 0).any(axis=0)) + 1
        for start, end in zip(np.concatenate([[0], cut[:-1]]).astype(int), cut):
            if end - start > 1:
                yield links(rows[2, start:end].view(np.uint64))
        kept = [rows[:, cut[-1] if len(cut) else 0:]]
    if kept and kept[0].shape[1] > 1:
        yield links(kept[0][2].view(np.uint64))


def _band_masks() -> list[int]:
    bands = MAX_BITS + 2
    edges = [64 * k // bands for k in range(bands + 1)]
    band = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(band, 2)]


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc`` (its key), ``doc_id``, ``text_hash``,
    ``fingerprint`` as 16 hex digits, ``component`` (a key), ``component_id``,
    the smallest id reachable over links, and ``group``, which names the
    component even where ids repeat."""
    spark = docs.sparkSession
    path = fresh_dir(spark, "fingerprints")
    docs.select(doc_key(docs).alias("doc"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(_fingerprints, "doc long, text_hash long, print long").write.parquet(path)
    prints = spark.read.parquet(path)
    entries = prints.groupBy("print").agg(F.min("doc").alias("doc"))

    signed = [m - (1 << 64) if m >> 63 else m for m in _band_masks()]
    nodes = F.explode(F.array(*[F.struct(F.lit(k).cast("long").alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("pattern"))
                                for k, m in enumerate(signed)])).alias("node")
    links = prints.select("print").distinct().select(nodes, "print").select("node.mask", "node.pattern", "print") \
        .repartition(F.col("mask"), F.col("pattern")).sortWithinPartitions("mask", "pattern") \
        .mapInArrow(_node_links, "a long, b long").distinct()
    found = smallest_reachable(links)
    grouped = entries.join(found, F.col("print") == F.col("node"), "left") \
        .select("print", "doc", F.coalesce("component", "print").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("doc").alias("component"))
    return prints.join(grouped.drop("doc").join(smallest, "group"), "print").select(
        "doc", id_of(F.col("doc")).alias("doc_id"), "text_hash", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component", id_of(F.col("component")).alias("component_id"), "group")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each component, with all its columns: that of the smallest
    id. If the id has several texts there, one of them stays; of equal rows,
    one."""
    texts = near_duplicates(docs).groupBy("group", "doc", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    first = saved(texts.groupBy("group").agg(F.min(F.struct("doc", "text_hash", "copies")).alias("first")).select("first.*"), "kept-texts")

    def rows_of(kept: DataFrame) -> DataFrame:
        return docs.join(kept, (doc_key(docs) == kept["doc"]) & (F.xxhash64(docs["text"]) == kept["text_hash"]), "left_semi")

    repeated = first.where("copies > 1")
    if repeated.isEmpty():
        return rows_of(first)
    return rows_of(first.where("copies = 1")).unionByName(rows_of(repeated).dropDuplicates(["doc_id", "text"]))
