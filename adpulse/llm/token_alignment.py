"""Aligning the tokens of two tokenizers over a corpus.

Tokenizer A is byte-level BPE (a ``tokenizers`` JSON file whose ids follow the
order of its merges), B is piece BPE
with byte fallback (a ``sentencepiece`` model). Where tokens of both end at
one byte, a text is cut into groups, and every A token of a group is linked to
every B token of it. A pair of ids counts the documents that hold it linked.

Neither tokenizer has a token that goes on from a visible character to a
space, so texts are cut there and each distinct piece of a batch is tokenized
once.

Counting is external. Each batch of documents spills its pair-document
records into compressed runs, dealt by A id into ``PARTS`` and sorted by pair.
Runs of a part are merged through a heap of their next A ids, level by level,
so that a task merges about ``FAN_IN`` runs, however large the corpus. In this order all
pairs of an A id come together, which gives its highest count at once. The
totals then stream past the records, whose contributions go back to their
documents, added up by batch.

Every row is a document of its own; null ids and repeated ids stay apart.
Null and empty texts, and texts that a tokenizer does not give back byte for
byte, have no tokens. An empty table gives an empty result.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import fresh_dir

PARTS = 32
FAN_IN = 256
BATCH_BYTES = 3_000_000
#: Bits of a B id in a pair.
B_BITS = 24
#: How byte-level BPE cuts a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_SPACE = "[^\\S\\x1c-\\x1f]"
_UNEVEN = re.compile(f"{_SPACE} ")
_CUT = re.compile("(?<=[\\S\\x1c-\\x1f])(?= )")


def _plain_bytes() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the
    others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class Tokens(NamedTuple):
    """Token ids of several pieces of text, one after another, and the number
    of tokens of each piece."""

    ids: np.ndarray
    sizes: np.ndarray


class Pieces(NamedTuple):
    """Aligned pieces: tokens, groups and links of each as ``numbers``, its
    groups as text, and (pair, times linked) from ``starts`` on."""

    numbers: np.ndarray
    groups: list[str]
    starts: np.ndarray
    sizes: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def _flat(tokens: list[list[int]]) -> Tokens:
    return Tokens(np.fromiter(chain.from_iterable(tokens), np.int64), np.fromiter(map(len, tokens), np.int64, len(tokens)))


class Aligner:
    """Both tokenizers, and what their ids stand for."""

    def __init__(self, a_file: bytes, b_file: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        plain, model = _plain_bytes(), json.loads(a_file)
        special = {t["content"] for t in model.get("added_tokens", [])}
        ranks = {bytes(plain[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.a = Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=b_file)
        self.space = self.b.piece_to_id("▁")
        a_bytes = [b""] * (1 + max(ranks.values()))
        for token, i in ranks.items():
            a_bytes[i] = token
        b_bytes = [bytes([int(t[3:5], 16)]) if self.b.is_byte(i) else t.replace("▁", " ").encode()
                   for i, t in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        self.bytes = (a_bytes, b_bytes)
        self.lengths = tuple(np.array(list(map(len, x))) for x in self.bytes)
        #: An id as text with what can follow it, so that joining gives groups.
        self.texts = [f"{i}{after}" for ends, size in ((",|", len(a_bytes)), (",;", len(b_bytes))) for after in ends for i in range(size)]

    def tokens(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Pieces start with a space, which B adds by itself."""
        return (list(map(self.a.encode_ordinary, pieces)),
                [ids or [self.space] for ids in self.b.encode([p[1:] for p in pieces], num_threads=1)])

    def exact(self, pieces: list[str], a: list[list[int]], b: list[list[int]]) -> np.ndarray:
        """Whether both tokenizers give each piece back byte for byte."""
        sides = [(known.__getitem__, ids) for known, ids in zip(self.bytes, (a, b))]
        sent = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, sent), np.int64, len(sent))
        same = np.ones(len(pieces), bool)
        for (known, ids), length in zip(sides, self.lengths):
            flat = _flat(ids)
            own = np.diff(np.append(0, np.cumsum(length[flat.ids]))[np.append(0, np.cumsum(flat.sizes))])
            if (own != sizes).any() or b"".join(map(known, flat.ids.tolist())) != b"".join(sent):
                same &= np.array([b"".join(map(known, x)) == p for x, p in zip(ids, sent)], bool)
        return same

    def align(self, a: Tokens, b: Tokens) -> Pieces:
        """Pieces must be exact, so that both sides have the same bytes."""
        ends = [np.cumsum(length[side.ids]) for length, side in zip(self.lengths, (a, b))]
        cuts = np.intersect1d(*ends, assume_unique=True)
        group = [np.searchsorted(cuts, end) for end in ends]
        last = np.cumsum(a.sizes) - 1
        group_end = np.append(0, group[0][last] + 1) if len(last) else np.zeros(1, np.int64)

        distinct = [np.unique(g << B_BITS | side.ids, return_counts=True) for g, side in zip(group, (a, b))]
        (left, n), (right, m) = distinct
        in_group = np.bincount(right >> B_BITS, minlength=len(cuts))
        start, many = np.cumsum(in_group) - in_group, in_group[left >> B_BITS]
        at = np.repeat(start[left >> B_BITS] - np.cumsum(many) + many, many) + np.arange(many.sum())
        ids = (1 << B_BITS) - 1
        pairs, times = np.repeat(left & ids, many) << B_BITS | right[at] & ids, np.repeat(n, many) * m[at]
        pair_end = np.searchsorted(np.repeat(left >> B_BITS, many), group_end)
        links = np.append(0, np.cumsum(times))[pair_end]

        closes = [np.append(g[1:] != g[:-1], True)[:len(g)] for g in group]
        sizes = [len(x) for x in self.bytes]
        codes = np.concatenate([a.ids + closes[0] * sizes[0], 2 * sizes[0] + b.ids + closes[1] * sizes[1]])
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        texts = list(map(self.texts.__getitem__, codes[order].tolist()))
        text_end = np.append(0, np.cumsum(a.sizes + b.sizes)).tolist()
        return Pieces(np.stack([a.sizes, b.sizes, np.diff(group_end), np.diff(links)], axis=1),
                      ["".join(texts[x:y]) for x, y in zip(text_end, text_end[1:])], pair_end[:-1], np.diff(pair_end), pairs, times)


@functools.lru_cache(maxsize=1)
def _aligner(a_file: bytes, b_file: bytes) -> Aligner:
    return Aligner(a_file, b_file)


def pieces_of(text: str) -> list[str]:
    """Space and text, cut before each space that follows a visible character."""
    text = " " + text
    if _UNEVEN.search(text) or text[-1] == " ":
        return _CUT.split(text)
    return [" " + word for word in text[1:].split(" ")]


def _pack(ascending: np.ndarray, *others: np.ndarray) -> bytes:
    """Three columns, compressed; the first as differences."""
    columns = (np.diff(ascending, prepend=ascending[:1] * 0), *others)
    body = b"".join(c.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns)
    return zstandard.compress(body, 1)


def _unpack(packed: bytes) -> list[np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(3, 8, -1)
    first, *others = (np.ascontiguousarray(p.T).view("<u8").ravel().astype(np.int64) for p in planes)
    return [np.cumsum(first), *others]


_ENCODED = "batch long, row int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, part int, counts binary, records binary"
_MERGED = "part int, slice int, counts binary"


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of about ``BATCH_BYTES`` of text, or of one longer document."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(np.cumsum(sizes) // BATCH_BYTES)) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def _encode(files, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, then the batch's runs: ``counts`` has a part's
    pairs and their documents in this batch, ``records`` (pair, document)
    pairs and how often they are linked."""
    aligner = _aligner(*files.value)
    first = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(_portions(batches)):
        index: dict[str, int] = {}
        texts = [[index.setdefault(p, len(index)) for p in pieces_of(t)] if t else [] for t in batch["text"].to_pylist()]
        a, b = aligner.tokens(list(index))
        exact = aligner.exact(list(index), a, b)
        if not exact.all():
            place = (np.cumsum(exact) - 1).tolist()
            texts = [[place[p] for p in own] if exact[own].all() else [] for own in texts]
            a, b = ([x for x, e in zip(side, exact) if e] for side in (a, b))
        found = aligner.align(_flat(a), _flat(b))
        digests = [hashlib.sha256("".join(map(found.groups.__getitem__, own))[:-1].encode()).hexdigest() if own else "" for own in texts]

        used = np.fromiter(chain.from_iterable(texts), np.int64)
        doc = np.repeat(np.arange(len(texts)), [len(own) for own in texts])
        sums = np.zeros((len(texts), 4), np.int64)
        np.add.at(sums, doc, found.numbers[used])

        many = found.sizes[used]
        at = np.repeat(found.starts[used] - np.cumsum(many) + many, many) + np.arange(many.sum())
        pair, row, linked = found.pairs[at], np.repeat(doc, many), found.times[at]
        order = np.argsort(pair, kind="stable")
        pair, row, linked = pair[order], row[order], linked[order]
        new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (row[1:] != row[:-1]))[:len(pair)])
        linked = np.add.reduceat(linked, new) if len(new) else linked
        pair, row = pair[new], row[new]

        runs, part = [], (pair >> B_BITS) % PARTS
        for k in np.unique(part):
            own = part == k
            distinct, holders = np.unique(pair[own], return_counts=True)
            runs.append((int(k), _pack(distinct, holders, np.zeros_like(holders)), _pack(pair[own], row[own], linked[own])))
        n, m = len(texts), len(runs)
        yield pa.RecordBatch.from_arrays(
            [pa.array([first + number] * (n + m), pa.int64()), pa.array([*range(n), *[None] * m], pa.int32()),
             pa.array([*batch["doc_id"].to_pylist(), *[None] * m], pa.int64()),
             *[pa.array([*c.tolist(), *[None] * m], pa.int64()) for c in sums.T], pa.array([*digests, *[None] * m], pa.string()),
             pa.array([*[None] * n, *[k for k, _, _ in runs]], pa.int32()), pa.array([*[None] * n, *[c for _, c, _ in runs]], pa.binary()),
             pa.array([*[None] * n, *[r for _, _, r in runs]], pa.binary())],
            ["batch", "row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "part", "counts", "records"])


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge sorted runs of (pair, count) through a heap of their next A ids:
    yields the pairs of one A id after another with their counts added up."""
    edges = []
    for pairs, _ in runs:
        side = pairs >> B_BITS
        edges.append(np.flatnonzero(np.append(True, side[1:] != side[:-1])[:len(side)]).tolist() + [len(pairs)])
    heads = [(int(pairs[0] >> B_BITS), run, 0) for run, (pairs, _) in enumerate(runs) if len(pairs)]
    heapq.heapify(heads)
    while heads:
        side, same = heads[0][0], []
        while heads and heads[0][0] == side:
            _, run, step = heads[0]
            pairs, counts = runs[run]
            start, end = edges[run][step:step + 2]
            same.append((pairs[start:end], counts[start:end]))
            if end < len(pairs):
                heapq.heapreplace(heads, (int(pairs[end] >> B_BITS), run, step + 1))
            else:
                heapq.heappop(heads)
        pairs, place = np.unique(np.concatenate([p for p, _ in same]), return_inverse=True)
        counts = np.zeros(len(pairs), np.int64)
        np.add.at(counts, place, np.concatenate([c for _, c in same]))
        yield pairs, counts


def _merge_runs(table: pa.Table) -> pa.Table:
    """One run from all of a group; the third column marks each A id's
    highest counts."""
    found = [(p, c, c == c.max()) for p, c in merged([tuple(_unpack(x)[:2]) for x in table["counts"].to_pylist()])]
    columns = [np.concatenate(x) for x in zip(*found)]
    return pa.table({"part": table["part"][:1], "slice": table["slice"][:1], "counts": pa.array([_pack(*columns)], pa.binary())})


def _contribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted: a part's totals, then its records of each batch."""
    part, totals = None, None
    for batch in batches:
        for own, is_run, number, payload in zip(*(batch[c].to_pylist() for c in ("part", "is_run", "batch", "payload"))):
            if not is_run:
                part, totals = own, _unpack(payload)
                continue
            assert own == part
            pair, row, linked = _unpack(payload)
            at = np.searchsorted(totals[0], pair)
            rows, place = np.unique(row, return_inverse=True)
            best, total = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
            np.add.at(best, place, linked * totals[2][at])
            np.add.at(total, place, linked * totals[1][at])
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([_pack(rows, best, total)], pa.binary())], ["batch", "payload"])


def _by_document(table: pa.Table) -> pa.Table:
    """Add up what the parts of one batch contribute."""
    row, best, total = (np.concatenate(c) for c in zip(*(_unpack(p) for p in table["payload"].to_pylist())))
    rows, place = np.unique(row, return_inverse=True)
    sums = np.zeros((2, len(rows)), np.int64)
    np.add.at(sums[0], place, best)
    np.add.at(sums[1], place, total)
    return pa.table({"batch": pa.array([table["batch"][0].as_py()] * len(rows), pa.int64()), "row": pa.array(rows.astype(np.int32)),
                     "n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])})


def aligned(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """One row per document: its tokens, groups and links; ``n_best``, its
    links whose pair counts highest for their A id; ``count_sum``, the counts
    of all its links; and the digest of its groups.

    The driver reads the two files and sends them to the executors."""
    spark = docs.sparkSession
    contents = []
    for path in (a_file, b_file):
        with open(path, "rb") as f:
            contents.append(f.read())
    files = spark.sparkContext.broadcast(tuple(contents))
    path = fresh_dir(spark, "token-runs")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(functools.partial(_encode, files), _ENCODED).write.parquet(path)
    encoded = spark.read.parquet(path)
    runs = encoded.where("part is not null")

    copies = slices = 1 + encoded.select("batch").distinct().count() // FAN_IN
    slice_of = F.pmod(F.xxhash64("batch"), F.lit(slices)).cast("int")
    totals = runs.select("part", slice_of.alias("slice"), "counts").groupBy("part", "slice").applyInArrow(_merge_runs, _MERGED)
    while slices > 1:
        slices = -(-slices // FAN_IN)
        totals = totals.withColumn("slice", F.col("slice") % slices).groupBy("part", "slice").applyInArrow(_merge_runs, _MERGED)
    path = fresh_dir(spark, "pair-totals")
    totals.write.parquet(path)

    every_copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy")
    totals = spark.read.parquet(path).select("part", every_copy, F.lit(False).alias("is_run"), F.lit(0).cast("long").alias("batch"), F.col("counts").alias("payload"))
    records = runs.select("part", slice_of.alias("copy"), F.lit(True).alias("is_run"), "batch",
                          F.col("records").alias("payload"))
    back = totals.unionByName(records).repartition(F.col("part"), F.col("copy")).sortWithinPartitions("part", "copy", "is_run") \
        .select("part", "is_run", "batch", "payload").mapInArrow(_contribute, "batch long, payload binary") \
        .groupBy("batch").applyInArrow(_by_document, "batch long, row int, n_best long, count_sum long")
    none = F.lit(0).cast("long")
    return encoded.where("row is not null").join(back, ["batch", "row"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
