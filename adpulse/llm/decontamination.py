"""Finding and removing benchmark passages in training documents.

A passage is a window of ``WINDOW`` consecutive words of a benchmark item; an
item with fewer words is one window. Words are runs of digits, letters a-z and
characters beyond ASCII, with A-Z lowered.

Documents are cut into shards of about ``SHARD_BYTES`` bytes. Each shard gets
an FM-index, written to the shared folder. Benchmark items come in blocks of
about ``BLOCK_CHARS`` characters; each block is sent to all shards, searched
backwards, and its occurrences are located and merged into spans.

A null text has no words. Equal rows get equal answers, a null item id is
called ``null``, and items without words occur nowhere. Empty documents or an
empty benchmark leave everything clean.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.fm_index import FmIndex, pack, unpack
from adpulse.llm.words import doc_key, id_of
from adpulse.session import fresh_dir

WINDOW = 10
SHARD_BYTES = 8_000_000
BLOCK_CHARS = 4_000_000
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TO_WORDS = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))
_HITS = "shard string, number int, doc long, digest long, n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TO_WORDS).split()


def _word_array(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words of a text that has only spaces between them, and their starts."""
    chars = np.frombuffer(text, np.uint8)
    inside = chars != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(chars[inside])]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), buffers), starts


def _shard(ids: list[tuple[int, int]], texts: list[bytes]) -> pa.RecordBatch:
    """The index of some documents, whose words are numbered from 1."""
    found, starts = _word_array(b" ".join(texts))
    coded = found.dictionary_encode()
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    parts = np.split(coded.indices.to_numpy() + 1, ends[:-1])
    payload = [pack(np.array(ids, np.int64)), pack(np.diff(ends, prepend=0)), b" ".join(coded.dictionary.to_pylist()),
               *FmIndex.build(parts).to_bytes()]
    return pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().hex]), pa.array([payload], pa.list_(pa.binary()))], ["shard", "payload"])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc, digest, text in zip(batch["doc"].to_pylist(), batch["digest"].to_pylist(), batch["text"]):
            ids.append((doc, digest))
            texts.append((text.as_py() or b"").translate(_TO_WORDS))
            size += len(texts[-1]) + 1
            if size >= SHARD_BYTES:
                yield _shard(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield _shard(ids, texts)


def build_index(docs: DataFrame) -> DataFrame:
    """One row per shard of documents, kept in the shared folder."""
    path = fresh_dir(docs.sparkSession, "fm-index")
    text = F.col("text").cast("binary")
    docs.select(doc_key(docs).alias("doc"), F.xxhash64(text).alias("digest"), text.alias("text")) \
        .mapInArrow(_index, "shard string, payload array<binary>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class _Codes(dict):
    """Numbers words from 1 as they appear."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self) + 1
        return code


class Phrases:
    """The distinct windows of some items, as rows of word codes."""

    def __init__(self, items: list[tuple[str, bytes | None]]):
        codes, windows = _Codes(), {}
        for item, text in items:
            own = [codes[w] for w in words(text)]
            for k in range(max(1, len(own) - WINDOW + 1) if own else 0):
                windows.setdefault(tuple(own[k:k + WINDOW]), set()).add(item)
        self.vocabulary = pa.array(codes, pa.large_binary())
        self.items = [sorted(x) for x in windows.values()]
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.rows = np.array([w + (0,) * (WINDOW - len(w)) for w in windows], np.int64).reshape(-1, WINDOW)


def _phrase_blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """The benchmark, a bounded block at a time."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"),
                             F.col("text").cast("binary").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        yield Phrases([(r["item"], r["text"]) for r in own.collect()])


def _occurrences(index: FmIndex, phrases: Phrases, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(phrase number, word position) of all occurrences in a shard."""
    own = pc.fill_null(pc.index_in(phrases.vocabulary, value_set=vocabulary), -2)
    code = np.append(0, own.to_numpy() + 1).astype(np.int64)
    rows = code[phrases.rows]
    known = np.flatnonzero((rows >= 0).all(axis=1))
    low, high = index.search(rows[known])
    count = high - low
    phrase = np.repeat(known, count)
    row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
    return phrase, index.locate(row)


def _search(phrases: Phrases, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, payload in zip(batch["shard"], batch["payload"]):
            ids, lengths, vocabulary, *parts = payload.as_py()
            ids, lengths = unpack(ids), unpack(lengths)
            spans: list[list] = [[] for _ in lengths]
            items: list[set] = [set() for _ in lengths]
            if len(phrases.rows):
                starts = np.concatenate([[0], np.cumsum(lengths + 1)])
                phrase, place = _occurrences(FmIndex.from_bytes(parts), phrases, _word_array(vocabulary)[0])
                doc = np.searchsorted(starts, place, side="right") - 1
                order = np.lexsort((place, doc))
                for d, start, p in zip(doc[order].tolist(), (place - starts[doc])[order].tolist(), phrase[order].tolist()):
                    end = start + int(phrases.lengths[p])
                    if spans[d] and start <= spans[d][-1]["end"]:
                        spans[d][-1]["end"] = max(end, spans[d][-1]["end"])
                    else:
                        spans[d].append({"start": start, "end": end})
                    items[d].update(phrases.items[p])
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard.as_py()] * len(ids)), pa.array(range(len(ids)), pa.int32()), pa.array(ids[:, 0]), pa.array(ids[:, 1]),
                 pa.array(lengths), pa.array(spans, pa.list_(span)), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                ["shard", "number", "doc", "digest", "n_words", "spans", "items"])


def _covered(spans: Column) -> Column:
    """Number of words in the union of sorted spans."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(spans, start, lambda acc, x: F.struct(
        F.greatest(acc["end"], x["end"]).alias("end"),
        (acc["n"] + F.greatest(F.lit(0).cast("long"), x["end"] - F.greatest(acc["end"], x["start"]))).alias("n")))["n"]


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc`` and ``digest`` (id and text hash),
    ``doc_id``, ``n_words``, ``n_hit`` (words inside occurrences), ``spans`` of
    those words and the ``items`` they come from."""
    spark = docs.sparkSession
    index = build_index(docs)
    found = None
    for phrases in _phrase_blocks(benchmark):
        sent = spark.sparkContext.broadcast(phrases)
        part = index.mapInArrow(lambda batches, sent=sent: _search(sent.value, batches), _HITS)
        found = part if found is None else found.unionByName(part)
    return found.groupBy("shard", "number").agg(
        F.first("doc").alias("doc"), F.first("digest").alias("digest"), F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")) \
        .select("doc", "digest", id_of(F.col("doc")).alias("doc_id"), "n_words", _covered(F.col("spans")).alias("n_hit"), "spans", "items")


def cut(text: bytes, spans: list[dict]) -> bytes:
    """The text without the words in the sorted spans."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    out, at = [], 0
    for span in spans:
        begin, end = starts[span["start"]], starts[span["end"]]
        if end > at:
            out.append(text[at:begin])
            at = end
    return b"".join([*out, text[at:]])


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [cut(t.as_py(), spans) if spans else t.as_py() for t, spans in zip(batch["text"], batch["spans"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, pa.binary())], ["row", "text"])


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with benchmark passages cut out of their texts."""
    hits = contamination(docs, benchmark).where("n_hit > 0").groupBy("doc", "digest").agg(F.first("spans").alias("spans"))
    others = [c for c in docs.columns if c != "text"]
    text = F.col("text").cast("binary")
    rows = docs.select(F.struct(*[docs[c] for c in others]).alias("row"), doc_key(docs).alias("doc"), F.xxhash64(text).alias("digest"),
                       text.alias("text")).join(hits, ["doc", "digest"], "left").select("row", "text", "spans")
    return rows.mapInArrow(_clean, f"row {rows.schema['row'].dataType.simpleString()}, text binary") \
        .select(*[F.col("text").cast("string").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
