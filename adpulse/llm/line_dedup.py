"""Dropping lines that many documents share.

A line's key is the line without outer white space and with A-Z lowered.
Keys of at least ``MIN_CHARS`` characters found in at least ``MIN_DOCS``
documents lose all their lines except in the document with the largest id.

Distinct line digests are counted with map-side sums. Those over the
threshold are dealt into shards, each a minimal perfect hash over arrays of
fingerprints, counts and keeping documents. Documents send packed digests to
the shards and stream through them, so no task holds more than one shard and
one batch, however often a line occurs. Each shard is copied to as many tasks
as its share of all lines needs, so very common lines are spread.

Every row is a document; a null id is smaller than all others and rows with
equal ids keep or lose a line alike. Null and empty texts are one empty line.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.perfect_hash import PerfectHash, digests
from adpulse.llm.words import SPACES, doc_key
from adpulse.session import fresh_dir

MIN_CHARS = 20
MIN_DOCS = 3
SHARD_KEYS = 1 << 18
#: Fewest copies of a shard, and the lines that one copy looks up.
COPIES = 8
LINES_PER_COPY = 1 << 24
_STRIP = SPACES.encode()


def line_keys(text: bytes | None) -> list[bytes | None]:
    """For each line its key's digest, or None if the key is too short."""
    out: list[bytes | None] = []
    for line in (text or b"").split(b"\n"):
        key = line.strip(_STRIP)
        long = len(key) >= MIN_CHARS and (key.isascii() or len(key.decode("utf-8", "replace")) >= MIN_CHARS)
        out.append(xxhash.xxh3_128_digest(key.lower()) if long else None)
    return out


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, lines = [], []
        for doc, text in zip(batch["doc"].to_pylist(), batch["text"]):
            own = {x for x in line_keys(text.as_py()) if x}
            lines.extend(own)
            docs.extend([doc] * len(own))
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(lines, pa.binary())], ["doc", "line"])


def shared_lines(lines: DataFrame) -> DataFrame:
    """Digests found in enough documents: ``line``, ``n`` and ``keeper``."""
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("keeper")) \
        .where(F.col("n") >= MIN_DOCS)


def _shard_of(shards: int) -> Column:
    return F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int")


def build_shards(shared: DataFrame, shards: int) -> DataFrame:
    """One row per shard: the perfect hash and its arrays, as bytes."""
    def build(table: pa.Table) -> pa.Table:
        keys = digests(table["line"].to_pylist())
        hashed = PerfectHash.build(keys)
        at = hashed.index(keys)
        prints, counts, keepers = (np.zeros(len(keys), t) for t in ("<u8", "<i8", "<i8"))
        prints[at], counts[at], keepers[at] = keys[:, 1], table["n"].to_numpy(), table["keeper"].to_numpy()
        return pa.table({"shard": pa.array([table["shard"][0].as_py()], pa.int32()),
                         "payload": pa.array([[prints.tobytes(), counts.tobytes(), keepers.tobytes(), *hashed.to_bytes()]],
                                             pa.list_(pa.binary()))})

    return shared.withColumn("shard", _shard_of(shards)).groupBy("shard").applyInArrow(build, "shard int, payload array<binary>")


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted: a shard's arrays, then the packed lines to look up."""
    shard, current = None, None
    for batch in batches:
        docs, lines = [], []
        for own, is_probe, payload in zip(*(batch[c].to_pylist() for c in ("shard", "is_probe", "payload"))):
            if not is_probe:
                prints, counts, keepers = (np.frombuffer(x, t) for x, t in zip(payload, ("<u8", "<i8", "<i8")))
                shard, current = own, (PerfectHash.from_bytes(payload[3:]), prints, counts, keepers)
            elif own == shard:
                hashed, prints, counts, keepers = current
                keys, ids = np.frombuffer(payload[0], "<u8").reshape(-1, 2), np.frombuffer(payload[1], "<i8")
                at = hashed.index(keys)
                drop = (at >= 0) & (prints[at] == keys[:, 1]) & (counts[at] >= MIN_DOCS) & (keepers[at] != ids)
                docs.append(ids[drop])
                lines.extend(keys[drop, 0].tolist())
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(docs) if docs else [], pa.int64()),
                                          pa.array(lines, pa.uint64()).cast(pa.int64(), safe=False) if lines else pa.array([], pa.int64())],
                                         ["doc", "line"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document that loses lines: ``doc`` and the digests' first halves."""
    spark = docs.sparkSession
    lines = docs.select(doc_key(docs).alias("doc"), F.col("text").cast("binary").alias("text")) \
        .mapInArrow(_distinct_lines, "doc long, line binary")
    path = fresh_dir(spark, "line-digests")
    lines.write.parquet(path)
    lines = spark.read.parquet(path)
    path = fresh_dir(spark, "shared-lines")
    shared_lines(lines).write.parquet(path)
    shared = spark.read.parquet(path)
    shards = 1 + shared.count() // SHARD_KEYS

    copies = max(COPIES, lines.count() // (shards * LINES_PER_COPY))
    copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy")
    index = build_shards(shared, shards).select("shard", copy, F.lit(False).alias("is_probe"), "payload")
    probes = _packed(lines.withColumn("shard", _shard_of(shards)), copies)
    drops = index.unionByName(probes).repartition(F.col("shard"), F.col("copy")) \
        .sortWithinPartitions("shard", "copy", "is_probe").select("shard", "is_probe", "payload") \
        .mapInArrow(_probe, "doc long, line long")
    return drops.groupBy("doc").agg(F.collect_set("line").alias("dropped"))


def _packed(lines: DataFrame, copies: int) -> DataFrame:
    """One row per shard and input batch instead of one per line."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            shard = batch["shard"].to_numpy()
            order = np.argsort(shard, kind="stable")
            keys, ids = digests(batch["line"].to_pylist())[order], batch["doc"].to_numpy()[order]
            own, start = np.unique(shard[order], return_index=True)
            payload = [[k.tobytes(), i.astype("<i8").tobytes()]
                       for k, i in zip(np.split(keys, start[1:]), np.split(ids, start[1:]))] if len(own) else []
            copy = [(number + int(i)) % copies for i in (ids[start] if len(own) else [])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.int32()), pa.array(copy, pa.int32()), pa.array([True] * len(own), pa.bool_()),
                 pa.array(payload, pa.list_(pa.binary()))], ["shard", "copy", "is_probe", "payload"])

    return lines.select("doc", "line", "shard").mapInArrow(pack, "shard int, copy int, is_probe boolean, payload array<binary>")


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, losses = [], [], []
        for text, dropped in zip(batch["text"], batch["dropped"].to_pylist()):
            text = text.as_py()
            lines = (text or b"").split(b"\n")
            kept = lines
            if dropped:
                gone = set(dropped)
                kept = [line for line, key in zip(lines, line_keys(text))
                        if not key or int.from_bytes(key[:8], "little", signed=True) not in gone]
            texts.append(b"\n".join(kept) if text is not None else None)
            totals.append(len(lines))
            losses.append(len(lines) - len(kept))
        yield pa.RecordBatch.from_arrays(
            [batch["row"], pa.array(texts, pa.binary()), pa.array(totals, pa.int64()), pa.array(losses, pa.int64())],
            ["row", "kept", "n_lines", "n_dropped"])


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Each document as ``row`` (without its text), with ``kept_text``,
    ``n_lines`` and ``n_dropped``. A null text stays null."""
    others = [c for c in docs.columns if c != "text"]
    row = docs.select(F.struct(*[docs[c] for c in others]).alias("row"), doc_key(docs).alias("doc"),
                      F.col("text").cast("binary").alias("text"))
    joined = row.join(repeated_lines(docs), "doc", "left").select("row", "text", "dropped")
    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(_keep, f"row {kind}, kept binary, n_lines long, n_dropped long") \
        .select("row", F.col("kept").cast("string").alias("kept_text"), "n_lines", "n_dropped")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with shared lines taken out of their texts."""
    return dedup_lines(docs).select(*[F.col("kept_text").alias(c) if c == "text" else F.col("row")[c].alias(c)
                                      for c in docs.columns])
