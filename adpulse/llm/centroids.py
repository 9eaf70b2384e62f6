"""Clustering vectors around centroids with heaps of distance bounds.

Lloyd's rounds with exact integer arithmetic: every vector belongs to its
nearest centroid (the smaller number on ties) and every centroid moves to the
floor of its vectors' mean; a centroid without vectors stays.

Vectors lie in blocks. In each block every cluster keeps a heap of its
vectors' gaps: how much farther the second nearest centroid is than the own
one. A gap shrinks in a round by at most the own centroid's move plus the
largest other move. Instead of updating gaps, a cluster adds these moves up,
and a gap is stored together with the sum at that time. So the vectors that
could have changed cluster are those at the top of the heap, up to the
cluster's present sum; only these are popped and compared with all centroids
again. An array in ascending order is a heap, and that is how heaps are kept.

Blocks are dealt to tasks once and persisted; a round shuffles only the heaps
(12 bytes a vector) and returns the changes of the clusters' sums, added up
by Spark.

Vectors with another number of components, or with null or non-finite ones,
are left out. Scaled components are held to +-2**27, so that every squared
distance fits a long. Each row is a vector of its own, also if it repeats
another or its id is null; null ids are never chosen as first centroids while
others are left. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import NULL_ID, id_of
from adpulse.session import drop_dir, fresh_dir

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
SEED = 3
LARGEST = 1 << 27
#: Share of the distances by which gaps are held too small, against rounding.
MARGIN = 1e-9

#: Keys and rows of one cluster's vectors in a block, ascending by key.
Heap = tuple[np.ndarray, np.ndarray]


def _blocks(dimensions: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each batch: the ids and scaled components of its vectors."""
    first = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(batches):
        whole = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["vector"]), dimensions), False))
        values = whole["vector"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, dimensions)
        finite = np.isfinite(values).all(axis=1)
        with np.errstate(over="ignore"):
            scaled = np.clip(np.floor(values[finite] * SCALE), -LARGEST, LARGEST).astype("<i4")
        if len(scaled):
            ids = whole["id"].to_numpy()[finite].astype("<i8")
            yield pa.RecordBatch.from_arrays([pa.array([first + number]), pa.array([ids.tobytes()]), pa.array([scaled.tobytes()])],
                                             ["block", "ids", "vectors"])


def _first_choices(count: int, dimensions: int, seed: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The vectors of each block whose ids hash lowest."""
    for batch in batches:
        for ids, vectors in zip(batch["ids"], batch["vectors"]):
            ids = np.frombuffer(ids.as_py(), "<i8").tolist()
            digests = ["none" if i == NULL_ID else hashlib.sha256(f"{seed}:{i}".encode()).hexdigest() for i in ids]
            vectors = np.frombuffer(vectors.as_py(), "<i4").reshape(-1, dimensions).tolist()
            best = sorted(zip(digests, vectors))[:count]
            yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in best]), pa.array([v for _, v in best], pa.list_(pa.int64()))],
                                             ["digest", "vector"])


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each vector to each centroid, exact."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def advance(vectors: np.ndarray, heaps: list[Heap] | None, centroids: np.ndarray, moved: np.ndarray) -> tuple[list[Heap], np.ndarray]:
    """Pop the vectors whose gap is used up, compare them with all centroids
    and push them again. Returns the heaps, and for each cluster the change of
    its number of vectors and of their sum. Without heaps all vectors are new."""
    clusters = len(centroids)
    change = np.zeros((clusters, vectors.shape[1] + 1), np.int64)

    def account(cluster: int, rows: np.ndarray, sign: int) -> None:
        change[cluster] += sign * np.append(vectors[rows].sum(axis=0), len(rows))

    if heaps is None:
        popped, heaps = np.arange(len(vectors)), [(np.empty(0), np.empty(0, np.int64))] * clusters
    else:
        due = [np.searchsorted(keys, moved[c], side="right") for c, (keys, _) in enumerate(heaps)]
        for c, n in enumerate(due):
            account(c, heaps[c][1][:n], -1)
        popped = np.concatenate([rows[:n] for n, (_, rows) in zip(due, heaps)])
        heaps = [(keys[n:], rows[n:]) for n, (keys, rows) in zip(due, heaps)]
    if not len(popped):
        return heaps, change

    found = distances(vectors[popped], centroids)
    nearest = found.argmin(axis=1)
    if clusters == 1:
        gap = np.full(len(popped), np.inf)
    else:
        low, second = np.sqrt(np.partition(found, 1, axis=1)[:, :2].astype(float)).T
        gap = second - low - MARGIN * (second + low + moved[nearest] + 1)
    out = []
    for c, (keys, rows) in enumerate(heaps):
        own = nearest == c
        account(c, popped[own], 1)
        keys, rows = np.append(keys, gap[own] + moved[c]), np.append(rows, popped[own])
        order = np.argsort(keys, kind="stable")
        out.append((keys[order], rows[order]))
    return out, change


def _read(row: dict, dimensions: int) -> tuple[np.ndarray, list[Heap] | None]:
    vectors = np.frombuffer(row["vectors"], "<i4").reshape(-1, dimensions).astype(np.int64)
    if row["sizes"] is None:
        return vectors, None
    ends = np.cumsum(row["sizes"])[:-1]
    return vectors, list(zip(np.split(np.frombuffer(row["keys"], "<f8"), ends), np.split(np.frombuffer(row["rows"], "<i4").astype(np.int64), ends)))


def _round(centroids: np.ndarray, moved: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            vectors, heaps = _read(row, centroids.shape[1])
            heaps, change = advance(vectors, heaps, centroids, moved)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["block"]]), pa.array([[len(k) for k, _ in heaps]], pa.list_(pa.int32())),
                 pa.array([np.concatenate([k for k, _ in heaps]).astype("<f8").tobytes()]),
                 pa.array([np.concatenate([r for _, r in heaps]).astype("<i4").tobytes()]), pa.array([change.ravel().tolist()], pa.list_(pa.int64()))],
                ["block", "sizes", "keys", "rows", "change"])


def _placed(centroids: np.ndarray, moved: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            vectors, heaps = _read(row, centroids.shape[1])
            cluster = np.empty(len(vectors), np.int32)
            for c, (_, rows) in enumerate(advance(vectors, heaps, centroids, moved)[0]):
                cluster[rows] = c
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(row["ids"], "<i8")), pa.array(cluster), pa.array(((vectors - centroids[cluster]) ** 2).sum(axis=1))],
                ["id", "cluster", "distance"])


def _moves(before: list[list[int]], after: list[list[int]]) -> np.ndarray:
    """By how much the gaps of each cluster's vectors can have shrunk."""
    own = np.sqrt([float(sum((a - b) ** 2 for a, b in zip(*pair))) for pair in zip(before, after)])
    return np.array([own[c] + max(np.delete(own, c), default=0.0) for c in range(len(own))])


def clustered(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", clusters: int = CLUSTERS,
              rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = SEED) -> tuple[DataFrame, list[list[int]]]:
    """One row per vector: ``id``, ``cluster`` and ``distance`` (squared, to
    the cluster's centroid); and the centroids."""
    spark = vectors.sparkSession
    state = "block long, sizes array<int>, keys binary, rows binary, change array<long>"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_ID).cast("long"))
    blocks = vectors.select(key.alias("id"), F.col(vector_column).cast("array<double>").alias("vector")) \
        .mapInArrow(partial(_blocks, dimensions), "block long, ids binary, vectors binary").repartition(parts, "block").persist()
    chosen = blocks.mapInArrow(partial(_first_choices, clusters, dimensions, seed), "digest string, vector array<long>") \
        .orderBy("digest", "vector").limit(clusters).collect()
    centroids = [list(r["vector"]) for r in chosen]
    sums, moved = [[0] * (dimensions + 1) for _ in centroids], np.zeros(len(centroids))

    def with_heaps(path: str | None) -> DataFrame:
        if path is None:
            return blocks.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("sizes", "array<int>"), ("keys", "binary"), ("rows", "binary"))])
        return blocks.join(spark.read.parquet(path).drop("change"), "block")

    heaps = None
    for _ in range(rounds if centroids else 0):
        path = fresh_dir(spark, "cluster-heaps")
        with_heaps(heaps).mapInArrow(partial(_round, np.array(centroids), moved), state).write.parquet(path)
        if heaps:
            drop_dir(spark, heaps)
        heaps = path
        changes = spark.read.parquet(path).select(F.posexplode("change").alias("at", "by")).where("by != 0") \
            .groupBy("at").agg(F.sum(F.col("by").cast("decimal(38,0)")).alias("by")).collect()
        for r in changes:
            sums[r["at"] // (dimensions + 1)][r["at"] % (dimensions + 1)] += int(r["by"])
        before, centroids = centroids, [[x // s[-1] for x in s[:-1]] if s[-1] else c for s, c in zip(sums, centroids)]
        if before == centroids:
            break
        moved = moved + _moves(before, centroids)
    path = fresh_dir(spark, "clusters")
    with_heaps(heaps).mapInArrow(partial(_placed, np.array(centroids).reshape(-1, dimensions), moved), "id long, cluster int, distance long") \
        .write.parquet(path)
    blocks.unpersist()
    if heaps:
        drop_dir(spark, heaps)
    return spark.read.parquet(path).withColumn("id", id_of(F.col("id"))), centroids


def with_inertia(placed: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add each cluster's and all clusters' summed distances, and the digest
    of the cluster's centroid. Sums beyond a long become null."""
    spark = placed.sparkSession
    digests = spark.createDataFrame([(c, hashlib.sha256(",".join(map(str, x)).encode()).hexdigest()) for c, x in enumerate(centroids)],
                                    "cluster int, centroid_sha256 string")
    sums = placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own")).collect()
    inertia = spark.createDataFrame([(r["cluster"], r["own"], sum(s["own"] for s in sums)) for r in sums],
                                    "cluster int, own decimal(38,0), everywhere decimal(38,0)")
    return placed.join(F.broadcast(digests.join(inertia, "cluster")), "cluster").select(
        "id", "cluster", "distance", F.col("own").try_cast("long").alias("cluster_inertia"),
        F.col("everywhere").try_cast("long").alias("inertia"), "centroid_sha256")
