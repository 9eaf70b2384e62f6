"""A keyed table on plain parquet, written once per micro-batch.

Each micro-batch writes its rows to ``<root>/batch_id=<n>``, replacing that
folder if the batch is replayed after a failure; a reader resolves each key
to one row. Writes are therefore idempotent, and a store can be seeded with
an initial table as batch ``-1``. Spark marks a batch's folder once all its
files are in place, and readers follow only marked folders: who reads during a
write sees the store without the batch or with all of it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEED_BATCH = -1


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows (replacing an earlier attempt of that batch)."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def seed(df: DataFrame, root: str) -> None:
    """Start the store with an existing table."""
    write_batch(df, root, SEED_BATCH)


def finished_batches(spark: SparkSession, root: str) -> list[str]:
    """The folders of completely written batches."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(root, "batch_id=*", "_SUCCESS"))
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(str(mark.getPath().getParent()) for mark in found or [])


def read_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows of finished batches with their ``batch_id``."""
    return spark.read.option("basePath", root).parquet(*finished_batches(spark, root) or [root])


def resolve(rows: DataFrame, key: str, prefer: list[Column]) -> DataFrame:
    """One row per key: the one greatest in ``prefer`` (a partial aggregation,
    so a hot key is combined in every task before the shuffle)."""
    columns = [c for c in rows.columns if c != "batch_id"]
    best = rows.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*prefer)).alias("_row"))
    return best.select(*[F.col("_row")[c].alias(c) for c in columns])


def read_latest(spark: SparkSession, root: str, key: str) -> DataFrame:
    """One row per key: the most recently written one."""
    return resolve(read_rows(spark, root), key, [F.col("batch_id")])


def compact(spark: SparkSession, root: str, new_root: str, key: str) -> None:
    """Write the resolved store (one row per key) as the seed of a new store
    folder. Readers of a long-running store then scan one table instead of
    every batch written so far; the old folder is left for its owner to drop."""
    seed(read_latest(spark, root, key), new_root)
