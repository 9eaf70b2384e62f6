"""Input tables stored as one parquet folder or file per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

MESSAGE_TABLES = ("behavior_msgs", "adclick_msgs", "login_msgs", "sensor_msgs")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))
