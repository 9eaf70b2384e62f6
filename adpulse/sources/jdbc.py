"""Relational tables over JDBC (rule and audience tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, where: str | None = None, limit: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a table; the predicate and limit are pushed to the database."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    if where:
        df = df.where(where)
    if limit is not None:
        df = df.limit(limit)
    return df
