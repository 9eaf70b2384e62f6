"""Table writers used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a parquet table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table_where(spark: SparkSession, path: str, condition=None) -> DataFrame:
    """Read a parquet table, with an optional predicate pushed to the scan."""
    df = spark.read.parquet(path)
    return df.where(condition) if condition is not None else df


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               mode: str = "append") -> None:
    """Append rows (binary columns included) to a relational table over JDBC."""
    df.write.mode(mode).jdbc(url, table, properties=properties or {})


def print_rows(df: DataFrame, label: str | None = None, stream: bool = False, **options):
    """Print rows to the console, optionally prefixed by a label column."""
    out = df.select(F.lit(label).alias("label"), "*") if label else df
    if stream:
        return out.writeStream.format("console").options(**options).start()
    out.show(truncate=False)
    return None


def print_texts(texts: DataFrame, order_by: str, column: str = "report") -> None:
    """Print one text per row, in order, fetching one partition at a time."""
    for row in texts.orderBy(order_by).select(column).toLocalIterator():
        print(row[0])
