"""Broker records: the envelope (topic, partition, offset, timestamp, value).

A record is named by (topic, partition, offset). A consumer can see one
record twice (redelivery); such copies are whole-row repeats, so every job
counts each record once by dropping repeats on that key. The replay-stable
record id is ``topic_partition_offset``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.text import decode_utf8
from adpulse.operators.rows import ROWS_PER_TASK, dealt

RECORD_KEY = ["topic", "partition", "offset"]

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])


def record_id() -> Column:
    """``topic_partition_offset``: stable across replays of the same record."""
    return F.concat_ws("_", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))


def distinct_records(msgs: DataFrame, at_most: int | None = None) -> DataFrame:
    """One row per broker record; redelivered copies collapse.

    Copies are whole-row repeats, and every column a job projects is a
    function of the row, so copies stay equal after projection and a plain
    ``distinct`` over the record key and the projected columns removes them.
    That runs as a hash aggregation with map-side combining (a ``first``
    per key over string columns would fall back to a sort aggregation). Call
    it after projecting the columns a job needs, so the shuffle carries
    narrow rows. Given that there are ``at_most`` so many rows, they are dealt
    out by record to tasks of a limited number of rows.
    """
    return (msgs if at_most is None else dealt(msgs, at_most, ROWS_PER_TASK, *RECORD_KEY)).distinct()


def with_payload(msgs: DataFrame) -> DataFrame:
    """Add ``record_id`` and the UTF-8 text ``payload`` (null for a null value)."""
    return msgs.withColumn("record_id", record_id()).withColumn("payload", decode_utf8("value"))


def message_record_ids(*tables: DataFrame) -> DataFrame:
    """Every distinct record of the given topics with its id and payload text."""
    parts = [distinct_records(t.select("topic", "partition", "offset", "value")) for t in tables]
    unioned = reduce(DataFrame.unionByName, parts)
    return unioned.select(record_id().alias("record_id"), "topic", decode_utf8("value").alias("payload"))


def parse_topic_list(topics: str) -> list[str]:
    """Topic names from a comma-separated list, surrounding spaces trimmed."""
    return [t.strip() for t in topics.split(",") if t.strip()]


def select_topics(messages: DataFrame, topics: str) -> DataFrame:
    """Distinct records of the listed topics, as a multi-topic subscription
    delivers them: record id, topic, partition, offset and payload text.
    A listed topic with no records contributes nothing."""
    names = parse_topic_list(topics)
    picked = messages.select("topic", "partition", "offset", "value").where(F.col("topic").isin(names))
    return distinct_records(picked).select(
        record_id().alias("record_id"), "topic", "partition", "offset", decode_utf8("value").alias("payload"))


def read_broker_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                       starting_offsets: str = "earliest", committed_only: bool = True,
                       extra_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one or more broker topics (comma-separated) as a stream.

    ``starting_offsets`` applies only when the query has no checkpoint; a
    restarted query resumes from its checkpointed offsets. By default all
    records are read from the earliest one on, of committed transactions only.
    Offsets are tracked in the checkpoint, not committed to the broker.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(parse_topic_list(topics)))
              .option("startingOffsets", starting_offsets))
    if committed_only:
        reader = reader.option("kafka.isolation.level", "read_committed")
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select("topic", "partition", "offset", "timestamp", "value")


def read_message_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a folder of envelope parquet files as a stream, for back-fills and tests."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_text_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Lines of a plain text file (or folder) as a ``line`` column."""
    reader = spark.readStream if stream else spark.read
    return reader.text(path).withColumnRenamed("value", "line")
