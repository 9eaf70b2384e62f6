"""Streaming click ingest: uncapped, and capped per device, ad and local day.

The capped ingest counts clicks in broker order (timestamp, partition,
offset). Each trigger keeps a log of the clicks it saw, by local day, with
whether they passed. A new trigger reads the log of its own days only: clicks
in it are repeats and count no more, and the passed ones use up their key's
quota. No key is gathered in one task: at most ``limit`` clicks per key and
task reach the shuffle, and a trigger that runs again writes the same rows.
A day's quota is never forgotten; days whose log has been dropped by its owner
start afresh.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.time import DEFAULT_OFFSET_MINUTES
from adpulse.operators import capping
from adpulse.operators import clicks as C
from adpulse.streaming import keyed_store
from adpulse.streaming.common import start

ORDER = ["timestamp", "partition", "offset"]
LOG_SCHEMA = "id string, click_time long, ios_device_id string, ad_name string, timestamp timestamp, partition int, " \
             "offset long, passed boolean, local_day date, batch_id long"


def start_uncapped_ingest(stream: DataFrame, store_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert every writable click of each micro-batch into the click store."""
    docs = C.click_documents(C.parse_clicks(stream, dedup=False))
    return start(docs.writeStream.foreachBatch(lambda b, i: keyed_store.write_batch(b.distinct(), store_root, i)),
                 checkpoint, trigger)


def _cap_log(store_root: str) -> str:
    return store_root.rstrip("/") + "_cap"


def _read_log(spark: SparkSession, store_root: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(_cap_log(store_root))


def _write_log(rows: DataFrame, store_root: str) -> None:
    """Write one trigger's rows, replacing those of an earlier attempt."""
    rows.write.partitionBy("local_day", "batch_id").option("partitionOverwriteMode", "dynamic").mode("overwrite") \
        .parquet(_cap_log(store_root))


def start_capped_ingest(stream: DataFrame, store_root: str, checkpoint: str, limit: int = capping.DEFAULT_LIMIT,
                        offset_minutes: int = DEFAULT_OFFSET_MINUTES, trigger: dict | None = None) -> StreamingQuery:
    """Cap the click stream and upsert the passing, writable clicks into the
    store. The log beside the store also gives the blacklist."""
    spark = stream.sparkSession
    clicks = capping.with_local_day(C.parse_clicks(stream, dedup=False, carry=ORDER), offset_minutes)
    _write_log(spark.createDataFrame([], LOG_SCHEMA), store_root)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        first_day, last_day = batch.agg(F.min("local_day"), F.max("local_day")).first()
        log = _read_log(spark, store_root).where((F.col("batch_id") < batch_id) & F.col("local_day").between(first_day, last_day))
        # Ranked, then logged: kept, so that the days' log is searched once. On disk, as the batch is in memory.
        new = batch.dropDuplicates(["id"]).join(log.select("id"), "id", "left_anti").persist(StorageLevel.DISK_ONLY)
        used = log.where("passed").groupBy(*capping.CAP_KEY).agg(F.count(F.lit(1)).alias("used"))
        first = capping.first_k(new, limit, ORDER)
        same_key = [first[c].eqNullSafe(used[c]) for c in capping.CAP_KEY]
        passing = first.join(used, same_key, "left").where(F.col("_ordinal") + F.coalesce("used", F.lit(0)) <= limit) \
            .select(*[first[c] for c in C.CLICK_COLUMNS]).persist()
        keyed_store.write_batch(C.click_documents(passing, offset_minutes), store_root, batch_id)
        passed = passing.select("id", F.lit(True).alias("passed"))
        _write_log(new.join(passed, "id", "left").select(
            "id", "click_time", "ios_device_id", "ad_name", *ORDER, F.coalesce("passed", F.lit(False)).alias("passed"), "local_day",
            F.lit(batch_id).cast("long").alias("batch_id")), store_root)
        for kept in (passing, new, batch):
            kept.unpersist()

    return start(clicks.writeStream.foreachBatch(write), checkpoint, trigger)


def read_blacklist(spark: SparkSession, store_root: str, limit: int = capping.DEFAULT_LIMIT,
                   offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """Keys over the limit per local day: the time of the click that crossed
    it and the number of clicks rejected."""
    return capping.blacklist(_read_log(spark, store_root), limit, offset_minutes, ORDER)


def seed_click_store(store: DataFrame, store_root: str) -> None:
    """Start a click store from an existing table of click documents."""
    keyed_store.seed(store.select(*C.DOCUMENT_COLUMNS), store_root)


def read_click_store(spark: SparkSession, store_root: str) -> DataFrame:
    """The click store: per id, the most recently written document."""
    return keyed_store.read_latest(spark, store_root, "id").select(*C.DOCUMENT_COLUMNS)
