"""Streaming attribution: each micro-batch of new logins is looked up once
against the click store as it is at that moment (re-read every trigger), and
its result is written per batch. A login whose click is not stored yet stays
unattributed; it is not retried, also not when its record is delivered again:
readers keep the first result of each login."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.operators import attribution as A
from adpulse.operators import logins as L
from adpulse.operators.devices import device_ids
from adpulse.streaming import keyed_store
from adpulse.streaming.common import start


def clicks_sharing_ids(spark: SparkSession, logins: DataFrame, click_store_root: str) -> DataFrame:
    """The stored clicks that ever carried a device id of the logins, each as
    last written, with the fields attribution reads. Only these are resolved to
    their latest document, so a trigger does not aggregate the whole store."""
    rows = keyed_store.read_rows(spark, click_store_root).select("batch_id", *A.CLICK_FIELDS)
    wanted = device_ids(logins, keep=["uid"]).select("kind", "value").distinct()
    ids = device_ids(rows, keep=["id"]).join(wanted, ["kind", "value"], "left_semi").select("id").distinct()
    return keyed_store.resolve(rows.join(ids, "id", "left_semi"), "id", [F.col("batch_id")])


def start_attribution(spark: SparkSession, login_stream: DataFrame, click_store_root: str, activation_root: str,
                      checkpoint: str, reject_root: str | None = None, unattributed_root: str | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Attribute new logins as they arrive; optionally keep the rejected and
    the unattributed logins of every batch."""
    logins = L.valid_new_logins(L.parse_logins(login_stream, dedup=False))

    def attribute(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            won = A.attribute_last_click(batch, clicks_sharing_ids(spark, batch, click_store_root)).persist()
            results = batch.select("uid").distinct().join(A.activation_documents(won), "uid", "left")
            keyed_store.write_batch(results, activation_root, batch_id)
            if reject_root:
                keyed_store.write_batch(A.activation_rejects(won), reject_root, batch_id)
            if unattributed_root:
                missed = batch.join(won.select("uid"), "uid", "left_anti").select("uid", "user_id", "login_time")
                keyed_store.write_batch(missed, unattributed_root, batch_id)
            won.unpersist()
        finally:
            batch.unpersist()

    return start(logins.writeStream.foreachBatch(attribute), checkpoint, trigger)


def read_activations(spark: SparkSession, activation_root: str) -> DataFrame:
    """The activation store: one row per credited click, the greatest
    (first_login_time, uid) winning across all batches."""
    rows = keyed_store.read_rows(spark, activation_root)
    columns = ["doc_id", "uid", *[c for c in rows.columns if c not in ("doc_id", "uid", "batch_id")]]
    first = rows.groupBy("uid").agg(F.min_by(F.struct(*columns), "batch_id").alias("result"))
    return A.collapse_activations(first.select("result.*").where(F.col("doc_id").isNotNull()))
