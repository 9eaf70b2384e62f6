"""Ad clicks: parsing, click documents, rejects and the keyed click store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import json_int, json_long, text_or_null_word
from adpulse.functions.time import DEFAULT_OFFSET_MINUTES, format_local_millis
from adpulse.operators.json_messages import parse_objects, unusable_messages
from adpulse.operators.rows import check_on_error, fail_if
from adpulse.sources.messages import distinct_records

# Wire names of the click JSON, in their documented order.
CLICK_WIRE_FIELDS = ["id", "platform", "clickId", "clickTime", "iosDeviceid", "imei", "oaid",
                     "androidId", "adId", "adName"]
DEVICE_COLUMNS = ["ios_device_id", "imei", "oaid", "android_id"]
CLICK_COLUMNS = ["id", "platform", "click_id", "click_time", *DEVICE_COLUMNS, "ad_id", "ad_name"]
DOCUMENT_COLUMNS = ["id", "platform", "click_id", "click_time", "click_time_date", *DEVICE_COLUMNS,
                    "ad_id", "ad_name"]


def parse_clicks(msgs: DataFrame, dedup: bool = True, carry: list[str] | None = None,
                 on_error: str = "reject") -> DataFrame:
    """Typed clicks, one per distinct good record.

    The message's own id is replaced by ``record_id _ platform _ clickId``
    (a null part written ``null``), so a click re-sent under a new offset
    gets a new id and replays of one record keep theirs.
    """
    carry = carry or []
    objs = parse_objects(msgs, CLICK_WIRE_FIELDS, carry=carry, on_error=on_error)
    j = F.col("j")
    platform = json_int(j["platform"])
    clicks = objs.select(
        F.concat_ws("_", F.col("record_id"), text_or_null_word(platform), text_or_null_word(j["clickId"])).alias("id"),
        platform.alias("platform"),
        j["clickId"].alias("click_id"),
        json_long(j["clickTime"]).alias("click_time"),
        j["iosDeviceid"].alias("ios_device_id"),
        j["imei"].alias("imei"),
        j["oaid"].alias("oaid"),
        j["androidId"].alias("android_id"),
        j["adId"].alias("ad_id"),
        j["adName"].alias("ad_name"),
        *carry,
    )
    return distinct_records(clicks) if dedup else clicks


def document_problem(platform="platform", click_time="click_time") -> F.Column:
    """Why a click cannot be stored: ``null_platform``, ``null_click_time`` or null."""
    return F.when(F.isnull(platform), "null_platform").when(F.isnull(click_time), "null_click_time")


def unusable_clicks(msgs: DataFrame) -> DataFrame:
    """Click deliveries that give no document, with payload and reason."""
    return unusable_messages(msgs, CLICK_WIRE_FIELDS, lambda j: document_problem(json_int(j["platform"]), json_long(j["clickTime"])))


def click_documents(clicks: DataFrame, offset_minutes: int = DEFAULT_OFFSET_MINUTES,
                    on_error: str = "reject") -> DataFrame:
    """Writable clicks as stored documents, with the formatted local click time.

    ``on_error="reject"`` skips unwritable clicks (see ``click_rejects``);
    ``"fail"`` stops the job at the first one."""
    check_on_error(on_error)
    if on_error == "fail":
        clicks = fail_if(clicks, document_problem(), F.col("id"))
    ok = clicks.where(document_problem().isNull())
    return ok.select(*[F.col(c) for c in CLICK_COLUMNS[:4]],
                     format_local_millis("click_time", offset_minutes).alias("click_time_date"),
                     *DEVICE_COLUMNS, "ad_id", "ad_name")


def click_rejects(clicks: DataFrame) -> DataFrame:
    """Clicks that cannot become documents, with the reason."""
    return clicks.select("id", document_problem().alias("reason")).where(F.col("reason").isNotNull())


def upsert_by_key(store: DataFrame, docs: DataFrame, key: str = "id") -> DataFrame:
    """The store after writing ``docs``: a document replaces the stored one
    with the same key or is added. ``docs`` must hold one row per key.

    Written as an anti-join plus union, so only the key column of the new
    documents takes part in the join; Spark picks broadcast or sort-merge
    from the measured sizes.
    """
    kept = store.join(docs.select(key), on=key, how="left_anti")
    return kept.unionByName(docs.select(*store.columns))
