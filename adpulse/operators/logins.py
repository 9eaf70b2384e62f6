"""Logins: parsing and the validity filters in front of attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import is_blank, json_int, json_long, text_or_null_word
from adpulse.operators.devices import has_device_id
from adpulse.operators.json_messages import parse_objects, unusable_messages
from adpulse.sources.messages import distinct_records

# Wire names of the login JSON, in their documented order.
LOGIN_WIRE_FIELDS = ["id", "platform", "loginTime", "isNew", "iosDeviceid", "imei", "oaid", "androidId",
                     "adId", "adName"]
LOGIN_COLUMNS = ["uid", "user_id", "platform", "login_time", "is_new", "ios_device_id", "imei", "oaid",
                 "android_id", "ad_id", "ad_name"]


def parse_logins(msgs: DataFrame, dedup: bool = True, carry: list[str] | None = None, on_error: str = "reject") -> DataFrame:
    """Typed logins, one per distinct good record.

    ``uid`` is ``record_id _ id`` (a null id written ``null``): stable across
    replays and unique per record. ``user_id`` is the message's id as text.
    ``carry`` names envelope columns to keep.
    """
    j = F.col("j")
    objs = parse_objects(msgs, LOGIN_WIRE_FIELDS, carry=carry, on_error=on_error)
    logins = objs.select(
        F.concat_ws("_", F.col("record_id"), text_or_null_word(j["id"])).alias("uid"),
        j["id"].alias("user_id"),
        json_int(j["platform"]).alias("platform"),
        json_long(j["loginTime"]).alias("login_time"),
        json_int(j["isNew"]).alias("is_new"),
        j["iosDeviceid"].alias("ios_device_id"),
        j["imei"].alias("imei"),
        j["oaid"].alias("oaid"),
        j["androidId"].alias("android_id"),
        j["adId"].alias("ad_id"),
        j["adName"].alias("ad_name"),
        *(carry or []),
    )
    return distinct_records(logins) if dedup else logins


def unusable_logins(msgs: DataFrame) -> DataFrame:
    """Login deliveries without a readable object or any device id, with payload and reason."""
    def problem(j):
        ids = [is_blank(j[f]) for f in ("iosDeviceid", "imei", "oaid", "androidId")]
        return F.when(ids[0] & ids[1] & ids[2] & ids[3], "no_device_id")

    return unusable_messages(msgs, LOGIN_WIRE_FIELDS, problem)


def invalid_logins(logins: DataFrame) -> DataFrame:
    """Logins whose four device ids are all blank, whatever ``is_new`` is."""
    return logins.where(~has_device_id())


def valid_new_logins(logins: DataFrame) -> DataFrame:
    """New users (``is_new == 1``; null is not new) with some device id."""
    return logins.where((F.col("is_new") == 1) & has_device_id())
