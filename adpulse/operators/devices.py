"""Device ids: four kinds per click or login, compared exactly within a kind.

An ``imei`` never matches an ``oaid``: every id is handled as the pair
(kind, value). Blank ids (null or only white space) identify nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import is_blank

# Id kinds and the columns that hold them.
DEVICE_KINDS = [("ios", "ios_device_id"), ("imei", "imei"), ("oaid", "oaid"), ("android", "android_id")]


def device_ids(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per non-blank device id of each input row: ``keep`` + (kind, value)."""
    pairs = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value"))
                      for kind, column in DEVICE_KINDS])
    exploded = df.select(*keep, F.inline(pairs))
    return exploded.where(~is_blank("value"))


def has_device_id():
    """True when some device id of the row is not blank."""
    cond = None
    for _, column in DEVICE_KINDS:
        c = ~is_blank(column)
        cond = c if cond is None else (cond | c)
    return cond
