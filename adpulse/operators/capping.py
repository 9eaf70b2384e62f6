"""The click cap: at most ``limit`` clicks pass per cap key and local day.

The cap key is (iOS device id, ad name) compared exactly: null and empty
are distinct values, each one shared quota per ad name and day. Within a key
and day, clicks are ordered by click time, then id. The key-and-day that
reaches its ``limit + 1``-th click is blacklisted for the rest of that day.

Only the first ``limit + 1`` clicks of each key matter, so the ranking is a
``row_number() <= k`` filter, which Spark evaluates with a partial group
limit before the shuffle: a hot key (for example the empty iOS id shared by
every Android click) sends at most ``k`` rows per task, not all its clicks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.text import is_blank
from adpulse.functions.time import DEFAULT_OFFSET_MINUTES, local_day_of_millis

CAP_KEY = ["ios_device_id", "ad_name", "local_day"]
DEFAULT_LIMIT = 5
BY_CLICK_TIME = ("click_time", "id")


def with_local_day(clicks: DataFrame, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """Clicks with a known click time, plus their local day."""
    return clicks.where(F.col("click_time").isNotNull()) \
        .withColumn("local_day", local_day_of_millis("click_time", offset_minutes))


def first_k(clicks: DataFrame, k: int, order: Sequence[str] = BY_CLICK_TIME) -> DataFrame:
    """The first ``k`` clicks of each key and day, numbered ``_ordinal``."""
    w = Window.partitionBy(*CAP_KEY).orderBy(*order)
    return clicks.withColumn("_ordinal", F.row_number().over(w)).where(F.col("_ordinal") <= k)


def cap_clicks(clicks: DataFrame, limit: int = DEFAULT_LIMIT, exempt_blank: bool = False,
               offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> DataFrame:
    """Passing clicks with their ``local_day``.

    With ``exempt_blank`` every click whose iOS id is blank passes uncapped,
    so Android clicks no longer share one quota per ad name.
    """
    dated = with_local_day(clicks, offset_minutes)
    if not exempt_blank:
        return first_k(dated, limit).drop("_ordinal")
    blank = is_blank("ios_device_id")
    capped = first_k(dated.where(~blank), limit).drop("_ordinal")
    return capped.unionByName(dated.where(blank))


def blacklist(clicks: DataFrame, limit: int = DEFAULT_LIMIT,
              offset_minutes: int = DEFAULT_OFFSET_MINUTES, order: Sequence[str] = BY_CLICK_TIME) -> DataFrame:
    """Cap keys over the limit per day: when they were blacklisted (the click
    time of click ``limit + 1``) and how many clicks were rejected."""
    dated = with_local_day(clicks, offset_minutes)
    counts = dated.groupBy(*CAP_KEY).agg(F.count(F.lit(1)).alias("_clicks")).where(F.col("_clicks") > limit)
    nth = first_k(dated, limit + 1, order).where(F.col("_ordinal") == limit + 1) \
        .select(*CAP_KEY, F.col("click_time").alias("blacklisted_at"))
    cond = [nth[c].eqNullSafe(counts[c]) for c in CAP_KEY]
    joined = nth.join(counts, cond, "inner")
    return joined.select(*[nth[c] for c in CAP_KEY], "blacklisted_at",
                         (F.col("_clicks") - F.lit(limit)).alias("rejected"))
