"""Visits: a user's events, cut wherever the user pauses.

Time is divided into slices as long as the pause, so that all events of one
user in one slice belong to one visit. Only the first and last time of each
slice are put in order to find where visits begin; a very busy user therefore
costs one short row per slice, however many events there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import saved

DEFAULT_PAUSE_S = 1800


def visits(events: DataFrame, pause_s: int = DEFAULT_PAUSE_S) -> DataFrame:
    """One row per visit of ``events`` (``user_id, item_id, behavior, ts_s``).

    A visit ends when more than ``pause_s`` seconds pass without an event. It
    has no greatest length. Times may be any long."""
    # Rounded down without leaving the range of longs.
    piece = F.expr(f"ts_s div {pause_s} - if(ts_s % {pause_s} < 0, 1, 0)")
    pieces = saved(events.groupBy("user_id", piece.alias("slice"), "item_id").agg(
        F.min("ts_s").alias("first"), F.max("ts_s").alias("last"), F.count(F.lit(1)).alias("events"),
        F.max(F.col("behavior") == "pv").alias("viewed"), F.max(F.col("behavior") == "buy").alias("bought")), "visit-pieces")

    in_order = Window.partitionBy("user_id").orderBy("slice")
    pause = F.try_subtract(F.col("first"), F.lag("last").over(in_order))
    slices = pieces.groupBy("user_id", "slice").agg(F.min("first").alias("first"), F.max("last").alias("last")) \
        .withColumn("begins", F.coalesce(pause > pause_s, F.lit(True))) \
        .select("user_id", "slice", F.max(F.when(F.col("begins"), F.col("first"))).over(in_order).alias("visit_start"))

    items = pieces.join(slices, ["user_id", "slice"]).groupBy("user_id", "visit_start", "item_id").agg(
        F.max("last").alias("last"), F.sum("events").alias("events"), F.max("viewed").alias("viewed"), F.max("bought").alias("bought"))
    return items.groupBy("user_id", "visit_start").agg(
        F.max("last").alias("visit_end"), F.sum("events").alias("events"),
        F.count_if("viewed").alias("items_viewed"), F.count_if("bought").alias("items_bought"))
