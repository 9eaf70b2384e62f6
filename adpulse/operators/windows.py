"""Sliding event-time windows, per-window top-N rankings and their reports.

A window is half-open ``[end - size, end)`` and named by its end, in epoch
milliseconds; ends fall on every multiple of the slide since the epoch, so
an event belongs to ``size / slide`` windows (rounded up or down). Empty
windows give no row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.text import text_or_null_word
from adpulse.functions.time import floor_div, format_local_millis
from adpulse.operators.rows import ROWS_PER_TASK, dealt


def window_ends(ts_ms, size_ms: int, slide_ms: int) -> Column:
    """Array of the ends of all windows holding the event time ``ts_ms``.

    Pure long arithmetic, so it is exact for any representable time:
    ends ``e`` with ``e - size <= t < e`` and ``e`` a multiple of the slide.
    """
    t = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    # try_ arithmetic: a time at the edge of the long range has no window.
    first = F.try_multiply(floor_div(t, slide_ms) + F.lit(1), F.lit(slide_ms))
    last = F.try_multiply(floor_div(F.try_add(t, F.lit(size_ms)), slide_ms), F.lit(slide_ms))
    return F.when(first <= last, F.sequence(first, last, F.lit(slide_ms).cast("long")))


# A window's keys are counted in at most so many tasks. Each sends only its own
# top keys to the ranking, whose input so depends on the number of windows.
SHARES = 16


def sliding_window_counts(events: DataFrame, key: str, ts_ms: Column, size_ms: int, slide_ms: int,
                          count_col: str = "view_count", at_most: int | None = None) -> DataFrame:
    """Count events per key and window: ``(key, window_end, count)``.

    Events are counted per pane first, the longest stretch that no window
    cuts, and the panes' counts are then added up for each window. Given that
    there are ``at_most`` so many events, both are dealt out to tasks of a
    limited number of rows: a key's events in one pane to one task, which only
    counts them, and a window's keys to a few tasks.
    """
    pane = math.gcd(size_ms, slide_ms)
    timed = events.select(key, floor_div(ts_ms, pane).alias("pane"))
    if at_most is not None:
        timed = dealt(timed, at_most, ROWS_PER_TASK, key, "pane")
    panes = timed.groupBy(key, "pane").agg(F.count(F.lit(1)).alias("n"))
    ends = window_ends(F.try_multiply(F.col("pane"), F.lit(pane)), size_ms, slide_ms)
    share = F.pmod(F.hash(key), F.lit(SHARES)).alias("share")
    parts = panes.select(key, share, F.explode(ends).alias("window_end"), "n")
    if at_most is not None:
        parts = dealt(parts, at_most * math.ceil(size_ms / slide_ms), ROWS_PER_TASK, "window_end", "share")
    return parts.groupBy(key, "share", "window_end").agg(F.sum("n").alias(count_col)).drop("share")


def top_n_per_window(counts: DataFrame, key: str, n: int, count_col: str = "view_count",
                     partition_col: str = "window_end") -> DataFrame:
    """Keep ranks 1..n per window, by count descending then key ascending.

    Ties get distinct ranks. The ``row_number() <= n`` filter lets Spark
    insert a partial group limit before the shuffle, so each task sends at
    most ``n`` rows per window however large the catalogue.
    """
    w = Window.partitionBy(partition_col).orderBy(F.col(count_col).desc(), F.col(key).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(partition_col, F.col("rank").cast("int").alias("rank"), key, count_col)


def ranked_lists(ranked: DataFrame, key: str = "item_id", count_col: str = "view_count") -> DataFrame:
    """One row per window: ``top``, its (rank, key, views) entries in rank order
    (at most n rows per window)."""
    entry = F.struct("rank", F.col(key).alias("key"), F.col(count_col).alias("views"))
    return ranked.groupBy("window_end").agg(F.array_sort(F.collect_list(entry)).alias("top"))


def _lines(top: Column, before_key: str, before_views: str) -> Column:
    return F.array_join(F.transform(top, lambda x: F.concat(
        F.lit("NO "), x["rank"].cast("string"), F.lit(before_key), text_or_null_word(x["key"]),
        F.lit(before_views), x["views"].cast("string"), F.lit("\n"))), "")


def ranking_text(top: Column) -> Column:
    """``NO {rank} ,item:{id},views:{count}`` per rank, each line ended by a
    newline, and two more newlines at the end."""
    return F.concat(_lines(top, " ,item:", ",views:"), F.lit("\n\n"))


def banner_text(window_end: Column, top: Column, offset_minutes: int = 480) -> Column:
    """A framed report, headed by the window's last millisecond in local time
    (``yyyy-MM-dd HH:mm:ss.SSS`` at the given UTC offset)."""
    last = format_local_millis(window_end - F.lit(1), offset_minutes, "yyyy-MM-dd HH:mm:ss.SSS", with_offset=False)
    return F.concat(F.lit("=" * 35 + "\nwindow end: "), last, F.lit("\n"),
                    _lines(top, ": item = ", " views = "), F.lit("=" * 31 + "\n\n"))


def ranking_report(ranked: DataFrame, key: str = "item_id", count_col: str = "view_count") -> DataFrame:
    """One text block per window."""
    return ranked_lists(ranked, key, count_col).select("window_end", ranking_text(F.col("top")).alias("report"))


def banner_report(ranked: DataFrame, key: str = "item_id", count_col: str = "view_count",
                  offset_minutes: int = 480) -> DataFrame:
    """One framed text block per window."""
    return ranked_lists(ranked, key, count_col) \
        .select("window_end", banner_text(F.col("window_end"), F.col("top"), offset_minutes).alias("report"))


def approx_top_n_per_window(events: DataFrame, key: str, ts_ms: Column, size_ms: int, slide_ms: int,
                            n: int = 5, max_items: int = 100_000, candidates: int = 50) -> DataFrame:
    """Approximate top ``n`` keys per sliding window from bounded-memory
    frequent-item sketches: ``(window_end, rank, key, estimated_count)``.

    Events are not expanded into their windows. Time is cut into panes of
    ``gcd(size, slide)``, one sketch (tracking at most ``max_items`` keys) is
    built per pane, and each window merges the sketches of its panes, so a
    catalogue of any size costs at most ``max_items`` counters per pane and
    per window. Estimates are re-ranked by count descending, then key
    ascending, so ties resolve as in the exact ranking.
    """
    pane = math.gcd(size_ms, slide_ms)
    sketches = events.select(F.col(key), floor_div(ts_ms, pane).alias("pane")) \
        .groupBy("pane").agg(F.expr(f"approx_top_k_accumulate({key}, {max_items})").alias("sketch"))
    pane_end = (F.col("pane") + F.lit(1)) * F.lit(pane)
    first = floor_div(pane_end + F.lit(slide_ms - 1), slide_ms) * F.lit(slide_ms)
    last = floor_div(pane_end - F.lit(pane) + F.lit(size_ms), slide_ms) * F.lit(slide_ms)
    per_window = sketches.select(F.explode(F.sequence(first, last, F.lit(slide_ms).cast("long"))).alias("window_end"),
                                 "sketch")
    merged = per_window.groupBy("window_end").agg(F.expr(f"approx_top_k_combine(sketch, {max_items})").alias("sketch"))
    top = merged.select("window_end", F.expr(f"approx_top_k_estimate(sketch, {candidates})").alias("top"))
    ordered = top.select("window_end", F.sort_array(F.transform(
        "top", lambda x: F.struct((-x["count"]).alias("neg"), x["item"].alias("k")))).alias("top"))
    return ordered.select("window_end", F.posexplode(F.slice("top", 1, n)).alias("pos", "t")).select(
        "window_end", (F.col("pos") + 1).cast("int").alias("rank"), F.col("t.k").alias(key),
        (-F.col("t.neg")).cast("long").alias("estimated_count"))
