"""Trending items: parse the behaviour topic, count page views per item in
sliding event-time windows, and rank the top items of every window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.time import local_day_of_seconds
from adpulse.operators import behavior as B
from adpulse.operators import windows as W
from adpulse.session import fresh_dir
from adpulse.functions.text import decode_utf8
from adpulse.sources.messages import distinct_records, read_text_lines
from adpulse.sources.tables import read_table

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE


def read_behavior_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed behaviour events with replay-stable record ids."""
    msgs = read_table(spark, folder, "behavior_msgs")
    return B.behavior_events(msgs, at_most=msgs.count())


def behavior_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour records that cannot be parsed, with the reason."""
    return B.behavior_bad_lines(read_table(spark, folder, "behavior_msgs"))


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour events whose behaviour is exactly ``pv``."""
    return B.page_views(read_behavior_events(spark, folder))


def replay_behavior_file(spark: SparkSession, folder: str) -> DataFrame:
    """Back-fill from a plain text file: the topic's distinct non-null lines
    are written as text to the shared folder, read back and parsed."""
    msgs = read_table(spark, folder, "behavior_msgs").select("topic", "partition", "offset", "value")
    lines = distinct_records(msgs).where(F.col("value").isNotNull()).select(decode_utf8("value").alias("value"))
    path = fresh_dir(spark, "behavior-replay")
    lines.write.mode("errorifexists").text(path)
    return B.parse_behavior_text(read_text_lines(spark, path))


def _page_view_events(spark: SparkSession, folder: str) -> DataFrame:
    # Only the columns the ranking needs reach the dedup shuffle.
    events = read_behavior_events(spark, folder)
    # A time too large for epoch milliseconds has no window and is skipped.
    ts_ms = F.try_multiply(F.col("ts_s"), F.lit(1000))
    return B.page_views(events).select("item_id", "category_id", ts_ms.alias("ts_ms")).where(F.col("ts_ms").isNotNull())


def window_counts(spark: SparkSession, folder: str, size_ms: int, slide_ms: int, key: str = "item_id") -> DataFrame:
    """Page views per ``key`` and sliding window."""
    return W.sliding_window_counts(_page_view_events(spark, folder), key, F.col("ts_ms"), size_ms, slide_ms,
                                   at_most=read_table(spark, folder, "behavior_msgs").count())


def top_n(spark: SparkSession, folder: str, size_ms: int, slide_ms: int, n: int = 5, key: str = "item_id") -> DataFrame:
    """Per window: ranks 1..n of ``key`` by page views (count desc, key asc)."""
    return W.top_n_per_window(window_counts(spark, folder, size_ms, slide_ms, key), key, n)


def item_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per item in 10 s windows sliding by 3 s, before ranking."""
    return window_counts(spark, folder, 10 * SECOND, 3 * SECOND).select("item_id", "window_end", "view_count")


def hot_items_top5_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Top five items per 10 s window sliding by 3 s."""
    return top_n(spark, folder, 10 * SECOND, 3 * SECOND)


def hot_items_top5_30s(spark: SparkSession, folder: str) -> DataFrame:
    """Top five items per 30 s window sliding by 15 s."""
    return top_n(spark, folder, 30 * SECOND, 15 * SECOND)


def hot_items_top5_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Top five items per one-hour window sliding by five minutes."""
    return top_n(spark, folder, HOUR, 5 * MINUTE)


def hot_categories_top5_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Top five categories per one-hour window sliding by five minutes."""
    return top_n(spark, folder, HOUR, 5 * MINUTE, key="category_id")


def hot_items_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 s / 3 s ranking as one printed text block per window."""
    return W.ranking_report(hot_items_top5_10s(spark, folder))


def hot_items_banner_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 s / 15 s ranking as one framed text block per window."""
    return W.banner_report(hot_items_top5_30s(spark, folder))


def hot_items_approx_top5_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate top five items per one-hour window sliding by five minutes,
    from per-pane frequent-item sketches of bounded size."""
    return W.approx_top_n_per_window(_page_view_events(spark, folder), "item_id", F.col("ts_ms"), HOUR, 5 * MINUTE)


def item_purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: distinct users who view it, put it in the cart and buy it, and
    how many buy at or after their first view."""
    def when(kind: str, of) -> F.Column:
        return of(F.when(F.col("behavior") == kind, F.col("ts_s")))

    events = read_behavior_events(spark, folder).where(F.col("behavior").isin("pv", "cart", "buy"))
    users = events.groupBy("item_id", "user_id").agg(
        when("pv", F.min).alias("viewed"), when("cart", F.min).alias("carted"), when("buy", F.max).alias("bought"))
    counted = users.groupBy("item_id").agg(
        F.count("viewed").alias("viewers"), F.count("carted").alias("cart_users"), F.count("bought").alias("buyers"),
        F.count_if(F.col("bought") >= F.col("viewed")).alias("buyers_after_view"))
    return counted.withColumn("conversion", F.when(F.col("viewers") > 0, F.col("buyers_after_view") / F.col("viewers")))


def behavior_counts_by_type_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users per exact behaviour and local day (UTC+08:00)."""
    events = read_behavior_events(spark, folder)
    daily = events.select("behavior", local_day_of_seconds("ts_s").alias("local_day"), "user_id")
    return daily.groupBy("behavior", "local_day").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above, over the tables as views.

BEHAVIOR_EVENTS_SQL = r"""
WITH recs AS (
  SELECT DISTINCT topic, partition, "offset", value FROM behavior_msgs
), parts AS (
  SELECT topic || '_' || partition || '_' || "offset" AS record_id,
         decode(value) AS line,
         string_split(regexp_replace(decode(value), ',+$', ''), ',') AS p
  FROM recs
), typed AS (
  SELECT record_id, line, p,
         CASE WHEN regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS INTEGER) END AS category_id,
         p[4] AS behavior,
         CASE WHEN regexp_full_match(p[5], '[+-]?[0-9]+') THEN TRY_CAST(p[5] AS BIGINT) END AS ts_s
  FROM parts
), classified AS (
  SELECT *, CASE WHEN line IS NULL THEN 'null_payload'
                 WHEN len(p) < 5 THEN 'too_few_fields'
                 WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL OR ts_s IS NULL THEN 'bad_number'
            END AS reason
  FROM typed
)
"""

READ_BEHAVIOR_EVENTS_SQL = BEHAVIOR_EVENTS_SQL + """
SELECT record_id, user_id, item_id, category_id, behavior, ts_s FROM classified WHERE reason IS NULL
"""

BEHAVIOR_BAD_LINES_SQL = BEHAVIOR_EVENTS_SQL + """
SELECT record_id, line, reason FROM classified WHERE reason IS NOT NULL
"""

PAGE_VIEWS_SQL = READ_BEHAVIOR_EVENTS_SQL.replace("WHERE reason IS NULL", "WHERE reason IS NULL AND behavior = 'pv'")

REPLAY_BEHAVIOR_FILE_SQL = BEHAVIOR_EVENTS_SQL + """
SELECT user_id, item_id, category_id, behavior, ts_s FROM classified WHERE reason IS NULL
"""


def window_counts_sql(size_ms: int, slide_ms: int, key: str = "item_id") -> str:
    """Windowed page-view counts written from the window definition: ends are
    multiples of the slide with ``end - size <= t < end``."""
    return BEHAVIOR_EVENTS_SQL + f"""
, pv AS (
  SELECT {key} AS k, ts_s * 1000 AS t FROM classified WHERE reason IS NULL AND behavior = 'pv'
), expanded AS (
  SELECT k, unnest(generate_series(CAST((floor(t / {slide_ms}) + 1) * {slide_ms} AS BIGINT),
                                   CAST(floor((t + {size_ms}) / {slide_ms}) * {slide_ms} AS BIGINT),
                                   CAST({slide_ms} AS BIGINT))) AS window_end
  FROM pv
), counts AS (
  SELECT k AS {key}, window_end, count(*) AS view_count FROM expanded GROUP BY ALL
)
"""


def top_n_sql(size_ms: int, slide_ms: int, n: int = 5, key: str = "item_id") -> str:
    return window_counts_sql(size_ms, slide_ms, key) + f"""
SELECT window_end, CAST(rank AS INTEGER) AS rank, {key}, view_count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, {key} ASC) AS rank FROM counts
) WHERE rank <= {n}
"""


ITEM_WINDOW_COUNTS_SQL = window_counts_sql(10 * SECOND, 3 * SECOND) + "SELECT item_id, window_end, view_count FROM counts"
HOT_ITEMS_TOP5_10S_SQL = top_n_sql(10 * SECOND, 3 * SECOND)
HOT_ITEMS_TOP5_30S_SQL = top_n_sql(30 * SECOND, 15 * SECOND)
HOT_ITEMS_TOP5_HOURLY_SQL = top_n_sql(HOUR, 5 * MINUTE)
HOT_CATEGORIES_TOP5_HOURLY_SQL = top_n_sql(HOUR, 5 * MINUTE, key="category_id")

HOT_ITEMS_REPORT_SQL = f"""
WITH ranked AS ({HOT_ITEMS_TOP5_10S_SQL})
SELECT window_end,
       string_agg('NO ' || rank || ' ,item:' || item_id || ',views:' || view_count || chr(10), '' ORDER BY rank)
         || chr(10) || chr(10) AS report
FROM ranked GROUP BY window_end
"""

HOT_ITEMS_BANNER_REPORT_SQL = f"""
WITH ranked AS ({HOT_ITEMS_TOP5_30S_SQL})
SELECT window_end,
       repeat('=', 35) || chr(10)
       || 'window end: ' || strftime(make_timestamp((window_end - 1 + 28800000) * 1000), '%Y-%m-%d %H:%M:%S.%g') || chr(10)
       || string_agg('NO ' || rank || ': item = ' || item_id || ' views = ' || view_count || chr(10), '' ORDER BY rank)
       || repeat('=', 31) || chr(10) || chr(10) AS report
FROM ranked GROUP BY window_end
"""

ITEM_PURCHASE_FUNNEL_SQL = BEHAVIOR_EVENTS_SQL + """,
good AS (SELECT * FROM classified WHERE reason IS NULL),
views AS (SELECT item_id, user_id, min(ts_s) AS viewed FROM good WHERE behavior = 'pv' GROUP BY ALL),
later AS (SELECT g.item_id, count(DISTINCT g.user_id) AS n FROM good g JOIN views v USING (item_id, user_id)
          WHERE behavior = 'buy' AND ts_s >= viewed GROUP BY ALL),
counts AS (
  SELECT item_id, count(DISTINCT user_id) FILTER (behavior = 'pv') AS viewers,
         count(DISTINCT user_id) FILTER (behavior = 'cart') AS cart_users, count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
  FROM good WHERE behavior IN ('pv', 'cart', 'buy') GROUP BY item_id)
SELECT item_id, viewers, cart_users, buyers, coalesce(n, 0) AS buyers_after_view,
       CASE WHEN viewers > 0 THEN coalesce(n, 0) / viewers END AS conversion
FROM counts LEFT JOIN later USING (item_id)"""

BEHAVIOR_COUNTS_BY_TYPE_DAILY_SQL = BEHAVIOR_EVENTS_SQL + """
SELECT behavior, CAST(DATE '1970-01-01' + CAST(floor((ts_s + 28800) / 86400) AS INTEGER) AS DATE) AS local_day,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM classified WHERE reason IS NULL GROUP BY ALL
"""
