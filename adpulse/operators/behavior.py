"""Behaviour events: ``userId,itemId,categoryId,behavior,timestamp`` lines.

Fields are bound by position; extra fields are ignored. Fields 1, 2 and 5
are base-10 longs, field 3 an int (optional sign, no spaces); field 4 is
kept exactly as sent, so ``PV`` and `` pv`` are their own behaviours. The
timestamp is in epoch seconds and is never repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import decode_utf8, split_fields, strict_int, strict_long
from adpulse.operators.rows import check_on_error, fail_if, rows_where
from adpulse.sources.messages import RECORD_KEY, distinct_records, record_id

EVENT_COLUMNS = ["user_id", "item_id", "category_id", "behavior", "ts_s"]
PAGE_VIEW = "pv"


def parse_behavior_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the five typed fields and ``reason`` (null for a good line,
    else ``null_payload``, ``too_few_fields`` or ``bad_number``)."""
    parts = split_fields(line_col, max_fields=6)
    df = lines.withColumn("_parts", parts)
    p = F.col("_parts")
    df = df.select(
        "*",
        strict_long(F.get(p, 0)).alias("user_id"),
        strict_long(F.get(p, 1)).alias("item_id"),
        strict_int(F.get(p, 2)).alias("category_id"),
        F.get(p, 3).alias("behavior"),
        strict_long(F.get(p, 4)).alias("ts_s"),
    )
    reason = (F.when(F.col(line_col).isNull(), "null_payload")
              .when(F.size(p) < 5, "too_few_fields")
              .when(F.col("user_id").isNull() | F.col("item_id").isNull()
                    | F.col("category_id").isNull() | F.col("ts_s").isNull(), "bad_number"))
    return df.withColumn("reason", reason).drop("_parts")


def _parsed_messages(msgs: DataFrame) -> DataFrame:
    lines = msgs.select(*RECORD_KEY, decode_utf8("value").alias("line"))
    return parse_behavior_lines(lines)


def parsed_envelopes(msgs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Every record (repeats not dropped) with its parsed fields and reason."""
    carry = [c for c in (carry or []) if c not in RECORD_KEY]
    lines = msgs.select(*RECORD_KEY, *carry, decode_utf8("value").alias("line"))
    return parse_behavior_lines(lines)


def behavior_events(msgs: DataFrame, on_error: str = "reject", at_most: int | None = None) -> DataFrame:
    """Typed events, one per distinct good record, keyed by ``record_id``.

    Lines are parsed before repeats are dropped, so the shuffle that removes
    redelivered copies carries the narrow typed row, not the raw payload.
    ``on_error="reject"`` leaves bad lines to ``behavior_bad_lines``;
    ``"fail"`` stops the job at the first bad line. ``at_most``, the number of
    messages, limits the rows of a task.
    """
    check_on_error(on_error)
    parsed = _parsed_messages(msgs)
    if on_error == "fail":
        parsed = fail_if(parsed, F.col("reason"), record_id())
    good = rows_where(parsed, F.col("reason").isNull(), [*RECORD_KEY, *EVENT_COLUMNS])
    return distinct_records(good, at_most).select(record_id().alias("record_id"), *EVENT_COLUMNS)


def behavior_bad_lines(msgs: DataFrame) -> DataFrame:
    """One row per distinct record that cannot be parsed: id, line, reason."""
    bad = rows_where(_parsed_messages(msgs), F.col("reason").isNotNull(), [*RECORD_KEY, "line", "reason"])
    return distinct_records(bad).select(record_id().alias("record_id"), "line", "reason")


def page_views(events: DataFrame, behavior_col: str = "behavior") -> DataFrame:
    """Keep page views only: behaviour exactly ``pv`` (case and spaces matter)."""
    return events.where(F.col(behavior_col) == F.lit(PAGE_VIEW))


def parse_behavior_text(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed events from plain text lines (a file replay); bad lines dropped."""
    return rows_where(parse_behavior_lines(lines, line_col), F.col("reason").isNull(), EVENT_COLUMNS)
