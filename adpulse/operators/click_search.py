"""Searching clicks by time: the latest click of a key up to a given moment.

A key's clicks are first reduced to one per millisecond and its questions to
one per moment, both with map-side aggregation. Time is then cut into
minutes: the running maximum is taken within a (key, minute), and the best
click of all earlier minutes is carried in from a small table. So a task sorts
at most 120,000 narrow rows of one key and minute, however many rows share a
device id.

``latest_arrived`` adds a second limit: the click must also have arrived by
then. Only clicks of devices that are asked for take part. Each is filed under
the nested ranges of arrival times that hold it, one for each power of 16; all
arrivals up to a moment are made of at most 15 ranges of each size, and each
is searched by time as above. Rows grow with the logarithm of the span of
arrivals, and no question is ever joined with every click of its device.
Questions are few beside the clicks, so they get the many ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.time import floor_div

MINUTE_MS = 60_000
_LEVEL_BITS = 6
_DIGIT_BITS = 4


def latest_up_to(questions: DataFrame, clicks: DataFrame, keys: list[str], bucket_ms: int = MINUTE_MS) -> DataFrame:
    """``questions`` has ``keys`` and a time ``t``; ``clicks`` also a struct
    ``click`` that starts with the click's time. Returns each distinct question
    with the greatest ``click`` at or before ``t``, where there is one."""
    best = clicks.groupBy(*keys, "t").agg(F.max("click").alias("click"))
    asked = questions.select(*keys, "t").distinct()
    nothing = F.lit(None).cast(best.schema["click"].dataType)
    events = best.withColumn("asks", F.lit(False)).unionByName(asked.select("*", nothing.alias("click"), F.lit(True).alias("asks"))) \
        .withColumn("bucket", floor_div("t", bucket_ms)).where(" and ".join(f"{c} is not null" for c in [*keys, "bucket"]))

    # A minute's best click is read off the same running maximum, so the clicks
    # are dealt out by minute once.
    inside = Window.partitionBy(*keys, "bucket").orderBy("t", "asks").rowsBetween(Window.unboundedPreceding, 0)
    running = events.withColumn("so_far", F.max("click").over(inside))
    per_bucket = running.groupBy(*keys, "bucket").agg(F.max("so_far").alias("own"), F.max("asks").alias("asked"))
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, "bucket", "asked", F.max("own").over(earlier).alias("carried")).where("asked").drop("asked")

    found = running.where("asks")
    return found.join(carried, [*keys, "bucket"]).select(*keys, "t", F.greatest("so_far", "carried").alias("click")).where("click is not null")


def _digits_from(level: Column, number: Column) -> Column:
    return F.call_function("shiftright", number, level * _DIGIT_BITS)


def _node(level: Column, index: Column) -> Column:
    return F.shiftleft(index, _LEVEL_BITS).bitwiseOR(level.cast("long"))


def _levels(span: int) -> Column:
    """One for each digit of the largest moment that ranges end at."""
    return F.sequence(F.lit(0), F.lit(((span + 1).bit_length() - 1) // _DIGIT_BITS))


def answers(clicks: DataFrame, questions: DataFrame, keys: list[str], up_to: dict[str, str]) -> DataFrame:
    """The clicks that some question may find: of a device that is asked for,
    and in no column of ``up_to`` above the device's greatest question there."""
    most = questions.groupBy(*keys).agg(*[F.max(asked).alias(f"last_{asked}") for asked in up_to.values()])
    fits = [clicks[key] == most[key] for key in keys] + [clicks[own] <= most[f"last_{asked}"] for own, asked in up_to.items()]
    return clicks.join(most, fits, "left_semi")


def filed_by_arrival(clicks: DataFrame, questions: DataFrame, keys: list[str], span: int) -> DataFrame:
    """The clicks that ``questions`` may find, once for each range (``node``)
    that holds their arrival ``at``."""
    wanted = answers(clicks, questions, keys, {"t": "t", "at": "by"})
    return wanted.withColumn("node", F.explode(F.transform(_levels(span), lambda k: _node(k, _digits_from(k, F.col("at"))))))


def latest_arrived(questions: DataFrame, clicks: DataFrame, keys: list[str], span: int) -> DataFrame:
    """As ``latest_up_to``, but ``questions`` also have a long ``by`` and only
    clicks count whose ``at``, from 0 to ``span``, is not above it."""
    past = F.least(F.col("by"), F.lit(span)) + 1

    def ranges(level: Column) -> Column:
        """The ranges of one size that the larger ones leave open."""
        end = _digits_from(level, past)
        count = F.pmod(end, F.lit(1 << _DIGIT_BITS))
        some = F.transform(F.sequence(end - count, end - 1), lambda index: _node(level, index))
        return F.when(count > 0, some).otherwise(F.array().cast("array<bigint>"))

    asked = questions.where("by >= 0").withColumn("node", F.explode(F.flatten(F.transform(_levels(span), ranges))))
    found = latest_up_to(asked, filed_by_arrival(clicks, questions, keys, span), [*keys, "node"])
    return asked.join(found, [*keys, "node", "t"]).groupBy(*keys, "t", "by").agg(F.max("click").alias("click"))
