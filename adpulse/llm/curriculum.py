"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight that moves linearly over training time 0..1. Its
mean gives the source's share of all words; its integral gives the source's
cumulative demand. A document starts at an offset in its source (documents
in hash order, sizes summed), the inverse of the demand at that offset is
its training position, and a source whose target exceeds its size goes
round again, at most ``MOST_PASSES`` times.

Offsets need running sums over whole sources. They are taken within 4,096
hash ranges per source and shifted by the ranges' own running sums, so a
source holding most rows is still spread over many tasks.

A null source is a source of its own, sorted last. Null and empty texts have
size 0 and are never taken. Equal rows stand one after the other. An empty
table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.words import words_of

MOST_PASSES = 3
#: Mean weights of the sources in name order, repeating, and how far each
#: weight tilts: +0.5 starts at 1.5 times its mean and ends at 0.5 times.
WEIGHTS = (1.0, 2.0, 3.0)
TILTS = (0.5, 0.0, -0.5)


def targets(sizes: DataFrame) -> DataFrame:
    """Per source and ``key``: size, target in words, and tilt.

    Sources share the words of the corpus by weight. A target stops at
    ``MOST_PASSES`` times its source's size and the excess is shared again:
    with sources sorted by cap over weight, the common level is the largest
    of (words left) / (weights left).
    """
    per_source = sizes.groupBy("source", "key").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(WEIGHTS)
    cap = MOST_PASSES * F.col("source_size")
    filling = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))) \
        / F.sum("weight").over(onward)
    return per_source \
        .withColumn("turn", turn) \
        .withColumn("weight", F.get(F.array(*map(F.lit, WEIGHTS)), F.col("turn"))) \
        .withColumn("tilt", F.get(F.array(*map(F.lit, TILTS)), F.col("turn"))) \
        .withColumn("level", level) \
        .select("key", "source_size", "tilt",
                F.least(cap.cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"))


def position(share: Column, tilt: Column) -> Column:
    """The time by which a source has delivered ``share`` of its target.

    The weight is 1 + tilt * (1 - 2t) times its mean, so the delivered share
    is t + tilt * (t - t^2); this solves for t.
    """
    root = F.sqrt(F.greatest(F.lit(0.0), (1 + tilt) * (1 + tilt) - 4 * tilt * share))
    return F.when(tilt == 0, share).otherwise(2 * share / (1 + tilt + root))


def with_positions(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Columns ``row`` (the document, or its columns in ``keep``), ``size``, ``source_size``, ``target``
    and ``positions`` (one training position for each time it is taken).

    A document is taken in a pass if its middle word lies below the target,
    so a source misses its target by at most half a document.
    """
    order, source = F.xxhash64("doc_id"), F.col("source")
    key = F.concat(F.isnull(source).cast("string"), F.coalesce(source, F.lit("")))
    row = F.struct(*[docs[c] for c in keep or docs.columns])
    sized = docs.select(
        row.alias("row"), source.alias("source"), key.alias("key"), F.size(words_of(F.col("text"))).cast("long").alias("size"),
        order.alias("order"), F.shiftrightunsigned(order, 52).alias("range"))
    ranges = sized.groupBy("source", "key", "range").agg(F.sum("size").alias("size"))
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.withColumn("start", F.coalesce(F.sum("size").over(earlier), F.lit(0))) \
        .join(targets(ranges), "key").select("key", "range", "start", "source_size", "target", "tilt")
    # The same keys as in the join, so documents are shuffled once for both.
    within = Window.partitionBy("key", "range").orderBy("order", "row.doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0))) \
        .join(starts, ["key", "range"]) \
        .withColumn("offset", F.col("start") + F.col("ahead"))
    offsets = F.transform(F.array(*map(F.lit, range(MOST_PASSES))), lambda k: F.col("offset") + k * F.col("source_size"))
    taken = F.filter(offsets, lambda o: (F.col("size") > 0) & (o + F.col("size") / 2 <= F.col("target")))
    return placed.select("row", "size", "source_size", "target", F.transform(
        taken, lambda o: position(o / F.col("target"), F.col("tilt"))).alias("positions"))


def mixed(docs: DataFrame) -> DataFrame:
    """The training sequence: every taken copy of every document, sorted by
    its ``position``, with the document's own columns."""
    copies = with_positions(docs).select("row", F.explode("positions").alias("at"))
    own = [F.col("row")[c].alias(c) for c in docs.columns if c != "position"]
    return copies.select(*own, F.col("at").alias("position")).orderBy("position", "doc_id")
