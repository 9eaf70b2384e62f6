"""Items whose viewers overlap most, for an "also viewed" list.

Exact, with three savings that lose no pair:

* Items with one viewer can share no two users with another item.
* Items with exactly the same viewers have the same neighbours, so they are
  one class, named by its smallest item. A crawler that opens a whole catalogue
  leaves many such items; only classes are paired.
* A user's classes are dealt into blocks and every two blocks are paired on
  their own, so one user's pairs are made by many tasks.

Nearly all pairs are of one user, so adding them up before the shuffle would
fill memory and save little. They are counted beforehand, and made and summed
in tasks of a limited number of them. Their number still grows with the square
of the classes that one user has viewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.rows import ROWS_PER_TASK, dealt
from adpulse.session import saved

BLOCK_ITEMS = 256
MIN_SHARED = 2


def _classes(seen: DataFrame) -> DataFrame:
    """``item_id, class_id, viewers`` of items with enough viewers. Viewer sets
    are compared by their size and 128 bits of hashes."""
    alike = ["viewers", "hash", "hash2"]
    items = seen.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.bit_xor(F.xxhash64("user_id")).alias("hash"),
        F.bit_xor(F.xxhash64("user_id", F.lit("second"))).alias("hash2")).where(F.col("viewers") >= MIN_SHARED)
    return items.join(items.groupBy(*alike).agg(F.min("item_id").alias("class_id")), alike).select("item_id", "class_id", "viewers")


def _pairs(viewed: DataFrame, block_items: int) -> DataFrame:
    """Every two classes of each user, ``a`` < ``b``, and how many users have
    ``shared`` them, from ``user_id, class_id``."""
    sizes = viewed.groupBy("user_id").agg(F.count(F.lit(1)).alias("classes"))
    at_most = sizes.agg(F.sum(F.col("classes") * (F.col("classes") - 1) / 2)).first()[0] or 0
    side = F.ceil(F.col("classes") / block_items).cast("int").alias("side")
    blocks = viewed.join(sizes.select("user_id", side), "user_id") \
        .groupBy("user_id", "side", F.pmod(F.xxhash64("class_id"), F.col("side")).cast("int").alias("block")).agg(F.collect_list("class_id").alias("items"))
    other = F.explode(F.sequence(F.lit(0), F.col("side") - 1)).alias("other")
    meeting = blocks.select("user_id", "block", "items", other) \
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    met = dealt(meeting, int(at_most), ROWS_PER_TASK, "user_id", "low", "high").groupBy("user_id", "low", "high") \
        .agg(F.max(F.when(F.col("block") <= F.col("other"), F.col("items"))).alias("left"),
             F.max(F.when(F.col("block") >= F.col("other"), F.col("items"))).alias("right"))
    # Within one block, an item meets those after it.
    rest = F.when(F.col("low") == F.col("high"), F.expr("slice(right, place + 2, size(right))")).otherwise(F.col("right"))
    pairs = met.select("low", "high", "right", F.posexplode("left").alias("place", "x")).select("x", F.explode(rest).alias("y")) \
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return dealt(pairs, int(at_most), ROWS_PER_TASK, "a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def viewed_together(views: DataFrame, n: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For each item of ``views`` (``user_id, item_id``; repeats count once)
    the ``n`` items most similar to it: ``item_id, rank, other_item_id, shared,
    similarity``.

    ``shared`` counts the users who viewed both, ``similarity`` divides it by
    those who viewed either. Pairs with one shared user are left out. Ties go
    to more shared users, then to the smaller item.
    """
    seen = saved(views.select("user_id", "item_id").distinct(), "viewed-items")
    classes = saved(_classes(seen), "item-classes")
    named = classes.where(F.col("item_id") == F.col("class_id"))
    viewed = saved(seen.join(named, "item_id").select("user_id", "class_id"), "viewed-classes")
    shared = _pairs(viewed, block_items).where(F.col("shared") >= MIN_SHARED)
    known = shared.join(named.select(F.col("class_id").alias("a"), F.col("viewers").alias("viewers_a")), "a") \
        .join(named.select(F.col("class_id").alias("b"), F.col("viewers").alias("viewers_b")), "b")
    both = F.explode(F.array(F.struct(F.col("a").alias("class_id"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("class_id"), F.col("a").alias("other")))).alias("pair")
    similar = known.select(both, "shared", (F.col("shared") / (F.col("viewers_a") + F.col("viewers_b") - F.col("shared"))).alias("similarity")) \
        .select("pair.*", "shared", "similarity")

    def best(rows: DataFrame, most: int, last: str) -> DataFrame:
        order = Window.partitionBy("class_id").orderBy(F.desc("similarity"), F.desc("shared"), last)
        return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)

    # An item among the first n + 1 of a class's neighbours is among the first
    # n + 1 of its own class, and its class is among the first n or the class itself.
    itself = named.select("class_id", F.col("class_id").alias("other"), F.col("viewers").alias("shared"), F.lit(1.0).alias("similarity"))
    by_item = Window.partitionBy("class_id").orderBy("item_id")
    first = classes.withColumn("place", F.row_number().over(by_item)).where(F.col("place") <= n + 1) \
        .select(F.col("class_id").alias("other"), F.col("item_id").alias("other_item_id"))
    near = best(best(similar, n, "other").drop("place").unionByName(itself).join(first, "other"), n + 1, "other_item_id")
    lists = near.groupBy("class_id").agg(F.array_sort(F.collect_list(F.struct("place", "other_item_id", "shared", "similarity"))).alias("near"))

    others = F.slice(F.filter("near", lambda x: x["other_item_id"] != F.col("item_id")), 1, n)
    return classes.join(lists, "class_id").select("item_id", F.posexplode(others).alias("place", "found")) \
        .select("item_id", (F.col("place") + 1).alias("rank"), "found.other_item_id", "found.shared", "found.similarity")
