"""Connected components of a table of links between long ids.

Every round links each node's larger neighbours to its smallest one, first
among all neighbours, then among the smaller ones, until each node points
straight at the smallest id of its component. Rounds grow with the logarithm
of a component's size. Each round is written to the shared folder, so a lost
executor never replays earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import fresh_dir

MOST_ROUNDS = 64


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Relink every node's neighbours (and the node) to its smallest neighbour."""
    ends = links.select("a", "b")
    if larger_only:
        ends = ends.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = ends.join(lowest, "a")
    if larger_only:
        return moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")) \
        .where(F.col("a") != F.col("b")).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``links`` has long columns ``a`` > ``b``. Returns (``node``,
    ``component``) for every linked node but the components' smallest."""
    spark = links.sparkSession
    before = None
    for _ in range(MOST_ROUNDS):
        path = fresh_dir(spark, "components")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        before = state
        links = _to_smallest(_to_smallest(links, True), False)
    raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
