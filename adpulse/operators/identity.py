"""Identity clusters: connected components of device ids seen together.

Nodes are device ids as ``kind:value`` text; two nodes are linked when they
occur on the same click or login. Components are found with the alternating
large-star / small-star contraction of Kiveris et al. ("Connected Components
in MapReduce and Beyond", SoCC 2014): every round is a few joins and
aggregations over the edge table, and the number of rounds grows with the
logarithm of the component size, not with its diameter. At the fixed point
every edge points from a node to its component's smallest node.

Every round is written as a parquet table into the session's shared
checkpoint folder and read back, which cuts its lineage, so a lost executor
never replays the whole iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.text import is_blank
from adpulse.operators.devices import DEVICE_KINDS
from adpulse.session import fresh_dir


def _edges_from_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes, and edges linking every node of a row to the row's smallest node."""
    node_cols = [F.when(~is_blank(column), F.concat(F.lit(kind + ":"), F.col(column))) for kind, column in DEVICE_KINDS]
    per_row = rows.select(F.array(*node_cols).alias("ns"), F.least(*node_cols).alias("m"))
    pairs = _materialize(per_row.select(F.explode("ns").alias("u"), "m").where(F.col("u").isNotNull()).distinct())
    nodes = pairs.select(F.col("u").alias("node")).distinct()
    edges = pairs.where(F.col("u") != F.col("m")).select("u", F.col("m").alias("v"))
    return nodes, edges


def _materialize(df: DataFrame) -> DataFrame:
    """Write a round's table to the shared folder and read it back, cutting
    the lineage: a lost executor never replays earlier rounds."""
    path = fresh_dir(df.sparkSession, "identity-round")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(smallest, "u") \
        .select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    # Repeated edges from the large star are harmless here; the distinct at
    # the end removes them.
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = oriented.groupBy("u").agg(F.min("v").alias("m"))
    joined = oriented.join(smallest, "u")
    moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).where(F.col("u") != F.col("v"))
    centre = joined.select("u", F.col("m").alias("v"))
    return moved.unionByName(centre).distinct()


def _signature(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.lit(0)).alias("h")).collect()[0]
    return int(row["n"]), int(row["h"])


def connected_components(rows: DataFrame, max_rounds: int = 64) -> DataFrame:
    """One row per node: kind, value, ``cluster`` (the smallest ``kind:value``
    of its component, by code point order) and the component's ``size``."""
    nodes, edges = _edges_from_rows(rows)
    signature = _signature(edges)
    for _ in range(max_rounds):
        edges = _materialize(_small_star(_large_star(edges)))
        new_signature = _signature(edges)
        if new_signature == signature:
            break
        signature = new_signature
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    parent = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("root"))
    labelled = nodes.join(parent, "node", "left").select(
        F.regexp_extract("node", "(?s)^([^:]*):", 1).alias("kind"),
        F.regexp_extract("node", "(?s)^[^:]*:(.*)$", 1).alias("value"),
        F.least(F.coalesce("root", "node"), F.col("node")).alias("cluster"))
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "cluster").select("kind", "value", "cluster", "size")
