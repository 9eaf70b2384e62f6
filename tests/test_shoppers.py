"""Visits, items viewed together, overheating episodes and cart reminders on small made-up rows,
compared with plain Python versions where rows are drawn at random."""

from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql import functions as F
from adpulse.operators.viewed_together import viewed_together
from adpulse.operators.visits import visits

DAY = 86_400


def test_visits_end_after_more_than_half_an_hour(spark):
    lowest, highest = -2 ** 63, 2 ** 63 - 1
    rows = [(1, 7, "pv", 100), (1, 7, "pv", 100), (1, 8, "buy", 1900), (1, 7, "PV", 3701), (2, 7, "pv", -1801), (2, 9, "pv", -1),
            (2, 9, "buy", 1799), (3, 7, "pv", lowest), (3, 7, "cart", highest)]
    found = visits(spark.createDataFrame(rows, "user_id long, item_id long, behavior string, ts_s long"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 100, 1900, 3, 1, 1), (1, 3701, 3701, 1, 0, 0), (2, -1801, 1799, 3, 2, 1), (3, lowest, lowest, 1, 1, 0), (3, highest, highest, 1, 0, 0)]
    assert visits(spark.createDataFrame([], "user_id long, item_id long, behavior string, ts_s long")).count() == 0


def _viewed_together(rows, n):
    viewers = {}
    for user, item in rows:
        viewers.setdefault(item, set()).add(user)
    for item, own in viewers.items():
        near = [(-len(own & theirs) / len(own | theirs), -len(own & theirs), other)
                for other, theirs in viewers.items() if other != item and len(own & theirs) > 1]
        for rank, (similarity, shared, other) in enumerate(sorted(near)[:n], 1):
            yield item, rank, other, -shared, -similarity


def test_items_viewed_together_by_busy_users_and_alike_viewers(spark):
    """Two users view the whole catalogue, so many items have the same viewers."""
    draw = random.Random(11)
    rows = [(user, item) for user in (1, 2) for item in range(-20, 100)]
    rows += [(draw.randrange(3, 30), int(100 * draw.random() ** 3)) for _ in range(250)] + [(3, 500), (40, 501), (41, 501)] + rows[:9]
    views = spark.createDataFrame(rows, "user_id long, item_id long")
    for n, block in ((10, 7), (3, 256)):
        assert sorted(map(tuple, viewed_together(views, n, block).collect())) == sorted(_viewed_together(rows, n))
    assert viewed_together(views.limit(0)).count() == 0


def test_views_without_a_user_or_item_make_no_pairs(spark):
    """A view without a user still counts as one viewer of its item."""
    rows = [(1, 1), (2, 1), (None, 1), (1, 2), (2, 2), (3, 3), (1, 3), (2, 3), (1, None), (2, None), (None, None)]
    found = viewed_together(spark.createDataFrame(rows, "user_id long, item_id long")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 2, 2 / 3), (1, 2, 3, 2, 0.5), (2, 1, 1, 2, 2 / 3), (2, 2, 3, 2, 2 / 3), (3, 1, 2, 2, 2 / 3), (3, 2, 1, 2, 0.5)]


def test_pairs_of_one_busy_user_are_spread_over_tasks(spark, monkeypatch):
    """However many items a user views, a task makes and counts a limited number of pairs."""
    from adpulse.operators import viewed_together as together
    monkeypatch.setattr(together, "ROWS_PER_TASK", 500, raising=False)
    viewed = spark.range(120).selectExpr("1L as user_id", "id as class_id").unionByName(spark.range(3).selectExpr("2L as user_id", "id as class_id"))
    counted = together._pairs(viewed, 8)
    assert sorted(map(tuple, counted.where("a < 3 and b < 4").collect())) == [(0, 1, 2), (0, 2, 2), (0, 3, 1), (1, 2, 2), (1, 3, 1), (2, 3, 1)]
    sizes = [r["count"] for r in counted.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 120 * 119 // 2 and max(sizes) < 1_000


def _episodes(rows):
    for sensor, own in groupby(sorted(rows), key=lambda r: r[0]):
        for high, run in groupby(own, key=lambda r: r[5] == "high"):
            run = list(run)
            if high:
                yield run[0][4], sensor, run[0][1], run[-1][1], len(run), max(r[6] for r in run)
