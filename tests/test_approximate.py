"""Approximate jobs checked against exact results within their error bounds."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from adpulse.plans import audiences, clicks, trending
from tests.conftest import data_folder, run_sql

HOUR, MINUTE = 3_600_000, 60_000


def test_approx_top_items_within_bounds(spark):
    folder = data_folder("sf0.01")
    exact = trending.window_counts(spark, folder, HOUR, 5 * MINUTE).collect()
    counts = defaultdict(dict)
    for r in exact:
        counts[r.window_end][r.item_id] = r.view_count
    got = defaultdict(list)
    for r in trending.hot_items_approx_top5_hourly(spark, folder).collect():
        got[r.window_end].append((r["rank"], r.item_id, r.estimated_count))
    assert set(got) == set(counts)
    for end, items in counts.items():
        total = sum(items.values())
        ranked = sorted(items.values(), reverse=True)
        fifth = ranked[min(4, len(ranked) - 1)]
        rows = sorted(got[end])
        assert [r[0] for r in rows] == list(range(1, min(5, len(items)) + 1))
        assert [(-c, i) for _, i, c in rows] == sorted((-c, i) for _, i, c in rows)

        def bound(true):
            return max(0.01 * true, total / 10_000)

        returned = {i for _, i, _ in rows}
        for _, item, est in rows:
            true = items.get(item, 0)
            assert abs(est - true) <= bound(true)
            assert true >= fifth - bound(fifth)
        for item, true in items.items():
            if true > fifth + 2 * bound(fifth):
                assert item in returned


def test_approx_sizes_within_bounds(spark):
    folder = data_folder("sf0.01")
    exact = {r[0]: r[1] for r in run_sql(folder, audiences.AUDIENCE_BUILD_SQL).rows}
    est = {r.rule_name: r.members_estimate for r in audiences.approx_audience_sizes(spark, folder).collect()}
    assert set(est) == set(exact)
    for rule, n in exact.items():
        assert abs(est[rule] - n) <= (2 if n < 70 else 0.03 * n)


def test_approx_devices_within_bounds(spark):
    folder = data_folder("sf0.01")
    exact = {(r.ad_id, r.local_day): r.devices for r in clicks.ad_daily_click_summary(spark, folder).collect()}
    est = {(r.ad_id, r.local_day): r.devices_estimate for r in clicks.approx_devices_per_ad_daily(spark, folder).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= (2 if n < 40 else 0.05 * n)


def test_bloom_membership_on_tables(spark):
    folder = data_folder("sf0.01")
    exact = {r.probe_id: (r.is_member, r.rule_name, r.user_id) for r in audiences.audience_membership(spark, folder).collect()}
    approx = {r.probe_id: r.maybe_member for r in audiences.audience_membership_approx(spark, folder).collect()}
    assert set(approx) == set(exact)
    rules = {r.rule_name for r in spark.read.parquet(folder + "/audience_members.parquet")
             .where(F.col("user_id").isNotNull()).select("rule_name").distinct().collect()}
    negatives = [p for p, (m, rule, uid) in exact.items() if not m and rule in rules and uid is not None]
    assert all(approx[p] for p, (m, _, _) in exact.items() if m)
    fp = sum(approx[p] for p in negatives)
    assert fp <= 0.01 * len(negatives) + 3 * (0.01 * 0.99 * len(negatives)) ** 0.5
    assert not any(approx[p] for p, (_, rule, uid) in exact.items() if uid is None or rule not in rules)
