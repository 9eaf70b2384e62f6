"""Hand-worked cases on small made-up rows: window edges, ties, the cap and
its daily reset, attribution corner cases, parsing rules, routing, date
formatting, audiences, rules and identity clusters."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from adpulse.functions.time import format_local_millis
from adpulse.operators import audiences as AU
from adpulse.operators import behavior as B
from adpulse.operators import capping, clicks as C, identity, logins as L
from adpulse.operators.click_search import answers, filed_by_arrival, latest_arrived, latest_up_to
from adpulse.operators.windows import sliding_window_counts, top_n_per_window
from adpulse.sources.messages import ENVELOPE_SCHEMA

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def envelopes(spark, topic, payloads, partition=0):
    rows = [(topic, partition, i, T0 + dt.timedelta(seconds=i), None if p is None else p.encode("utf-8"))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_window_ends_fall_on_multiples_of_the_slide(spark):
    events = spark.createDataFrame([(1, 30_000), (1, 31_000)], "item_id long, ts_ms long")
    counts = sliding_window_counts(events, "item_id", F.col("ts_ms"), 10_000, 3_000)
    assert sorted((r.window_end, r.view_count) for r in counts.collect()) == [(33_000, 2), (36_000, 2), (39_000, 2)]


def test_windows_are_counted_in_tasks_of_limited_rows(spark, tmp_path, monkeypatch):
    from adpulse.operators import windows
    from adpulse.plans import trending
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 1_000, raising=False)
    views = [f"1,{i},1,pv,{1748739600 + i}" for i in range(2_000)]
    envelopes(spark, "user_behavior", views).write.parquet(str(tmp_path / "behavior_msgs.parquet"))
    counts = trending.item_window_counts(spark, str(tmp_path))
    sizes = [r["count"] for r in counts.groupBy(F.spark_partition_id()).count().collect()]
    assert 6_000 < sum(sizes) < 8_000 and max(sizes) < 1_500


def test_ties_rank_by_item_id_and_get_distinct_ranks(spark):
    counts = spark.createDataFrame([(10, 7, 3), (10, 5, 3), (10, 9, 4), (10, 1, 1)],
                                   "window_end long, item_id long, view_count long")
    ranked = top_n_per_window(counts, "item_id", 3).orderBy("rank").collect()
    assert [(r["rank"], r.item_id) for r in ranked] == [(1, 9), (2, 5), (3, 7)]


def test_bad_behavior_lines(spark):
    msgs = envelopes(spark, "user_behavior", ["1,2,3,pv,5,x", "1,2,3", "a,2,3,pv,5", None, "1,2,3,pv,5,,,", " 1,2,3,pv,5"])
    good = B.behavior_events(msgs).collect()
    bad = {r.record_id: r.reason for r in B.behavior_bad_lines(msgs).collect()}
    assert sorted(r.record_id for r in good) == ["user_behavior_0_0", "user_behavior_0_4"]
    assert bad == {"user_behavior_0_1": "too_few_fields", "user_behavior_0_2": "bad_number",
                   "user_behavior_0_3": "null_payload", "user_behavior_0_5": "bad_number"}


def test_click_id_null_part_and_quoted_number(spark):
    msgs = envelopes(spark, "t", ['{"platform":1}', '{"platform":"2","clickId":"c","clickTime":"5"}',
                                  '{"PlatForm":3,"clickId":"d"}', '{"platform":1', '[1]'])
    rows = {r.id: r for r in C.parse_clicks(msgs).collect()}
    assert set(rows) == {"t_0_0_1_null", "t_0_1_2_c", "t_0_2_null_d"}
    assert rows["t_0_1_2_c"].platform == 2 and rows["t_0_1_2_c"].click_time == 5
    assert rows["t_0_2_null_d"].platform is None


def _clicks(spark, rows):
    schema = "id string, platform int, click_id string, click_time long, ios_device_id string, imei string, " \
             "oaid string, android_id string, ad_id string, ad_name string"
    return spark.createDataFrame(rows, schema)


def test_cap_and_blacklist(spark):
    base = 1_748_736_000_000
    clicks = _clicks(spark, [(f"c{i}", 1, f"k{i}", base + i, "ios-1", "", "", "", "ad", "name") for i in range(7)])
    passed = sorted(r.id for r in capping.cap_clicks(clicks).collect())
    assert passed == ["c0", "c1", "c2", "c3", "c4"]
    (row,) = capping.blacklist(clicks).collect()
    assert row.blacklisted_at == base + 5 and row.rejected == 2


def test_cap_resets_at_local_midnight(spark):
    midnight = int(dt.datetime(2025, 6, 1, 16, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [(f"c{i}", 1, "k", midnight - 1000 + i, "ios-1", "", "", "", "ad", "n") for i in range(6)]
    rows.append(("late", 1, "k", midnight, "ios-1", "", "", "", "ad", "n"))
    passed = {r.id for r in capping.cap_clicks(_clicks(spark, rows)).collect()}
    assert passed == {"c0", "c1", "c2", "c3", "c4", "late"}


def test_cap_exempts_blank_ios_ids(spark):
    rows = [(f"a{i}", 2, "k", 1_748_736_000_000 + i, blank, "", "", f"and-{i}", "ad", "n")
            for i, blank in enumerate([""] * 6 + ["\t"] * 6 + ["　"])]
    # Blank ids are still exact cap keys: "" and "\t" are two quotas.
    assert capping.cap_clicks(_clicks(spark, rows)).count() == 11
    assert capping.cap_clicks(_clicks(spark, rows), exempt_blank=True).count() == 13


def _logins(spark, rows):
    schema = "uid string, user_id string, platform int, login_time long, is_new int, ios_device_id string, " \
             "imei string, oaid string, android_id string, ad_id string, ad_name string"
    return spark.createDataFrame(rows, schema)


def test_login_validity(spark):
    msgs = envelopes(spark, "l", [json.dumps({"id": "7", "isNew": "1", "imei": "\t", "oaid": "null"}),
                                  json.dumps({"id": 8, "isNew": 1, "imei": " ", "oaid": "　"}),
                                  json.dumps({"id": None, "isNew": None, "imei": "x"})])
    logins = L.parse_logins(msgs)
    assert {r.uid for r in L.valid_new_logins(logins).collect()} == {"l_0_0_7"}
    assert {r.uid for r in L.invalid_logins(logins).collect()} == {"l_0_1_8"}
    assert {r.uid: r.user_id for r in logins.collect()}["l_0_2_null"] is None


def test_local_time_format(spark):
    df = spark.createDataFrame([(1679846773145,)], "ms long")
    (row,) = df.select(format_local_millis("ms").alias("a"), format_local_millis("ms", 0).alias("b")).collect()
    assert row.a == "2023-03-27T00:06:13.145+0800" and row.b == "2023-03-26T16:06:13.145+0000"


def test_audience_membership_golden_case(spark):
    members = spark.createDataFrame([("r", u) for u in [10001, 20002, 30003, 50005, 50005]] +
                                    [("r", -7), ("r", 0), ("r", 2 ** 40), ("s", None)], "rule_name string, user_id long")
    probes = spark.createDataFrame([(i, "r", u) for i, u in enumerate([11111, 30003, 123, 20002, 50005, -7, 0, 2 ** 40, 7])]
                                   + [(100, "R", 30003), (101, "r", None)], "probe_id long, rule_name string, user_id long")
    store = AU.build_store(members)
    got = {r.probe_id: r.is_member for r in AU.membership(probes, store).collect()}
    assert got == {0: False, 1: True, 2: False, 3: True, 4: True, 5: True, 6: True, 7: True, 8: False, 100: False, 101: False}
    unpacked = sorted(r.user_id for r in AU.unpack_store(store.unionByName(store)).collect())
    assert unpacked == sorted([10001, 20002, 30003, 50005, -7, 0, 2 ** 40])
    (size,) = AU.audience_sizes(store.unionByName(store)).collect()
    assert (size.members, size.min_user_id, size.max_user_id) == (7, -7, 2 ** 40)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    rng = random.Random(7)
    ids = rng.sample(range(1, 10 ** 9), 6000)
    members, others = ids[:3000], ids[3000:]
    m = spark.createDataFrame([("r", u) for u in members], "rule_name string, user_id long")
    probes = spark.createDataFrame([(i, "r", u) for i, u in enumerate(members + others)] + [(9999, "nope", members[0])],
                                   "probe_id long, rule_name string, user_id long")
    got = {r.probe_id: r.maybe_member for r in AU.bloom_membership(probes, AU.build_bloom_filters(m)).collect()}
    assert all(got[i] for i in range(3000))
    assert sum(got[i] for i in range(3000, 6000)) <= 30 + 3 * (3000 * 0.01 * 0.99) ** 0.5
    assert got[9999] is False


def test_identity_clusters_against_union_find(spark):
    rows = [("i1", "", "o1", None), ("", "m1", "o1", ""), ("", "m1", "", "a1"), ("i9", "", "", ""),
            ("", "", "o7", "a7"), ("\t", " ", "", "a7"), ("", "m2", "", "")]
    df = spark.createDataFrame(rows, "ios_device_id string, imei string, oaid string, android_id string")
    got = {(r.kind, r.value): (r.cluster, r.size) for r in identity.connected_components(df).collect()}
    kinds = ["ios", "imei", "oaid", "android"]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for row in rows:
        nodes = [f"{k}:{v}" for k, v in zip(kinds, row) if v is not None and v.strip()]
        for n in nodes:
            find(n)
        for n in nodes[1:]:
            parent[find(n)] = find(nodes[0])
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {}
    for members in groups.values():
        for n in members:
            kind, value = n.split(":", 1)
            want[(kind, value)] = (min(members), len(members))
    assert got == want


def test_fail_mode_stops_at_bad_rows(spark):
    import pytest
    bad = envelopes(spark, "b", ["1,2,3,pv,5", "1,2"])
    good = envelopes(spark, "b", ["1,2,3,pv,5"])
    assert B.behavior_events(good, on_error="fail").count() == 1
    with pytest.raises(Exception, match="b_0_1"):
        B.behavior_events(bad, on_error="fail").collect()
    with pytest.raises(Exception, match="not_json"):
        C.parse_clicks(envelopes(spark, "c", ['{"platform":1}', "<html>"]), on_error="fail").collect()
    with pytest.raises(Exception, match="null_click_time"):
        C.click_documents(C.parse_clicks(envelopes(spark, "c", ['{"platform":1}'])), on_error="fail").collect()


def test_extreme_times_do_not_fail(spark):
    from adpulse.functions.time import local_day_of_millis, local_day_of_seconds
    big = 9_000_000_000_000_000_000
    df = spark.createDataFrame([(big,), (-big,), (0,)], "t long")
    rows = df.select(format_local_millis("t").alias("f"), local_day_of_millis("t").alias("d"),
                     local_day_of_seconds("t").alias("s")).collect()
    assert rows[0].f is None and rows[0].d is None and rows[0].s is None
    assert rows[2].f == "1970-01-01T08:00:00.000+0800"
    events = spark.createDataFrame([(1, big), (1, 30_000)], "item_id long, ts_ms long")
    assert sliding_window_counts(events.where("ts_ms < 1000000000"), "item_id", F.col("ts_ms"), 10_000, 3_000).count() == 3


def test_search_by_arrival_files_only_clicks_of_asked_devices(spark):
    """Few rows per click, whatever the span of arrivals is."""
    clicks = spark.range(1_000).select((F.col("id") % 10).cast("string").alias("value"), F.col("id").alias("t"), (F.col("id") * 1_000_000_000).alias("at"),
                                       F.struct(F.col("id").alias("click_time")).alias("click"))
    asked = spark.createDataFrame([("3", 900, 500_000_000_000), ("3", 400, 10 ** 12), ("3", 900, 0)], "value string, t long, by long")
    found = latest_arrived(asked, clicks, ["value"], 10 ** 12)
    assert {(r.t, r.by, r.click.click_time) for r in found.collect()} == {(900, 500_000_000_000, 493), (400, 10 ** 12, 393)}
    seen = Observation()
    filed = filed_by_arrival(clicks, asked, ["value"], 10 ** 12).observe(seen, F.count(F.lit(1)).alias("rows"))
    filed.write.format("noop").mode("overwrite").save()
    assert seen.get["rows"] <= 100 * 12


def test_only_clicks_that_a_question_may_find_are_searched(spark):
    clicks = spark.createDataFrame([("a", 5, 1), ("a", 6, 1), ("a", 7, 1), ("a", 5, 9), ("a", None, 1), ("b", 5, 1), (None, 5, 1), ("a", 5, 1)],
                                   "value string, t long, at long")
    asked = spark.createDataFrame([("a", 6, 2), ("a", 3, 8), (None, 9, 9), ("b", None, 9), ("c", 9, 9)], "value string, t long, by long")
    found = answers(clicks, asked, ["value"], {"t": "t", "at": "by"})
    assert sorted(tuple(r) for r in found.collect()) == [("a", 5, 1), ("a", 5, 1), ("a", 6, 1)]
    filed = filed_by_arrival(clicks, asked, ["value"], 9).select("value", "t", "at").distinct()
    assert sorted(tuple(r) for r in filed.collect()) == [("a", 5, 1), ("a", 6, 1)]


def test_busy_hour_of_one_device_is_spread_over_tasks(spark):
    """All rows share one device id and hour; repeats in one millisecond count once."""
    hour = spark.range(40_000).select(F.lit("ios").alias("kind"), F.lit("x").alias("value"), (F.col("id") % 20_000 * 180).alias("t"))
    clicks = hour.withColumn("click", F.struct(F.col("t").alias("click_time"), F.lit("c").alias("id")))
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = latest_up_to(hour.withColumn("t", F.col("t") + 1), clicks, ["kind", "value"])
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    assert sum(sizes) == 20_000 and len(sizes) >= 6 and max(sizes) < 8_000


def test_json_objects_with_any_white_space_and_number_texts(spark):
    payloads = {'\n\t {"adId":1.50}\r\n': "1.50", '{"x":{"adId":1.5},"adId":1.50}': "1.50", '{"x":[{"adId":1.5},2],"adId":1e2 }': "1e2",
                '{"adId":"1.50"}': "1.50", '{"adName":"{x}","adId":2.0}': "2.0", '{"a":1},"end":1} junk': None, '{"a":1},{"b":2}': None,
                '{"a":1} x': None, '{"a":1}]': None, "[1]": None, '"{"': None, "{'adId':1}": None}
    msgs = spark.createDataFrame([("t", 0, n, bytearray(p.encode())) for n, p in enumerate(payloads)], "topic string, partition int, offset long, value binary")
    got = {int(r.id.split("_")[2]): r.ad_id for r in C.parse_clicks(msgs).collect()}
    assert got == {n: v for n, v in enumerate(payloads.values()) if v is not None}


def test_audience_store_holds_dense_and_sparse_sets_in_plain_columns(spark):
    dense = [("r", u) for u in range(1, 2001)]
    sparse = [("r", u * 10_000_019) for u in range(1, 50)] + [("s", 5), ("s", 5)]
    members = spark.createDataFrame(dense + sparse, "rule_name string, user_id long")
    store = AU.build_store(members)
    assert [t for _, t in store.dtypes] == ["string", "bigint", "binary", "bigint", "bigint"]
    doubled = store.unionByName(store)
    want = sorted(set(dense + sparse))
    assert sorted((r.rule_name, r.user_id) for r in AU.unpack_store(doubled).collect()) == want
    sizes = {r.rule_name: r.members for r in AU.audience_sizes(doubled).collect()}
    assert sizes == {"r": 2049, "s": 1}
    probes = spark.createDataFrame([(1, "r", 1500), (2, "r", 2001), (3, "r", 10_000_019), (4, "r", 10_000_020),
                                    (5, "s", 5)], "probe_id long, rule_name string, user_id long")
    got = {r.probe_id: r.is_member for r in AU.membership(probes, doubled).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: True}


def test_json_payload_must_be_one_strict_object(spark):
    """Made-up payloads: text after an object, single quotes and arrays are bad."""
    from pyspark.sql import functions as F

    from adpulse.operators.json_messages import json_problem
    good = ['{"a":1}', ' {"a":{"b":[1]}} ', '{}', '{"a":1,"a":2}']
    bad = ['{"a":1} junk', '{"a":1}{"a":2}', "{'a':1}", '{"a":1}]', '{"a":1},"b":2', '{"a":1},"end":1', '[1]', '"{"', '1', '', '{"a":']
    rows = spark.createDataFrame([(x,) for x in good + bad], "p string").select("p", json_problem(F.col("p")).alias("r")).collect()
    assert {r.p: r.r for r in rows} == {**{g: None for g in good}, **{b: "not_json" for b in bad}}


def test_number_sent_for_text_keeps_its_json_text(spark):
    from adpulse.operators.json_messages import parse_objects
    payload = b'{"adId": 1.50, "adName":1e2, "clickId":"1.50", "imei":12}'
    msgs = spark.createDataFrame([("t", 0, 0, payload)], "topic string, partition int, offset long, value binary")
    row = parse_objects(msgs, ["adId", "adName", "clickId", "imei"]).first()["j"]
    assert tuple(row) == ("1.50", "1e2", "1.50", "12")
