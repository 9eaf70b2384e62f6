"""Streaming jobs on small made-up envelope files, one file per trigger:
redelivery across triggers, the cap across triggers and restarts, and
window closing."""

from __future__ import annotations

import datetime as dt
import json
import os

from adpulse.sources.messages import ENVELOPE_SCHEMA, read_message_table_stream
from adpulse.streaming import clicks as SC
from adpulse.streaming.common import run_to_end

T0 = dt.datetime(2025, 6, 1, 1, tzinfo=dt.timezone.utc)


def write_trigger(spark, folder, index, rows):
    """One envelope file per trigger: rows are (topic, partition, offset, seconds after T0, payload)."""
    data = [(t, p, o, T0 + dt.timedelta(seconds=s), None if v is None else v.encode()) for t, p, o, s, v in rows]
    spark.createDataFrame(data, ENVELOPE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"{index:03d}"))


def stream_of(spark, folder):
    return read_message_table_stream(spark, os.path.join(folder, "*"), max_files_per_trigger=1)


def _click(i, device="ios-1", seconds=0):
    return json.dumps({"platform": 1, "clickId": f"c{i}", "clickTime": 1748739600000 + seconds * 1000,
                       "iosDeviceid": device, "adId": "ad", "adName": "n", "imei": "", "oaid": "", "androidId": ""})


def test_cap_holds_across_triggers_and_restart(spark, tmp_path):
    stage, store, ckpt = (str(tmp_path / n) for n in ("stage", "store", "ckpt"))
    empty = spark.createDataFrame([], "id string, platform int, click_id string, click_time long, "
                                      "click_time_date string, ios_device_id string, imei string, oaid string, "
                                      "android_id string, ad_id string, ad_name string")
    SC.seed_click_store(empty, store)
    write_trigger(spark, stage, 0, [("t", 0, i, i, _click(i)) for i in range(3)])
    write_trigger(spark, stage, 1, [("t", 0, 1, 1, _click(1))] + [("t", 0, i, i, _click(i)) for i in range(3, 5)])
    run_to_end(SC.start_capped_ingest(stream_of(spark, stage), store, ckpt))
    write_trigger(spark, stage, 2, [("t", 0, i, i, _click(i)) for i in range(5, 8)] + [("t", 1, 9, 9, _click(9, "ios-2"))])
    run_to_end(SC.start_capped_ingest(stream_of(spark, stage), store, ckpt))
    ids = sorted(r.click_id for r in SC.read_click_store(spark, store).collect())
    assert ids == ["c0", "c1", "c2", "c3", "c4", "c9"]


def test_new_clicks_of_a_trigger_are_found_once(spark, tmp_path, monkeypatch):
    """They are kept for the cap and for the log, and let go afterwards."""
    stage, store, ckpt = (str(tmp_path / n) for n in ("stage", "store", "ckpt"))
    kept, first_k = [], SC.capping.first_k

    def ranked(clicks, *rest):
        kept.append(clicks.storageLevel.useDisk)
        return first_k(clicks, *rest)

    monkeypatch.setattr(SC.capping, "first_k", ranked)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    write_trigger(spark, stage, 0, [("t", 0, i, i, _click(i, None)) for i in (0, 1, 1, 2)] + [("t", 0, 3, 3, "{}")])
    run_to_end(SC.start_capped_ingest(stream_of(spark, stage), store, ckpt, limit=4))
    write_trigger(spark, stage, 1, [("t", 0, i, i, _click(i, None)) for i in (2, 4, 4, 5)] + [("t", 0, 6, 6, _click(6, ""))])
    run_to_end(SC.start_capped_ingest(stream_of(spark, stage), store, ckpt, limit=4))
    assert kept == [True, True] and spark.sparkContext._jsc.getPersistentRDDs().size() == before
    assert sorted(r.click_id for r in SC.read_click_store(spark, store).collect()) == ["c0", "c1", "c2", "c4", "c6"]
    assert [(r.ios_device_id, r.rejected) for r in SC.read_blacklist(spark, store, limit=4).collect()] == [(None, 1)]


def test_keyed_store_replay_and_compaction(spark, tmp_path):
    from adpulse.streaming import keyed_store
    root, compacted = str(tmp_path / "store"), str(tmp_path / "compacted")

    def rows(pairs):
        return spark.createDataFrame(pairs, "id string, v long")

    keyed_store.seed(rows([("a", 1), ("b", 1)]), root)
    keyed_store.write_batch(rows([("a", 2)]), root, 0)
    keyed_store.write_batch(rows([("a", 3), ("c", 3)]), root, 1)
    keyed_store.write_batch(rows([("a", 3), ("c", 3)]), root, 1)  # a replayed batch overwrites itself
    want = [("a", 3), ("b", 1), ("c", 3)]
    assert sorted(tuple(r) for r in keyed_store.read_latest(spark, root, "id").collect()) == want
    rows([("d", 4)]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(keyed_store.batch_path(root, 2))
    assert keyed_store.read_rows(spark, root).where("id = 'd'").count() == 0  # not marked as finished yet
    keyed_store.compact(spark, root, compacted, "id")
    assert sorted(tuple(r) for r in keyed_store.read_latest(spark, compacted, "id").collect()) == want


def test_live_attribution_keeps_the_first_result(spark, tmp_path):
    """The login of the first trigger finds no click; delivered again, after
    its click was stored, it stays unattributed. All rows are made up."""
    from adpulse.streaming import attribution as SA
    stage, clicks, store, acts, ckpt, click_ckpt = (str(tmp_path / n) for n in ("stage", "clicks", "store", "acts", "ckpt", "click-ckpt"))
    empty = "id string, platform int, click_id string, click_time long, click_time_date string, ios_device_id string, " \
            "imei string, oaid string, android_id string, ad_id string, ad_name string"
    SC.seed_click_store(spark.createDataFrame([], empty), store)

    def login(user):
        return json.dumps({"id": user, "platform": 1, "loginTime": 1748739700000, "isNew": 1, "iosDeviceid": "ios-1",
                           "imei": "", "oaid": "", "androidId": "", "adId": "", "adName": ""})

    write_trigger(spark, stage, 0, [("l", 0, 0, 0, login("early"))])
    run_to_end(SA.start_attribution(spark, stream_of(spark, stage), store, acts, ckpt))
    write_trigger(spark, clicks, 0, [("t", 0, 0, 0, _click(0))])
    run_to_end(SC.start_uncapped_ingest(stream_of(spark, clicks), store, click_ckpt))
    write_trigger(spark, stage, 1, [("l", 0, 0, 0, login("early")), ("l", 0, 1, 9, login("late"))])
    run_to_end(SA.start_attribution(spark, stream_of(spark, stage), store, acts, ckpt))
    assert [(r.doc_id, r.uid) for r in SA.read_activations(spark, acts).collect()] == [("activeUser_t_0_0_1_c0", "l_0_1_late")]
