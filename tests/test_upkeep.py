"""Streams and repairs that keep tables right, against plain Python, in shuffled order and with restarts."""

import datetime as dt
import glob
import json
import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import machines, topics
from eventide.streaming import sinks, upkeep

from .arrivals import hide, shuffled


def _paths(folder, *names):
    return [str(folder / name) for name in names]


def _plain_summaries(rows):
    streams = {}
    for r in rows:
        streams.setdefault(r["stream_id"], {})[r["seq"]] = r
    out = {}
    for s, at in streams.items():
        values = [r["value"] for r in at.values() if r["value"] is not None and not math.isnan(r["value"])]
        out[s] = (len(at), max(at) - min(at) + 1 - len(at), at[min(at)]["ts"].replace(tzinfo=None), at[max(at)]["ts"].replace(tzinfo=None),
                  max(values, default=None))
    return out


@pytest.mark.parametrize("markers_first", [True, False])
def test_gauge_streams_close_in_any_order(spark, data_root, tmp_path, markers_first):
    source, markers, table, checkpoint = _paths(tmp_path, "readings", "markers", "table", "checkpoint")
    rows = shuffled(os.path.join(data_root, "sf0.001"), "gauge_readings", source, 4, 5)
    want = _plain_summaries(rows)
    last = {s: max(r["seq"] for r in rows if r["stream_id"] == s) for s in want}
    os.makedirs(markers)
    pq.write_table(pa.table({"stream_id": list(last), "last_seq": list(last.values())}), f"{markers}/part-0.parquet")
    show = hide(source if markers_first else markers, 2 if markers_first else 1)
    upkeep.stream_close_job(spark, source, markers, table, checkpoint, 1).awaitTermination()
    assert upkeep.closed_streams(spark, table).where("not closed").count() > 0
    show()
    query = upkeep.stream_close_job(spark, source, markers, table, checkpoint, 1)
    query.awaitTermination()
    got = upkeep.closed_streams(spark, table).collect()
    assert {r.stream_id: tuple(r[1:6]) for r in got} == want and len(got) == len(want)
    assert all(r.closed and r.parent_keys == [f"gauge-readings/{r.stream_id}"] for r in got)


def test_closed_streams_leave_no_state(spark, tmp_path):
    source, markers, table, checkpoint = _paths(tmp_path, "readings", "markers", "table", "checkpoint")
    os.makedirs(source), os.makedirs(markers)
    at = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    put = lambda name, seqs, values: pq.write_table(pa.table({
        "stream_id": ["a"] * len(seqs), "seq": seqs, "ts": [at + dt.timedelta(seconds=s) for s in seqs], "parameter": ["p"] * len(seqs),
        "value": pa.array(values, pa.float64())}), f"{source}/{name}.parquet")

    def run():
        query = upkeep.stream_close_job(spark, source, markers, table, checkpoint, 1)
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]["numRowsTotal"]

    pq.write_table(pa.table({"stream_id": ["a"], "last_seq": [3]}), f"{markers}/part-0.parquet")
    put("x", [0, 1, 3], [5.0, float("nan"), 2.0])
    assert run() == 1
    assert tuple(upkeep.closed_streams(spark, table).first())[1:3] == (3, 1)
    put("y", [2, 3], [None, 2.0])
    assert run() == 0
    put("z", [1], [float("nan")])  # a copy that comes too late
    run()
    assert upkeep.closed_streams(spark, table).select("readings", "missing", "peak", "closed").collect() == [(4, 0, 5.0, True)]


def test_ranges_join_where_they_touch():
    rng = np.random.default_rng(1)
    for _ in range(50):
        some = rng.integers(0, 30, rng.integers(1, 20))
        begins, ends = upkeep.join_ranges(some, some + rng.integers(0, 3))
        held = [n for b, e in zip(begins, ends) for n in range(b, e + 1)]
        assert held == sorted(set(held)) and set(some) <= set(held) and (begins[1:] > ends[:-1] + 1).all()


def test_bad_records_go_to_dead_letters(spark, tmp_path):
    """Records made up for the test, most of them deliberately corrupted."""
    log = lambda text: json.dumps(text).encode()
    cases = [(topics.FEED, b'{"id":1,"id":2}', None), (topics.FEED, b" {} \n", None), (topics.FEED, b"[1]", "wrong_kind"),
             (topics.FEED, b"{} {}", "not_json"), (topics.FEED, b'{"a":"\xff"}', "not_utf8"), (topics.FEED, b"", "not_json"),
             (topics.FEED, b"\xc2\xa0{}", "not_json"), (topics.FEED, b"null", "wrong_kind"),
             (topics.ACCESS_LOGS, log('{"host":"a"}'), None), (topics.ACCESS_LOGS, log("{"), "not_json"),
             (topics.ACCESS_LOGS, log("[]"), "wrong_kind"), (topics.ACCESS_LOGS, b'{"host":"a"}', "wrong_kind"),
             (topics.ACCESS_LOGS, log("{}") + b"x", "not_json"), ("others", b"\xff", None)]
    source, table, checkpoint = _paths(tmp_path, "records", "table", "checkpoint")
    rows = [(topic, 0, i, None if i % 2 else b"\x00k", value, [("h", b"\xfe"), ("n", None)], None) for i, (topic, value, _) in enumerate(cases)]
    frame = spark.createDataFrame(rows, upkeep.RECORD_SCHEMA)
    for part in (F.col("offset") < 7, F.col("offset") >= 7):  # the second half arrives after a stop
        frame.where(part).write.mode("append").parquet(source)
        upkeep.dead_letter_stream(spark, source, table, checkpoint).awaitTermination()
    got = sorted(sinks.read_batches(spark, table).collect(), key=lambda r: r.offset)
    assert [r.reason for r in got] == [reason for *_, reason in cases]
    assert [r.out_topic for r in got] == [f"{t}-{'dead-letter' if reason else 'clean'}" for t, _, reason in cases]
    assert [(r.key, r.value, [tuple(h) for h in r.headers]) for r in got] == [(r[3], r[4], r[5]) for r in rows]


def test_machine_status_ignores_arrival_order(spark, data_root, tmp_path):
    source, table, checkpoint = _paths(tmp_path, "readings", "table", "checkpoint")
    folder = os.path.join(data_root, "sf0.001")
    shuffled(folder, "machine_readings", source, 4, 6)
    show = hide(source, 2)
    for step in (show, lambda: None):
        upkeep.machine_status_stream(spark, source, table, checkpoint, 1).awaitTermination()
        step()
    want = {}
    for r in sorted((r for r in machines.with_event_time(machines.machine_readings(spark, folder)).collect() if r.event_time),
                    key=lambda r: (r.event_time, r.received_at)):
        row = want.setdefault(r.machineId, dict.fromkeys(["last_event", *machines.FIELDS]))
        row |= {"last_event": r.event_time} | {f: r[f] for f in machines.FIELDS if r[f] is not None and not math.isnan(r[f])}
    got = {r.machineId: r.asDict() for r in sinks.read_latest(spark, table).collect()}
    assert got == {m: {"machineId": m, **row} for m, row in want.items()}


def test_late_readings_repair_means_once(spark, data_root, tmp_path):
    table, applied = _paths(tmp_path, "means", "applied")
    readings = machines.classify_late(machines.machine_readings(spark, os.path.join(data_root, "sf0.01"))).withColumnRenamed("temperature", "value")
    upkeep.store_means(readings.where("not late"), table)
    late = readings.where("late")
    half = F.xxhash64("received_at") % 2 == 0
    first = upkeep.repair_means(late.where(half), table, applied, 1)
    assert first.where("readings <= stored_readings").count() == 0 and first.count() > 0
    upkeep.repair_means(late, table, applied, 2)  # hands the first half in again
    upkeep.repair_means(late, table, applied, 2)
    assert upkeep.repair_means(late, table, applied, 3).count() == 0
    want = readings.groupBy("machineId", "window_end").agg(F.avg("value").alias("v"), F.count("*").alias("n"))
    both = upkeep.stored_means(spark, table).join(want, upkeep.WINDOW, "full")
    assert both.where("readings is distinct from n or v is null or abs(value - v) > 1e-9").count() == 0 and both.count() == want.count()


def test_notifications_are_tried_until_they_succeed(spark, tmp_path):
    attempts, lost, log = _paths(tmp_path, "attempts", "lost", "log")
    os.makedirs(log)

    def sender(batch):
        for key, attempt in zip(batch["idem_key"], batch["attempt_no"]):
            open(os.path.join(log, f"{key}-{attempt}-{os.urandom(4).hex()}"), "w").close()
        return ["0" if text <= attempt else "busy" for text, attempt in zip(batch["works_at"], batch["attempt_no"])]

    outbox = spark.createDataFrame([("sms", f"k{i}", i) for i in range(1, 6)] + [("sms", "k1", 1)], "channel string, idem_key string, works_at int")
    for _ in range(2):  # the second run has nothing left to send
        state = sinks.deliver_with_retries(outbox, sender, attempts, lost).collect()
        assert {tuple(r)[1:] for r in state} == {("k1", 1, True), ("k2", 2, True), ("k3", 3, True), ("k4", 3, False), ("k5", 3, False)}
        assert sorted(os.path.basename(p)[:4] for p in glob.glob(f"{log}/*")) == sorted(f"k{i}-{a}" for i in range(1, 6) for a in range(1, min(i, 3) + 1))
    assert {(r.idem_key, r.status) for r in sinks.read_latest(spark, lost).collect()} == {("k4", "busy"), ("k5", "busy")}
    assert sinks.deliver_with_retries(outbox.limit(0), sender, *_paths(tmp_path, "none", "lost2")).count() == 0
