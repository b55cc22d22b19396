"""Stream forms equal the batch plans, across micro-batch splits, restarts and replays."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import gauges, machines, ticks, tracks
from eventide.streaming import jobs, sinks

from .reference import assert_close, spark_rows


def _arrivals(rows, path, parts):
    """Write the rows of a pyarrow table as ``parts`` files in their stored order, each a later arrival."""
    os.makedirs(path)
    size = -(-len(rows) // parts)
    for i in range(parts):
        name = os.path.join(path, f"part-{i:03}.parquet")
        pq.write_table(rows.slice(i * size, size), name)
        os.utime(name, (1_000_000 + i, 1_000_000 + i))


def _deliver(folder, table, path, parts):
    """A table's rows in delivery order, as files that arrive one after another."""
    _arrivals(pq.read_table(os.path.join(folder, f"{table}.parquet")), path, parts)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_episode_stream_equals_batch(spark, sf001, tmp_path):
    src = str(tmp_path / "gauges")
    _deliver(sf001, "gauge_readings", src, 4)
    q = jobs.episode_events_stream(spark, src, str(tmp_path / "states"), str(tmp_path / "avgs"),
                                   str(tmp_path / "ckpt"), max_files_per_trigger=1)
    _run(q)
    got = sinks.read_batches(spark, str(tmp_path / "states")).select(
        "stream_id", "seq", "ts", "state", "episode_no", "episode_mean")
    want = gauges.pressure_episode_job(spark, sf001)
    assert spark_rows(got)[1] == spark_rows(want)[1]
    avgs = sinks.read_batches(spark, str(tmp_path / "avgs"))
    assert avgs.count() == want.where(F.col("state") == "OFF").count()


def test_distance_stream_with_restart_and_replay_in_miles(spark, sf001, tmp_path):
    pts = tracks.track_points(spark, sf001)
    first = str(tmp_path / "pts")
    ordered = pts.withColumn("_half", (F.col("id") > pts.approxQuantile("id", [0.5], 0.0)[0]).cast("int"))
    ordered.where("_half = 0").drop("_half").coalesce(1).write.parquet(first)
    ckpt, table, running = str(tmp_path / "ckpt"), str(tmp_path / "table"), str(tmp_path / "running")
    _run(jobs.distance_stream_job(spark, first, running, table, ckpt))
    ordered.where("_half = 1").drop("_half").coalesce(1).write.mode("append").parquet(first)
    _run(jobs.distance_stream_job(spark, first, running, table, ckpt))
    want = tracks.gps_distance_job(spark, sf001).select("track_id", F.col("distance_km").alias("distance"))
    assert spark_rows(jobs.distance_table(spark, table))[1] == spark_rows(want)[1]
    _run(jobs.distance_stream_job(spark, first, running + "_mi", table, str(tmp_path / "ckpt_miles"),
                                     unit="miles", logic_version=1))
    miles = tracks.gps_distance_replay_miles(spark, sf001)
    assert spark_rows(jobs.distance_table(spark, table))[1] == spark_rows(miles)[1]


def test_tick_load_restart_and_replay_is_exactly_once(spark, sf001, tmp_path):
    src = str(tmp_path / "lines")
    lines = ticks.game_ticks(spark, sf001)
    bounds = lines.approxQuantile("line_no", [0.25, 0.5, 0.75], 0.0)
    table, quar, audit, ckpt = (str(tmp_path / n) for n in ("table", "quarantine", "audit", "ckpt"))
    edges = [float("-inf"), *bounds, float("inf")]
    for i in range(4):
        lines.where((F.col("line_no") > edges[i]) & (F.col("line_no") <= edges[i + 1])).coalesce(1) \
            .write.mode("append").parquet(src)
        _run(jobs.tick_load_stream(spark, src, table, quar, audit, ckpt, max_files_per_trigger=1))
    # Forget the last commit so the last batch is processed again on restart.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    _run(jobs.tick_load_stream(spark, src, table, quar, audit, ckpt, max_files_per_trigger=1))
    got = sinks.read_batches(spark, table)
    assert got.count() == got.select("line_no").distinct().count()
    want = ticks.game_tick_load_job(spark, sf001)
    cols = ["line_no", "steamid", "tick", "round"]
    assert spark_rows(got.select(*cols))[1] == spark_rows(want.select(*cols))[1]
    q = sinks.read_batches(spark, quar).select("line_no", "line", "reason")
    assert spark_rows(q)[1] == spark_rows(ticks.game_ticks_quarantine(spark, sf001))[1]


def test_downsample_stream_closed_windows_equal_batch(spark, sf001, tmp_path):
    src = str(tmp_path / "readings")
    raw = machines.machine_readings(spark, sf001)
    raw = raw.withColumn("_us", F.unix_micros("received_at"))
    bounds = raw.approxQuantile("_us", [1 / 3, 2 / 3], 0.0)
    edges = [float("-inf"), *bounds, float("inf")]
    for i in range(3):
        raw.where((F.col("_us") > edges[i]) & (F.col("_us") <= edges[i + 1])).drop("_us").coalesce(1) \
            .write.mode("append").parquet(src)
    _run(jobs.downsample_stream_job(spark, src, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                    max_files_per_trigger=1))
    got = sinks.read_batches(spark, str(tmp_path / "out")).drop("batch_id")
    batch = machines.machine_downsample_job(spark, sf001)
    # The newest window of each machine is still open at the end of the stream.
    last = batch.groupBy("machineId").agg(F.max("window_end").alias("_last"))
    closed = batch.join(last, "machineId").where(F.col("window_end") < F.col("_last")).drop("_last")
    assert spark_rows(got)[1] == spark_rows(closed)[1]


def test_cpu_alert_stream_equals_batch(spark, sf001, tmp_path):
    src = str(tmp_path / "gauges")
    _deliver(sf001, "gauge_readings", src, 8)
    alerts, outbox, ckpt = str(tmp_path / "alerts"), str(tmp_path / "outbox"), str(tmp_path / "ckpt")
    _run(jobs.cpu_alerts_stream(spark, src, alerts, outbox, ckpt, max_files_per_trigger=1))
    got = sinks.read_batches(spark, outbox).select("idem_key", "text", "channel")
    assert spark_rows(got)[1] == spark_rows(gauges.cpu_alert_outbox(spark, sf001))[1]
    topic = sinks.read_batches(spark, alerts)
    assert topic.where(F.decode("key", "UTF-8").startswith("host-")).count() == got.count()


def test_upsert_snapshot_replay(spark, tmp_path):
    table = str(tmp_path / "dist")
    sinks.upsert_snapshot(spark.createDataFrame([(1, 2.0)], "track_id int, distance double"), table, ["track_id"], 0)
    second = spark.createDataFrame([(1, 3.0), (2, 1.0)], "track_id int, distance double")
    sinks.upsert_snapshot(second, table, ["track_id"], 1)
    sinks.upsert_snapshot(second, table, ["track_id"], 1)
    got = sorted(tuple(r) for r in sinks.read_latest(spark, table).collect())
    assert got == [(1, 3.0), (2, 1.0)]


def _leave_partial(path, source):
    """What a crash in the middle of a commit leaves: some of the files and no marker."""
    os.makedirs(path)
    name = next(n for n in os.listdir(source) if n.endswith(".parquet"))
    shutil.copy(os.path.join(source, name), path)


def test_half_written_attempts_are_never_read(spark, tmp_path):
    rows = spark.range(100).select(F.col("id").alias("k"), (F.col("id") % 7).alias("v"))
    rows.coalesce(1).write.parquet(str(tmp_path / "made"))
    table, keyed = tmp_path / "batches", tmp_path / "keyed"
    _leave_partial(table / "batch_id=0" / "attempt=run-0", tmp_path / "made")
    _leave_partial(keyed / "version=0" / "attempt=run-0" / "hash_bucket=3", tmp_path / "made")
    for _ in range(2):
        sinks.append_batch(rows, str(table), 0)
        sinks.upsert_snapshot(rows, str(keyed), ["k"], 0)
    assert sinks.read_batches(spark, str(table)).drop("batch_id").exceptAll(rows).count() == 0
    assert sinks.read_batches(spark, str(table)).count() == sinks.read_latest(spark, str(keyed)).count() == 100


def test_update_of_one_key_writes_one_bucket(spark, tmp_path):
    table = str(tmp_path / "keyed")
    sinks.upsert_snapshot(spark.range(500).selectExpr("id k", "0 v"), table, ["k"], 0)
    sinks.upsert_snapshot(spark.range(7, 8).selectExpr("id k", "1 v"), table, ["k"], 1)
    folder = sinks.committed(spark, table, sinks.VERSION)[1]
    assert len([n for n in os.listdir(folder.removeprefix("file:")) if n.startswith("hash_bucket=")]) == 1
    got = {r.k: r.v for r in sinks.read_latest(spark, table).collect()}
    assert got == {k: int(k == 7) for k in range(500)}


def test_deliver_records_sender_status(spark):
    outbox = spark.createDataFrame([("s:1", "hi"), ("s:2", "yo")], "idem_key string, text string")
    off = sinks.deliver(outbox)
    assert [r.status for r in off.collect()] == [None, None]
    on = sinks.deliver(outbox, lambda pdf: ["0" if k.endswith("1") else "7" for k in pdf["idem_key"]])
    assert sorted((r.idem_key, r.status) for r in on.collect()) == [("s:1", "0"), ("s:2", "7")]


@pytest.mark.parametrize("n", [1])
def test_webhook_sender_posts_json_text(spark, n):
    posted = []
    sender = sinks.webhook_sender(lambda url, body: posted.append((url, body)) or 200, "http://hook.invalid")
    assert sender(__import__("pandas").DataFrame({"text": ["a"] * n})) == ["200"] * n
    assert posted == [("http://hook.invalid", {"text": "a"})] * n


def test_vehicle_peak_stream_equals_batch(spark, sf001, tmp_path):
    from eventide.plans import cameras

    src = str(tmp_path / "cams")
    _deliver(sf001, "camera_counts", src, 3)
    changes, hw, ckpt = str(tmp_path / "changes"), str(tmp_path / "hw"), str(tmp_path / "ckpt")
    _run(jobs.vehicle_peak_stream_job(spark, src, changes, hw, ckpt, max_files_per_trigger=1))
    assert_close(jobs.fleet_totals_table(spark, hw), cameras.camera_fleet_totals(spark, sf001), ["timestamp"])
    got = sinks.read_batches(spark, changes).drop("batch_id")
    assert spark_rows(got)[1] == spark_rows(cameras.vehicle_peak_job(spark, sf001))[1]
    last = sinks.read_batches(spark, hw).groupBy("key").agg(
        *[F.max(f"max_{c}").alias(f"max_{c}") for c in ["bus", "car", "truck", "motorcycle"]])
    want = cameras.camera_high_water(spark, sf001).drop("max_vehicles")
    assert spark_rows(last)[1] == spark_rows(want)[1]


def test_spam_predictions_after_a_restart_equal_the_flags_of_the_table(spark, sf001, tmp_path):
    from eventide.operators.inference import fit_text_model
    from eventide.plans import emails

    mails = emails.emails(spark, sf001)
    model = fit_text_model(mails.where("is_spam is not null"), F.col("Message"), F.col("is_spam"))
    src, out, ckpt = (str(tmp_path / n) for n in ("mails", "predictions", "ckpt"))
    rows = mails.toArrow()
    _arrivals(rows.slice(0, 300), src, 1)
    _run(jobs.spam_prediction_stream(spark, src, model, out, ckpt))
    pq.write_table(rows.slice(200), os.path.join(src, "later.parquet"))  # a hundred emails are sent again
    _run(jobs.spam_prediction_stream(spark, src, model, out, ckpt))
    sent = sinks.read_batches(spark, out).select(F.from_json(F.decode("value", "UTF-8"), "ID long, Spamflag int")
                                                 .alias("v"), F.decode("key", "UTF-8").alias("key"))
    assert sent.where("key <> cast(v.ID as string)").count() == 0
    got = emails.apply_flags(mails, sent.select("v.*")).select("ID", "flag")
    want = emails.flag_spam(mails, model).select("ID", "Spamflag")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_point_batches_and_chat_time_batches_streams(spark, sf001, tmp_path):
    from eventide.plans import chat

    src = str(tmp_path / "pts")
    _deliver(sf001, "track_points", src, 3)
    out = str(tmp_path / "batches")
    _run(jobs.point_batch_stream_job(spark, src, out, str(tmp_path / "ckpt"), max_files_per_trigger=1))
    got = sinks.read_batches(spark, out).drop("batch_id")
    full = tracks.track_point_batches(spark, sf001).where("points = 5")
    assert spark_rows(got)[1] == spark_rows(full)[1]

    ev_src = str(tmp_path / "chat")
    _deliver(sf001, "chat_events", ev_src, 3)
    tb = str(tmp_path / "tb")
    _run(jobs.chat_time_batch_stream_job(spark, ev_src, tb, str(tmp_path / "ckpt2"), max_files_per_trigger=1))
    got = jobs.time_batch_table(spark, tb)
    assert spark_rows(got)[1] == spark_rows(chat.chat_time_batches(spark, sf001))[1]


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(1, 7))
def test_episode_stream_equals_batch_however_deliveries_are_cut(spark, sf0001, tmp_path_factory, parts):
    src_root = tmp_path_factory.mktemp("episodes")
    src = str(src_root / "src")
    _deliver(sf0001, "gauge_readings", src, parts)
    q = jobs.episode_events_stream(spark, src, str(src_root / "states"), str(src_root / "avgs"),
                                   str(src_root / "ckpt"), max_files_per_trigger=1)
    _run(q)
    got = sinks.read_batches(spark, str(src_root / "states")).select(
        "stream_id", "seq", "ts", "state", "episode_no", "episode_mean")
    assert_close(got, gauges.pressure_episode_job(spark, sf0001), ["stream_id", "seq"])
