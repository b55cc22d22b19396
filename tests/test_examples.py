"""Worked examples on small rows built here, covering boundaries and odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from eventide.functions.geo import vincenty_m
from eventide.functions.jsonx import doc_key
from eventide.operators import sessions as sess
from eventide.operators.episodes import episode_changes
from eventide.plans import cameras, chat, gauges, retail

S = 1_000_000_000
MS = 1_000_000


def _pressure(spark, values, stream="p"):
    rows = [(stream, i, None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "stream_id string, seq long, value double")


def test_pressure_cycle_episode(spark):
    # Below zero, at zero, just above it, equal neighbours, and back to exactly zero.
    cycle = [-1, 0, 0.5, 7, 7, 12, 3, 0, -2]
    got = episode_changes(_pressure(spark, cycle), "stream_id", "seq", "value").orderBy("seq").collect()
    assert [(r.seq, r.state, r.episode_no) for r in got] == [(2, "ON", 1), (7, "OFF", 1)]
    assert got[1].episode_mean == pytest.approx((7 + 7 + 12 + 3 + 0) / 5)  # after the opening reading, up to the closing one


def test_open_episode_emits_only_on_and_nulls_are_skipped(spark):
    got = episode_changes(_pressure(spark, [0, 4, None, 6, float("nan"), 0, 3]), "stream_id", "seq", "value")
    got = got.orderBy("seq").collect()
    assert [(r.seq, r.state, r.episode_mean) for r in got] == [(1, "ON", None), (5, "OFF", 3.0), (6, "ON", None)]


def test_cpu_threshold_and_flags(spark):
    rows = [("h/cpu", 1, None, "CPU_Load", 50.0), ("h/cpu", 2, None, "CPU_Load", 50.1),
            ("h/cpu", 3, None, "CPU_Load", float("nan")), ("h/cpu", 4, None, "CPU_Load", None),
            ("h/cpu", 2, None, "CPU_Load", 50.1), ("p", 5, None, "Pressure", 99.0)]
    df = spark.createDataFrame(rows, "stream_id string, seq long, ts timestamp, parameter string, value double")
    got = gauges.cpu_alerts(gauges.readings_of(df, "CPU_Load")).collect()
    assert [(r.seq, r.message) for r in got] == [(2, "Warning! CPU spike of 50.1 detected.")]
    from eventide.functions.scores import probability_flag
    flags = spark.createDataFrame([(0.5,), (0.51,)], "p double").select(probability_flag(F.col("p")).alias("f"))
    assert [r.f for r in flags.collect()] == [0, 1]


def test_trailing_max_bounds_and_change_rows(spark):
    rows = [("c", 0, 9.0), ("c", 86_400 * S, 1.0), ("c", 86_401 * S, 2.0)]
    df = spark.createDataFrame(rows, "key string, timestamp long, vehicles double").select(
        "key", "timestamp", "vehicles", *[F.lit(None).cast("double").alias(c) for c in ["bus", "car", "truck", "motorcycle"]])
    tm = cameras.trailing_maxima(df).orderBy("timestamp").collect()
    assert [r.max_vehicles for r in tm] == [9.0, 9.0, 2.0]
    peaks = cameras.vehicle_peaks(df).orderBy("timestamp").collect()
    assert [(r.timestamp, r.max_vehicles) for r in peaks] == [(0, 9.0), (86_401 * S, 2.0)]
    assert cameras.high_water(df).first().max_vehicles == 9.0


def test_trailing_max_across_many_blocks_matches_brute_force(spark):
    import random
    rnd = random.Random(5)
    rows, t = [], 0
    for _ in range(300):
        t += rnd.randint(1, 40_000) * S
        v = None if rnd.random() < 0.1 else float(rnd.randint(0, 50))
        rows.append(("k" if rnd.random() < 0.7 else "j", t, v))
    df = spark.createDataFrame(rows, "key string, timestamp long, vehicles double").select(
        "key", "timestamp", "vehicles", *[F.lit(None).cast("double").alias(c) for c in ["bus", "car", "truck", "motorcycle"]])
    got = {(r.key, r.timestamp): r.max_vehicles for r in cameras.trailing_maxima(df).collect()}
    for key, ts, _ in rows:
        vals = [v for k, t2, v in rows if k == key and ts - 86_400 * S <= t2 <= ts and v is not None]
        assert got[(key, ts)] == max([0.0, *vals])


def test_fleet_totals_example(spark):
    rows = [("A", 1, 3.0, None), ("B", 2, 2.0, 1.0), ("A", 3, 1.0, None)]
    df = spark.createDataFrame(rows, "key string, timestamp long, car double, bus double").select(
        "key", "timestamp", F.lit(None).cast("double").alias("vehicles"), "bus", "car",
        F.lit(None).cast("double").alias("truck"), F.lit(None).cast("double").alias("motorcycle"))
    got = {r.timestamp: r for r in cameras.fleet_totals(df).collect()}
    last = got[3]
    assert (last.combined_max_cars_for_all_cameras, last.combined_max_buses_for_all_cameras,
            last.combined_max_vehicles_for_all_cameras) == (5.0, 1.0, 6.0)
    assert got[1].combined_max_cars_for_all_cameras == 3.0


def test_signed_and_running_sentiment(spark):
    rows = [("r", 1, "a", "POSITIVE", 0.9), ("r", 2, "b", "NEGATIVE", 0.5), ("r", 3, "a", "POSITIVE", 0.2)]
    h = spark.createDataFrame(rows, "room string, timestamp long, name string, label string, score double")
    h = chat.with_signed(h).withColumn("_scored", F.lit(True))
    got = chat.running_sentiment(h).orderBy("timestamp").collect()
    assert [r.sentiment for r in got] == [0.9, -0.5, 0.2]
    assert [round(r.average_sentiment, 12) for r in got] == [0.9, 0.2, 0.2]


def _events(spark, rows):
    # Invented chat rows for the test: (topic, timestamp ns, name, message).
    full = [(t, ts, "room", "Customer", n, None, None, None, m) for t, ts, n, m in rows]
    return spark.createDataFrame(full, "topic string, timestamp long, room string, role string, name string, "
                                       "profilePic string, profilePicColor string, draft_id string, message string")


def test_typing_sessions_example(spark):
    ev = _events(spark, [("drafts", 0, "u", "h"), ("drafts", 2 * S, "u", "he"), ("drafts", 10 * S, "u", "hel"),
                         ("messages", 11 * S, "u", "hello"), ("drafts", 11 * S, "u", "hello"),
                         ("drafts", 0, "u", "h")])
    got = sorted((r.session_start, r.session_end, r.drafts) for r in sess.typing_sessions(ev).collect())
    assert got == [(0, 5 * S, 2), (10 * S, 11 * S, 2)]


def test_mood_buckets_and_mean(spark):
    sessions = spark.createDataFrame([("r", n, 0) for n in "abcde"], "room string, name string, session_start long")
    mood = spark.createDataFrame([("r", "a", 0, 0.8), ("r", "b", 0, 0.5), ("r", "c", 0, 0.1), ("r", "d", 0, -0.9)],
                                 "room string, name string, session_start long, sentiment double")
    s = sessions.join(mood, ["room", "name", "session_start"], "left")
    v = F.col("sentiment")
    b = s.groupBy("room").agg(F.count_if(v > 0.5).alias("h"), F.count_if((v > -0.5) & (v < 0.5)).alias("n"),
                              F.count_if(v < -0.5).alias("u"), F.avg(F.coalesce(v, F.lit(0.0))).alias("m")).first()
    assert (b.h, b.n, b.u) == (1, 1, 1)
    assert b.m == pytest.approx(0.1)


def test_debounce_example(spark):
    ev = _events(spark, [("drafts", 0, "u", "a"), ("drafts", 100 * MS, "u", "ab"), ("drafts", 250 * MS, "u", "abc"),
                         ("drafts", 900 * MS, "u", "abcd"), ("messages", 1000 * MS, "u", "x"),
                         ("drafts", 1300 * MS, "u", "x")])
    got = sorted(r.timestamp for r in sess.settled_drafts(ev).collect())
    assert got == [250 * MS, 900 * MS]


def test_edit_groups(spark):
    ev = _events(spark, [("drafts", 1, "u", "a"), ("drafts", 2, "u", ""), ("drafts", 3, "u", "b"),
                         ("messages", 4, "u", "b"), ("drafts", 4, "u", "b"), ("drafts", 5, "u", "c")])
    got = sorted((r.timestamp, r.edit_group) for r in sess.edit_groups(ev).collect())
    assert got == [(1, 0), (2, 0), (3, 1), (4, 1), (5, 2)]


def test_chunk_revenue_example(spark):
    rows = [(i, "a", q, p) for i, (q, p) in enumerate([(2, 1.5), (-1, 1.5)] + [(0, 0.0)] * 8 + [(1, 4.0)])]
    df = spark.createDataFrame(rows, "line_no long, StockCode string, Quantity long, Price double")
    got = sorted((r.chunk_id, r.StockCode, r.revenue) for r in retail.chunk_revenue(df).collect())
    assert got == [(0, "a", 1.5), (1, "a", 4.0)]


def test_doc_key_padding(spark):
    df = spark.createDataFrame([(7,), (12345678901,)], "doc_id long")
    assert [r.k for r in df.select(doc_key(F.col("doc_id")).alias("k")).collect()] == ["A0000000007", "A12345678901"]


def test_geodesic_reference_values():
    km = vincenty_m([0, 0, 0, 5], [0, 0, 0, 5], [0, 1, 90, 5], [1, 0, 0, 5]) / 1000
    assert [round(x, 6) for x in km] == [111.319491, 110.574389, 10001.965729, 0.0]
    a, b = (-23.5, -46.6), (0.0, 0.0)
    ab, ba = vincenty_m([a[0]], [a[1]], [b[0]], [b[1]])[0], vincenty_m([b[0]], [b[1]], [a[0]], [a[1]])[0]
    assert math.isclose(ab, ba, rel_tol=1e-12)
    la1, lo1, la2, lo2 = map(math.radians, (*a, *b))
    hav = 2 * 6371008.8 * math.asin(math.sqrt(math.sin((la2 - la1) / 2) ** 2
                                              + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2))
    assert abs(ab - hav) / hav < 0.005


def test_ann_fills_lonely_documents_exactly(spark):
    from eventide.operators.vectors import approximate_neighbours
    import numpy as np

    rng = np.random.default_rng(3)
    # Invented vectors for the test: a tight cluster plus points far from it.
    vecs = [rng.normal(size=8) * 0.01 + np.eye(8)[0] for _ in range(30)] + [rng.normal(size=8) for _ in range(6)]
    rows = [(f"d{i}", [float(x) for x in v], float(np.linalg.norm(v)), f"d{i}", None, None, None)
            for i, v in enumerate(vecs)]
    coll = spark.createDataFrame(rows, "id string, vector array<float>, norm double, doc_name string, "
                                       "doc_descr string, doc_author string, doc_year int")
    got = approximate_neighbours(coll, k=10, tables=2, bits=6).groupBy("q_name").count().collect()
    assert len(got) == 36 and all(r["count"] == 10 for r in got)


def test_ann_sends_each_vector_a_few_times(spark, monkeypatch):
    from eventide.operators import vectors
    import numpy as np

    rng = np.random.default_rng(5)
    # Invented vectors for the test, around 40 themes.
    themes = rng.normal(size=(40, 16))
    vecs = (themes[rng.integers(0, 40, 1500)] + 0.4 * rng.normal(size=(1500, 16))).astype(np.float32)
    rows = [(f"d{i:04}", v.tolist(), float(np.linalg.norm(v.astype(float))), f"d{i:04}", None, None, None) for i, v in enumerate(vecs)]
    coll = spark.createDataFrame(rows, "id string, vector array<float>, norm double, doc_name string, "
                                       "doc_descr string, doc_author string, doc_year int")
    sent, search = [], vectors.group_top_k

    def counted(docs, group, k, *args, queries=None, **kwargs):
        if group != ["_g"]:
            sent.append(docs.count() + (queries.count() if queries is not None else 0))
        return search(docs, group, k, *args, queries=queries, **kwargs)

    monkeypatch.setattr(vectors, "group_top_k", counted)
    found = {(r.q_name, r.n_name) for r in vectors.approximate_neighbours(coll, k=10).collect()}
    assert len(found) == 15_000 and sum(sent) <= 12 * len(vecs)
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    likeness = unit @ unit.T
    np.fill_diagonal(likeness, -1)
    near = np.argsort(-likeness, axis=1)[:, :10]
    assert np.mean([(f"d{i:04}", f"d{j:04}") in found for i in range(1500) for j in near[i]]) >= 0.95


def test_equal_vectors_do_not_multiply_pairs(spark):
    from eventide.operators.vectors import group_top_k

    # Invented vectors for the test: one vector 300 times.
    docs = spark.range(300).selectExpr("id", "array(1f, 2f) vector", "sqrt(5d) norm", "0 g")
    for block_rows, blocks in ((1000, 2), (100, 8)):
        pairs = group_top_k(docs, ["g"], 5, block_rows, ties=False).collect()
        assert 300 * 5 <= len(pairs) <= 300 * 5 * blocks and all(p.q_id != p.n_id for p in pairs)
        assert len(pairs) == len({(p.q_id, p.n_id) for p in pairs})
        best = [sorted(p.n_id for p in pairs if p.q_id == q)[:5] for q in range(300)]
        assert best == [[n for n in range(6) if n != q][:5] for q in range(300)]


@pytest.mark.parametrize("parts", [1, 3, 24])
def test_trailing_max_any_block_split_matches_brute_force(spark, parts):
    import random
    from eventide.operators.trailing import trailing_max

    rnd = random.Random(parts)
    rows, t = [], 0
    for _ in range(250):
        t += rnd.choice([1, 5, 60, 600, 3600, 7200, 40_000]) * S
        rows.append((rnd.choice(["k", "k", "j"]), t, None if rnd.random() < 0.1 else float(rnd.randint(0, 99))))
    rows += [(k, ts, 5.0) for k, ts, _ in rows[::7]]
    df = spark.createDataFrame(rows, "key string, timestamp long, vehicles double")
    got = {(r.key, r.timestamp): r.max_vehicles for r in trailing_max(df, "key", "timestamp", ["vehicles"],
                                                                        86_400 * S, parts=parts).collect()}
    for key, ts, _ in rows:
        vals = [v for k, t2, v in rows if k == key and ts - 86_400 * S <= t2 <= ts and v is not None]
        assert got[(key, ts)] == (max(vals) if vals else None)


def test_json_text_is_one_whole_value(spark):
    from eventide.functions import jsonx
    # Made-up lines, most of them deliberately broken.
    lines = ['{"a":1}', '{"a":1} x', '{"a":1},{"b":2}', '"s"', '"s" "t"', "", None, '{"a":1', '{"a":1,"a":2}', "null", "1] [2"]
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(jsonx.parse(F.col("line")).isNotNull().alias("ok"))
    assert [r.ok for r in got.collect()] == [True, False, False, True, False, False, False, False, True, True, False]


def test_broken_utf8_does_not_end_a_job(spark):
    from eventide.functions import jsonx
    got = spark.createDataFrame([(bytearray(b"a\xffb"),), (None,)], "b binary").select(jsonx.utf8(F.col("b")).alias("t"))
    assert [r.t for r in got.collect()] == ["a\ufffdb", None]


def test_nanoseconds_before_midnight_stay_on_their_day(spark):
    from eventide.functions.times import ns_to_timestamp
    midnight = 1_772_496_000 * S
    got = spark.createDataFrame([(midnight - 100,), (midnight,), (-1,)], "ns long").select(
        F.unix_micros(ns_to_timestamp(F.col("ns"))).alias("us"))
    assert [r.us for r in got.collect()] == [midnight // 1000 - 1, midnight // 1000, -1]


def test_last_place_ignores_rows_without_a_tick(spark):
    from eventide.plans import ticks
    names = [f"{n} {t}" for n, t in ticks.TICK_FIELDS]
    made_up = spark.createDataFrame([], ", ".join(names)).schema
    row = dict.fromkeys(made_up.names)
    rows = [{**row, "steamid": "s", "round": 1, "tick": t, "last_place_name": p} for t, p in ((1, "A"), (9, "B"), (None, "C"))]
    data = spark.createDataFrame([tuple(r[n] for n in made_up.names) for r in rows], made_up)
    assert ticks.player_round_summary(data).first().last_place == "B"


def test_csv_export_keeps_spaces_and_doubles_quotes(spark, tmp_path):
    from eventide.streaming.sinks import write_csv_export
    write_csv_export(spark.createDataFrame([(1, ' say "hi" ')], "n int, t string").coalesce(1), str(tmp_path / "out"))
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert text == 'n,t\n1," say ""hi"" "\n'


def test_distance_of_nearly_antipodal_points():
    from eventide.functions.geo import vincenty_m

    half_meridian = 20003931.4586  # metres from pole to pole: the shortest way between opposite points
    got = vincenty_m([0, 90, 30, 0, 0], [0, 0, 10, 0, 0], [0, -90, -30, 0.5, 0], [180, 0, -170, 179.7, 1])
    assert got[:3] == pytest.approx(half_meridian, abs=0.01)
    assert got[3] == pytest.approx(19944127.421, abs=0.5)  # published example of a nearly antipodal pair
    assert got[4] == pytest.approx(111319.491, abs=0.001)
