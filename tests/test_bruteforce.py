"""Queries without a SQL statement, checked against plain Python over the same Parquet files."""

import json
import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.plans import books, chat, emails, gauges, machines, retail, ticks, topics, tracks
from eventide.streaming import sinks

from .reference import assert_close

DIRS = ["sf0.01", "odd"]


def _pd(root, folder, table):
    return pq.read_table(os.path.join(root, folder, f"{table}.parquet")).to_pandas()


def _vincenty_km(p1, p2):
    """Scalar Vincenty inverse on WGS-84, written independently of the library."""
    a, f = 6378137.0, 1 / 298.257223563
    b = (1 - f) * a
    (la1, lo1), (la2, lo2) = p1, p2
    if (la1, lo1) == (la2, lo2):
        return 0.0
    u1, u2 = math.atan((1 - f) * math.tan(math.radians(la1))), math.atan((1 - f) * math.tan(math.radians(la2)))
    lam = big_l = math.radians(lo2 - lo1)
    for _ in range(500):
        sin_sig = math.hypot(math.cos(u2) * math.sin(lam),
                             math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * math.cos(lam))
        if sin_sig == 0:
            return 0.0
        cos_sig = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * math.cos(lam)
        sig = math.atan2(sin_sig, cos_sig)
        sin_a = math.cos(u1) * math.cos(u2) * math.sin(lam) / sin_sig
        cos2a = 1 - sin_a ** 2
        c2sm = cos_sig - 2 * math.sin(u1) * math.sin(u2) / cos2a if cos2a else 0.0
        c = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
        prev, lam = lam, big_l + (1 - c) * f * sin_a * (sig + c * sin_sig * (c2sm + c * cos_sig * (-1 + 2 * c2sm ** 2)))
        if abs(lam - prev) < 1e-12:
            break
    u_sq = cos2a * (a * a - b * b) / (b * b)
    aa = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    bb = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    ds = bb * sin_sig * (c2sm + bb / 4 * (cos_sig * (-1 + 2 * c2sm ** 2)
                                         - bb / 6 * c2sm * (-3 + 4 * sin_sig ** 2) * (-3 + 4 * c2sm ** 2)))
    return b * aa * (sig - ds) / 1000


def _legs(pts):
    kept = pts[pts.latitude.notna() & pts.longitude.notna()].sort_values(["track_id", "id"])
    out = []
    for tid, g in kept.groupby("track_id"):
        rows = list(g[["id", "latitude", "longitude"]].itertuples(index=False))
        for p, q in zip(rows, rows[1:]):
            out.append((q.id, p.id, tid, _vincenty_km((p.latitude, p.longitude), (q.latitude, q.longitude))))
    return pd.DataFrame(out, columns=["id", "prev_id", "track_id", "km"])


@pytest.mark.parametrize("folder", DIRS)
def test_track_legs_totals_and_summary(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    legs = _legs(_pd(data_root, folder, "track_points"))
    got = {r.id: r for r in tracks.track_step_distance(spark, d).collect()}
    assert set(got) == set(legs.id)
    for r in legs.itertuples():
        g = got[r.id]
        assert (g.prev_id, g.track_id) == (r.prev_id, r.track_id)
        assert g.km == pytest.approx(r.km, abs=1e-7)
        assert g.miles == pytest.approx(r.km / 1.609344, abs=1e-7)
    cum = {r.id: r.total_km for r in tracks.track_cumulative_distance(spark, d).collect()}
    legs["total"] = legs.groupby("track_id")["km"].cumsum()
    for r in legs.itertuples():
        assert cum[r.id] == pytest.approx(r.total, abs=1e-6)
    totals = legs.groupby("track_id").agg(n=("km", "size"), km=("km", "sum"))
    job = {r.track_id: r for r in tracks.gps_distance_job(spark, d).collect()}
    assert set(job) == set(totals.index)
    for tid, r in totals.iterrows():
        assert job[tid].points == r.n + 1
        assert job[tid].distance_km == pytest.approx(r.km, abs=1e-6)
    summary = {r.track_id: r for r in tracks.track_summary(spark, d).collect()}
    pts = _pd(data_root, folder, "track_points")
    assert set(summary) == set(pts.track_id)
    for tid, g in pts.groupby("track_id"):
        s = summary[tid]
        assert s.points == len(g)
        assert s.kept_points == int((g.latitude.notna() & g.longitude.notna()).sum())
        assert s.distance_km == pytest.approx(totals.km.get(tid, 0.0), abs=1e-6)


@pytest.mark.parametrize("folder", DIRS)
def test_distance_change_kinds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    pts = _pd(data_root, folder, "track_points")
    t = pd.to_datetime(pts.time, format="%m/%d/%Y %H:%M", errors="coerce")
    first = _legs(pts[t < pd.Timestamp("2026-03-05 12:00:00")])
    stored = set(first.track_id)
    got = {r.track_id: r.kind for r in tracks.distance_change_kinds(spark, d).collect()}
    assert got == {tid: ("update" if tid in stored else "insert") for tid in set(_legs(pts).track_id)}


def _words(lines):
    lines = lines.sort_values("line_no").iloc[9:]
    out = []
    for raw in lines.line:
        for piece in re.split(r"[, ]", bytes(raw).decode("latin-1")):
            w = piece.strip()
            if w:
                out.append(w)
    return out


@pytest.mark.parametrize("folder", DIRS)
def test_word_list_and_moderation(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    words = _words(_pd(data_root, folder, "word_list"))
    got = chat.word_list_parse(spark, d).orderBy("position").collect()
    assert [r.word for r in got] == words and [r.position for r in got] == list(range(len(words)))
    ev = _pd(data_root, folder, "chat_events")
    msgs = ev[ev.topic == "messages"]

    def censor(text):
        if text is None:
            return None
        for w in words:
            text = re.sub(r"(?<![^\W])" if False else rf"(?<![\w]){re.escape(w)}(?![\w])", "*" * len(w), text,
                          flags=re.IGNORECASE)
        return text
    want = Counter((r.timestamp, r.name, censor(r.message)) for r in msgs.itertuples())
    rows = chat.chat_moderation_job(spark, d).collect()
    assert Counter((r.timestamp, r.name, r.message) for r in rows) == want
    feed = chat.room_feed(spark, d)
    scores = _pd(data_root, folder, "chat_scores")
    assert feed.count() == len(ev) + len(msgs) + len(scores)
    sanitized = Counter((r.timestamp, r.name, r.message) for r in feed.where("topic = 'messages-sanitized'").collect())
    assert sanitized == want


@pytest.mark.parametrize("folder", DIRS)
def test_points_maps_and_sink(spark, data_root, folder, tmp_path):
    d = os.path.join(data_root, folder)
    pts = machines.machine_points_write(spark, d)
    raw = _pd(data_root, folder, "machine_readings").set_index("received_at")
    for r in pts.limit(300).collect():
        src = raw.loc[pd.Timestamp(r.received_at, tz="UTC")]
        tags = {k: src[k] for k in ("machineId", "barcode", "provider") if src[k] is not None}
        fields = {k: src[k] for k in ("temperature", "load", "power", "vibration")
                  if src[k] is not None and not (isinstance(src[k], float) and math.isnan(src[k]))}
        assert r.tags == tags and r.fields == pytest.approx(fields)
    for _ in range(2):  # the second write is a replay
        sinks.write_points(pts, str(tmp_path / "points"), str(tmp_path / "rejected"), 0)
    stored = sinks.read_batches(spark, str(tmp_path / "points"))
    rejected = sinks.read_batches(spark, str(tmp_path / "rejected")).count()
    assert stored.count() + rejected == pts.count()
    assert set(stored.columns) >= {"measurement", "date", "tags", "fields", "time"}


def _collection(docs):
    def valid(e):
        return e is not None and len(e) == 48 and any(x != 0 for x in e)
    v = docs[docs.embeddings.apply(valid)]
    key = ["doc_name", "doc_descr", "doc_author", "doc_year"]
    v = v.sort_values(["Timestamp", "doc_uuid"]).groupby(key, dropna=False).tail(1)
    return {tuple(None if pd.isna(x) else x for x in r[key]): np.asarray(r.embeddings, dtype=float)
            for _, r in v.iterrows()}


@pytest.mark.parametrize("folder", DIRS)
def test_vector_collection_and_search(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = _collection(_pd(data_root, folder, "book_docs"))
    coll = books.vector_ingest_job(spark, d).collect()
    got = {(r.doc_name, r.doc_descr, r.doc_author, r.doc_year): r for r in coll}
    assert set(got) == set(want)
    for k, r in got.items():
        assert np.allclose(np.asarray(r.vector, dtype=float), want[k])
        assert r.norm == pytest.approx(float(np.linalg.norm(want[k])))
    again = books.collection(books.book_docs(spark, d).unionByName(books.book_docs(spark, d))).collect()
    assert sorted((r.id, tuple(r.vector)) for r in again) == sorted((r.id, tuple(r.vector)) for r in coll)
    assert len({r.id for r in coll}) == len(coll)
    exact = books.book_neighbors_top10(spark, d).collect()
    ann = books.semantic_search_ann(spark, d).collect()
    ex = {}
    for r in exact:
        ex.setdefault((r.q_name, r.q_descr, r.q_author, r.q_year), set()).add((r.n_name, r.n_descr, r.n_author, r.n_year))
    found = {}
    for r in ann:
        q = (r.q_name, r.q_descr, r.q_author, r.q_year)
        n = (r.n_name, r.n_descr, r.n_author, r.n_year)
        assert n != q
        v1, v2 = want[q], want[n]
        assert r.score == pytest.approx(float(v1 @ v2 / np.linalg.norm(v1) / np.linalg.norm(v2)), abs=1e-6)
        found.setdefault(q, set()).add(n)
    recall = np.mean([len(found.get(q, set()) & ns) / len(ns) for q, ns in ex.items()])
    assert recall >= 0.9


@pytest.mark.parametrize("folder", DIRS)
def test_retail_chunk_messages(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lines = _pd(data_root, folder, "retail_lines").sort_values("line_no").reset_index(drop=True)
    msgs = {r.chunk_id: r for r in retail.retail_chunk_pack(spark, d).collect()}
    assert len(msgs) == math.ceil(len(lines) / 10)
    for c in list(msgs)[:200]:
        m = json.loads(msgs[c].message)
        part = lines.iloc[c * 10:(c + 1) * 10]
        assert msgs[c].rows == len(part)
        for i, row in part.iterrows():
            for col in ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "customer_id",
                        "Country"]:
                v = row[col]
                v = None if v is None or (isinstance(v, float) and math.isnan(v)) else v
                assert m[col][str(i)] == (v.item() if hasattr(v, "item") else v)


@pytest.mark.parametrize("folder", DIRS)
def test_tick_load_and_round_summary(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    lines = _pd(data_root, folder, "game_ticks")
    parsed = {}
    for r in lines.itertuples():
        try:
            obj = json.loads(r.line)
        except (TypeError, ValueError):
            continue
        if isinstance(obj, dict):
            parsed[r.line_no] = obj
    rows = {r.line_no: r for r in ticks.game_tick_load_job(spark, d).collect()}
    assert set(rows) == set(parsed)
    quarantined = {r.line_no for r in ticks.game_ticks_quarantine(spark, d).collect()}
    assert quarantined.isdisjoint(rows) and quarantined | set(rows) == set(lines.line_no)
    for n, obj in list(parsed.items())[:300]:
        r = rows[n]
        assert (r.steamid, r.tick, r.round, r.name) == (obj.get("steamid"), obj.get("tick"), obj.get("round"),
                                                       obj.get("name"))
        assert r.timestamp is not None
    summary = {(r.steamid, r.round): r for r in ticks.tick_player_round_summary(spark, d).collect()}
    df = pd.DataFrame([{**o} for o in parsed.values()])
    df = df[df.steamid.notna() & df["round"].notna()]
    for (sid, rnd), g in df.groupby(["steamid", "round"]):
        s = summary[(sid, int(rnd))]
        assert s.ticks == g.tick.dropna().nunique()
        assert s.max_ping == g.ping.max()


@pytest.mark.parametrize("folder", DIRS)
def test_hosts_estimate_and_alert_text(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    logs = {(r.partition, r.offset): r.host for r in topics.log_shipping_job(spark, d).collect()}
    recs = _pd(data_root, folder, "topic_records")
    recs = recs[recs.topic == "access-logs"]
    exact = {}
    for r in recs.itertuples():
        h = logs[(r.partition, r.offset)]
        if h is not None:
            exact.setdefault(r.timestamp.date(), set()).add(h.lower())
    est = {r.day: r.hosts for r in topics.approx_distinct_hosts(spark, d).collect()}
    assert set(est) == set(exact)
    for day, hs in exact.items():
        assert abs(est[day] - len(hs)) <= 0.05 * len(hs)
    for r in gauges.cpu_alert_job(spark, d).collect():
        assert r.message == f"Warning! CPU spike of {r.cpu_load!r} detected."


def test_models_meet_quality_bounds(spark, sf001):
    flags = emails.emails_with_flags(spark, sf001)
    assert flags.count() == flags.select("ID").distinct().count()
    assert flags.where(F.col("flag").isNull()).count() == 0
    labelled = flags.where(F.col("is_spam").isNotNull())
    assert labelled.where(F.col("flag") == F.col("is_spam")).count() >= 0.9 * labelled.count()
    scored = chat.score_sentiment(spark, sf001)
    assert scored.where((F.col("score") < 0.5) | (F.col("score") > 1)).count() == 0


def test_catalog_csv_round_trip(spark, sf001, tmp_path):
    rows = books.book_catalog_csv_export(spark, sf001)
    sinks.write_csv_export(rows, str(tmp_path / "csv"))
    back = spark.read.option("header", "true").schema(rows.schema).csv(str(tmp_path / "csv"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize("folder", DIRS)
def test_all_field_downsample_matches_single_fields(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    both = machines.machine_downsample_all_fields(spark, d)
    raw = machines.machine_readings(spark, d)
    for f in machines.FIELDS:
        got = both.where(F.col(f"mean_{f}").isNotNull()).select(
            "machineId", "window_end", F.col(f"mean_{f}").alias("value"), F.col(f"{f}_readings").alias("readings"))
        # Means are summed in whatever order the tasks meet the rows.
        assert_close(got, machines.downsample(raw, f), ["machineId", "window_end"])


@pytest.mark.parametrize("folder", DIRS)
def test_room_moderation_stats(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    words = _words(_pd(data_root, folder, "word_list"))
    ev = _pd(data_root, folder, "chat_events")
    msgs = ev[ev.topic == "messages"]
    want = {}
    for r in msgs.itertuples():
        text = r.message
        runs = 0
        if text is not None:
            before = len(re.findall(r"\*+", text))
            for w in words:
                text = re.sub(rf"(?<![\w]){re.escape(w)}(?![\w])", "*" * len(w), text, flags=re.IGNORECASE)
            runs = len(re.findall(r"\*+", text)) - before
        day = pd.Timestamp(r.timestamp // 1000, unit="us").date()
        m, c, k = want.get((r.room, day), (0, 0, 0))
        want[(r.room, day)] = (m + 1, c + (text != r.message and r.message is not None), k + runs)
    got = {(r.room, r.day): (r.messages, r.censored_messages, r.masked_words)
           for r in chat.chat_room_moderation_stats(spark, d).collect()}
    assert got == want


def test_replayed_totals_are_compared_with_stored_ones(spark):
    table = lambda rows: spark.createDataFrame(rows, "track_id int, distance double")
    got = tracks.replay_diff(table([(1, 16.09344), (2, 5.0), (3, 1.0), (4, 1.0)]), table([(1, 10.0), (3, 1.0), (4, 0.6215), (5, 2.0)]))
    assert {r.track_id: r.status for r in got.collect()} == {1: "same", 2: "lost", 3: "changed", 4: "same", 5: "new"}


def test_held_out_texts_are_labelled_by_a_model_that_never_saw_them(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    events, scores = chat.chat_events(spark, folder), chat.chat_scores(spark, folder)
    got = chat.holdout_report(events, scores).collect()
    texts = sum(r.texts for r in got)
    assert texts >= 1000 and sum(r.correct for r in got) >= 0.75 * texts
    other = F.when(F.col("timestamp") < chat.HELD_OUT_FROM_NS, F.col("label")).otherwise("POSITIVE")
    again = chat.holdout_report(events, scores.withColumn("label", other)).collect()
    positives = lambda rows, topic: sum(r.correct if r.label == "POSITIVE" else r.texts - r.correct for r in rows if r.topic == topic)
    assert all(positives(got, t) == positives(again, t) for t in {r.topic for r in got})
