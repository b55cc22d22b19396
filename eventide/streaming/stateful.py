"""Per-key state for ordered operators on streams.

Spark rejects ordered window functions on streaming DataFrames, so the
streaming forms keep what crosses a micro-batch in per-key state with
``applyInPandasWithState``.  Rows of one key reach the function unsorted
and possibly in several Arrow batches; each function gathers and sorts them, so
results do not depend on how the input was cut into micro-batches.

Gauge readings carry gap-free positions and may arrive in any order: one
that is ahead of its turn waits in state.  The other streams arrive in order
within a key, apart from redeliveries.  They keep the last order value and
skip rows at or behind it, and their state is a few numbers per key.  Limit
the files per trigger when a long history is replayed, since one task holds
a key's rows of one micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.geo import vincenty_m

EPISODE_OUT = "stream_id string, seq long, ts timestamp, state string, episode_no int, episode_mean double"
EPISODE_STATE = ("next_seq long, active boolean, episode_no int, total double, n long, "
                 "waiting array<struct<seq: long, ts: timestamp, value: double>>")


def _gather(pdfs: Iterator[pd.DataFrame], order: str) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")


def _episodes(key, pdfs, state: GroupState):
    next_seq, active, ep, total, n, waiting = state.get if state.exists else (0, False, 0, 0.0, 0, [])
    waiting = {seq: (ts, value) for seq, ts, value in waiting}
    for rows in pdfs:
        rows = rows[rows["seq"] >= next_seq]
        waiting.update(zip(rows["seq"].tolist(), zip(rows["ts"], rows["value"].tolist())))
    out = []
    while next_seq in waiting:
        seq, (ts, value) = next_seq, waiting.pop(next_seq)
        next_seq += 1
        if value is None or np.isnan(value):
            continue
        now = value > 0
        if active:
            total, n = total + value, n + 1
        if now and not active:
            ep += 1
            out.append((key[0], seq, ts, "ON", ep, None))
            total, n = 0.0, 0
        elif active and not now:
            out.append((key[0], seq, ts, "OFF", ep, total / n))
        active = now
    state.update((next_seq, active, ep, total, n, [(seq, ts, value) for seq, (ts, value) in waiting.items()]))
    if out:
        yield pd.DataFrame(out, columns=["stream_id", "seq", "ts", "state", "episode_no", "episode_mean"])


def episode_stream(readings: DataFrame) -> DataFrame:
    """Streaming ON/OFF changes and closed-episode means per ``stream_id``, ordered by ``seq``.

    ``seq`` counts a stream's readings from 0.  A reading is judged once all before it have arrived; until
    then it waits in state, and those behind a reading that never comes are not judged at all.
    """
    return (readings.select("stream_id", "seq", "ts", "value").groupBy("stream_id")
            .applyInPandasWithState(_episodes, EPISODE_OUT, EPISODE_STATE, "append", GroupStateTimeout.NoTimeout))


DISTANCE_OUT = "track_id int, id long, points long, distance_km double"
DISTANCE_STATE = "last_id long, lat double, lon double, total double, points long"


def _distance(key, pdfs, state: GroupState):
    rows = _gather(pdfs, "id")
    last_id, lat, lon, total, points = state.get if state.exists else (None, None, None, 0.0, 0)
    if len(rows):
        rows = rows[rows["latitude"].notna() & rows["longitude"].notna()]
        if last_id is not None:
            rows = rows[rows["id"] > last_id]
        rows = rows.drop_duplicates("id")
    if not len(rows):
        return
    lats = np.concatenate([[lat] if last_id is not None else [], rows["latitude"].to_numpy(float)])
    lons = np.concatenate([[lon] if last_id is not None else [], rows["longitude"].to_numpy(float)])
    steps = vincenty_m(lats[:-1], lons[:-1], lats[1:], lons[1:]) / 1000.0 if len(lats) > 1 else np.array([])
    totals = total + np.cumsum(steps)
    ids = rows["id"].to_numpy()
    first_new = 0 if last_id is not None else 1
    counts = points + np.arange(1, len(ids) + 1)
    out = pd.DataFrame({"track_id": key[0], "id": ids[first_new:], "points": counts[first_new:],
                        "distance_km": totals})
    state.update((int(ids[-1]), float(lats[-1]), float(lons[-1]),
                  float(totals[-1]) if len(totals) else float(total), int(counts[-1])))
    if len(out):
        yield out


def distance_stream(points: DataFrame) -> DataFrame:
    """Running geodesic distance per track after every kept point except the track's first."""
    return (points.select("track_id", "id", "latitude", "longitude").groupBy("track_id")
            .applyInPandasWithState(_distance, DISTANCE_OUT, DISTANCE_STATE, "append", GroupStateTimeout.NoTimeout))


DOWNSAMPLE_OUT = "machineId string, window_end timestamp, value double, readings long"
DOWNSAMPLE_STATE = "last_received timestamp, closed_by timestamp, open_ends array<timestamp>, " \
                   "open_sums array<double>, open_counts array<long>"


def _downsample(key, pdfs, state: GroupState):
    rows = _gather(pdfs, "received_at")
    if state.exists:
        last, closed_by, ends, sums, counts = state.get
        windows = {e: [s, c] for e, s, c in zip(ends, sums, counts)}
    else:
        last, closed_by, windows = None, None, {}
    out = []
    for received, end, value in zip(rows.get("received_at", []), rows.get("window_end", []),
                                    rows.get("value", [])):
        if last is not None and received <= last:
            continue
        last = received
        if closed_by is not None and end < closed_by:
            continue
        if closed_by is None or end > closed_by:
            for e in sorted(w for w in windows if w < end):
                s, c = windows.pop(e)
                out.append((key[0], e, s / c, c))
            closed_by = end
        acc = windows.setdefault(end, [0.0, 0])
        acc[0] += float(value)
        acc[1] += 1
    if last is not None:
        ends = sorted(windows)
        state.update((last, closed_by, ends, [windows[e][0] for e in ends], [windows[e][1] for e in ends]))
    if out:
        yield pd.DataFrame(out, columns=["machineId", "window_end", "value", "readings"])


def downsample_stream(readings: DataFrame) -> DataFrame:
    """Closed one-minute windows per machine, emitted once when a later window opens.

    Input columns: ``machineId``, ``received_at``, ``window_end`` and
    ``value`` of the kept field.  Lateness is per machine, as in the batch
    job; a window is final once the machine has moved past it.
    """
    return (readings.select("machineId", "received_at", "window_end", "value").groupBy("machineId")
            .applyInPandasWithState(_downsample, DOWNSAMPLE_OUT, DOWNSAMPLE_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


PEAK_OUT = "key string, timestamp long, max_vehicles double, max_bus double, max_car double, " \
           "max_truck double, max_motorcycle double, changed boolean"
PEAK_STATE = "last_ts long, queue_ts array<long>, queue_v array<double>, last_emitted double, " \
             "hw array<double>"
PEAK_CLASSES = ["bus", "car", "truck", "motorcycle"]


def _clean(v):
    return None if v is None or (isinstance(v, float) and np.isnan(v)) else float(v)


def _peaks(span_ns: int):
    def fn(key, pdfs, state: GroupState):
        rows = _gather(pdfs, "timestamp")
        if state.exists:
            last_ts, q_ts, q_v, emitted, hw = state.get
            q_ts, q_v, hw = list(q_ts), list(q_v), list(hw)
        else:
            last_ts, q_ts, q_v, emitted, hw = None, [], [], 0.0, [0.0] * len(PEAK_CLASSES)
        if len(rows):
            if last_ts is not None:
                rows = rows[rows["timestamp"] > last_ts]
            cols = ["vehicles", *PEAK_CLASSES]
            per_ts = rows.groupby("timestamp", sort=True)[cols].max()
        else:
            per_ts = pd.DataFrame()
        out = []
        for ts, r in per_ts.iterrows():
            ts = int(ts)
            v = _clean(r["vehicles"])
            if v is not None:
                while q_v and q_v[-1] <= v:
                    q_ts.pop()
                    q_v.pop()
                q_ts.append(ts)
                q_v.append(v)
            while q_ts and q_ts[0] < ts - span_ns:
                q_ts.pop(0)
                q_v.pop(0)
            current = max(0.0, q_v[0]) if q_v else 0.0
            for i, c in enumerate(PEAK_CLASSES):
                x = _clean(r[c])
                if x is not None and x > hw[i]:
                    hw[i] = x
            out.append((key[0], ts, current, *hw, current != emitted))
            emitted = current
            last_ts = ts
        if last_ts is not None:
            state.update((last_ts, q_ts, q_v, float(emitted), hw))
        if out:
            yield pd.DataFrame(out, columns=["key", "timestamp", "max_vehicles",
                                             *[f"max_{c}" for c in PEAK_CLASSES], "changed"])
    return fn


def vehicle_peak_stream(counts: DataFrame, span_ns: int = 86_400_000_000_000) -> DataFrame:
    """Per camera and new timestamp: trailing maximum of vehicles, class high waters and a change flag.

    The trailing window is a monotonic queue of (time, value) in state, so
    each row costs O(1) amortised; the high waters never fall.
    """
    return (counts.select("key", "timestamp", "vehicles", *PEAK_CLASSES).groupBy("key")
            .applyInPandasWithState(_peaks(span_ns), PEAK_OUT, PEAK_STATE, "append", GroupStateTimeout.NoTimeout))


BATCHES_OUT = "track_id int, batch_no long, ids array<long>, points int"
BATCHES_STATE = "last_id long, released long, pending array<long>"


def _count_batches(size: int):
    def fn(key, pdfs, state: GroupState):
        rows = _gather(pdfs, "id")
        last_id, released, pending = state.get if state.exists else (None, 0, [])
        pending = list(pending)
        ids = rows["id"].drop_duplicates().tolist() if len(rows) else []
        if last_id is not None:
            ids = [i for i in ids if i > last_id]
        pending += [int(i) for i in ids]
        out = []
        while len(pending) >= size:
            out.append((key[0], int(released), pending[:size], size))
            pending, released = pending[size:], released + 1
        if ids:
            last_id = int(ids[-1])
        if last_id is not None:
            state.update((last_id, int(released), pending))
        if out:
            yield pd.DataFrame(out, columns=["track_id", "batch_no", "ids", "points"])
    return fn


def count_batch_stream(points: DataFrame, size: int = 5) -> DataFrame:
    """Release each track's points ``size`` at a time in id order; a short tail waits in state."""
    return (points.select("track_id", "id").groupBy("track_id")
            .applyInPandasWithState(_count_batches(size), BATCHES_OUT, BATCHES_STATE, "append",
                                    GroupStateTimeout.NoTimeout))
