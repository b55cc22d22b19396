"""Waits for an answer against a plain loop over each room, with messages in shuffled order and a restart."""

import os

import pytest

from eventide.streaming import reply_waits
from eventide.streaming.jobs import CHAT_SCHEMA

from .arrivals import hide, shuffled


def _plain(rows):
    out, rooms = {}, {}
    for r in rows:
        if r["topic"] == "messages" and r["role"] in ("Customer", "Agent"):
            rooms.setdefault(r["room"], set()).add((r["timestamp"], r["role"] == "Agent", r["name"]))
    for room, messages in rooms.items():
        wait = []
        for at, agent, name in sorted(messages):
            if not agent:
                wait.append((at, name))
            elif wait:
                out[room, wait[0][0]] = (len(wait), len({n for _, n in wait}), at, name)
                wait = []
        if wait:
            out[room, wait[0][0]] = (len(wait), len({n for _, n in wait}), None, None)
    return out


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_waits_are_found_in_any_order(spark, data_root, tmp_path, size):
    paths = {name: str(tmp_path / name) for name in ("source", "log", "table", "checkpoint")}
    rows = shuffled(os.path.join(data_root, size), "chat_events", paths["source"], 3, 7)
    show = hide(paths["source"], 1)
    reply_waits.reply_wait_stream(spark, **paths, max_files_per_trigger=1).awaitTermination()
    show()
    reply_waits.reply_wait_stream(spark, **paths, max_files_per_trigger=1).awaitTermination()
    got = reply_waits.reply_waits(spark, paths["table"]).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == _plain(rows) and got and len(got) == len({tuple(r[:2]) for r in got})


def test_an_open_wait_is_shown_and_then_answered(spark, tmp_path):
    paths = {name: str(tmp_path / name) for name in ("source", "log", "table", "checkpoint")}

    def arrive(*messages):
        # Made-up chat turns: time, role and name.
        rows = [("messages", at, "room", role, name, None, None, None, "text") for at, role, name in messages]
        spark.createDataFrame(rows, CHAT_SCHEMA).coalesce(1).write.mode("append").parquet(paths["source"])
        reply_waits.reply_wait_stream(spark, **paths).awaitTermination()
        return sorted(tuple(r[1:]) for r in reply_waits.reply_waits(spark, paths["table"]).collect())

    assert arrive((1, "Customer", "a"), (2, "Customer", "b")) == [(1, 2, 2, None, None)]
    assert arrive((5, "Agent", "z"), (5, "Agent", "y"), (6, "Agent", "x")) == [(1, 2, 2, 5, "y")]
    assert arrive((9, "Customer", "a"), (5, "Customer", "a")) == [(1, 3, 2, 5, "y"), (9, 1, 1, None, None)]
