"""Streams of chat texts, scores and drafts against plain Python, in shuffled order and with restarts."""

import math
import os

import pytest

from eventide.streaming import chat_jobs

from .arrivals import hide, shuffled


def _plain_scores(texts, scores):
    best, seen = {}, set()
    for r in texts:
        if r["topic"] in chat_jobs.TEXT_KINDS:
            seen.add((chat_jobs.TEXT_KINDS[r["topic"]], r["room"], r["timestamp"], r["name"]))
    for r in scores:
        if r["topic"] in chat_jobs.SCORE_KINDS and not math.isnan(r["score"]):
            key = (chat_jobs.SCORE_KINDS[r["topic"]], r["room"], r["timestamp"], r["name"])
            best[key] = max(best.get(key, (-9, False)), (r["score"], r["label"] == "POSITIVE"))
    return {k: ("unscored", None) if k not in best else ("scored" if k in seen else "orphan", best[k][0] * (1 if best[k][1] else -1))
            for k in seen | set(best)}


@pytest.mark.parametrize("late", ["texts", "scores"])
def test_texts_and_scores_meet_in_any_order(spark, data_root, tmp_path, late):
    folder = os.path.join(data_root, "sf0.001")
    paths = {name: str(tmp_path / name) for name in ("texts", "scores", "table", "checkpoint")}
    texts = shuffled(folder, "chat_events", paths["texts"], 3, 1)
    scores = shuffled(folder, "chat_scores", paths["scores"], 3, 2)
    show = hide(paths[late], 2)
    chat_jobs.score_reconcile_stream(spark, **paths, max_files_per_trigger=1).awaitTermination()
    halfway = chat_jobs.reconciled_scores(spark, paths["table"]).groupBy("status").count().collect()
    assert any(r["status"] == ("orphan" if late == "texts" else "unscored") for r in halfway)
    show()
    chat_jobs.score_reconcile_stream(spark, **paths, max_files_per_trigger=1).awaitTermination()
    got = chat_jobs.reconciled_scores(spark, paths["table"]).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == _plain_scores(texts, scores) and len(got) == len({tuple(r[:4]) for r in got})


def _plain_drafts(rows):
    """Each user's rows in turn, one at a time."""
    users, out = {}, {}
    for r in {tuple(sorted(r.items(), key=lambda x: x[0])): r for r in rows}.values():
        if r["topic"] in ("drafts", "messages"):
            users.setdefault((r["room"], r["name"]), []).append(r)
    for user, log in users.items():
        sent = [(r["timestamp"], r["message"]) for r in log if r["topic"] == "messages"]
        rank = lambda r: 2 if r["topic"] == "messages" else int(r["message"] == "")
        edits, done = [], []
        for r in sorted(log, key=lambda r: (r["timestamp"], rank(r))):
            at, text = r["timestamp"], r["message"]
            if rank(r) < 2:
                if text is not None and any(m == text and 0 <= at - t <= 300_000_000 for t, m in sent):
                    continue
                edits.append(at)
            if rank(r) and edits:
                done.append((len(edits), edits[0], edits[-1], ["", "cleared", "sent"][rank(r)], at))
            if rank(r):
                edits = []
        if edits:
            done.append((len(edits), edits[0], edits[-1], "open", None))
        out |= {(*user, i + 1): d for i, d in enumerate(done)}
    return out


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_drafts_are_followed_in_any_order(spark, data_root, tmp_path, size):
    source, table, checkpoint = (str(tmp_path / name) for name in ("events", "table", "checkpoint"))
    rows = shuffled(os.path.join(data_root, size), "chat_events", source, 4, 3)
    show = hide(source, 2)
    chat_jobs.draft_outcome_stream(spark, source, table, checkpoint, 1).awaitTermination()
    show()
    chat_jobs.draft_outcome_stream(spark, source, table, checkpoint, 1).awaitTermination()
    got = chat_jobs.draft_outcomes(spark, table).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == _plain_drafts(rows) and got


def test_echoes_and_equal_times(spark):
    """Made-up edits: ties, an echo at the very end of its 300 ms, and texts that are null."""
    ms = 1_000_000
    edit, clear, send = chat_jobs.EDIT, chat_jobs.CLEARING, chat_jobs.MESSAGE
    log = [(0, edit, 7), (0, clear, 5), (10 * ms, edit, 8), (20 * ms, send, 8), (320 * ms, edit, 8), (320 * ms + 1, edit, 8), (330 * ms, edit, 0)]
    times, kinds, texts = zip(*log)
    got = chat_jobs.judge_drafts(times, kinds, texts)
    assert got["outcome"].tolist() == ["cleared", "sent", "open"] and got["edits"].tolist() == [2, 1, 2]


def test_users_share_states(spark, tmp_path):
    """Made-up drafts of many users, each with an edit and, in a later file, the message."""
    source, table, checkpoint = (str(tmp_path / name) for name in ("events", "table", "checkpoint"))
    users, empty = 1500, "cast(null as string)"
    for topic, at in (("drafts", 1), ("messages", 2)):
        spark.range(users).selectExpr(
            f"'{topic}' topic", f"{at} * 1000000000L + id timestamp", "'made up' room", "'Viewer' role", "concat('user ', id) name",
            f"{empty} profilePic", f"{empty} profilePicColor", f"{empty} draft_id", f"'text {at}' message",
        ).coalesce(1).write.mode("append").parquet(source)
        query = chat_jobs.draft_outcome_stream(spark, source, table, checkpoint)
        query.awaitTermination()
        assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= chat_jobs.USER_BUCKETS
    got = chat_jobs.draft_outcomes(spark, table).collect()
    assert len(got) == users and all((r.draft_no, r.edits, r.outcome) == (1, 1, "sent") for r in got)
    assert all(r.ended_at - r.first_edit == 1_000_000_000 for r in got)
