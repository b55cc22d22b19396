"""Chat streams that meet: texts with their sentiment scores, and draft edits with the messages they become.

Both jobs give the same table whatever the order in which rows arrive, and publish a row again when something
that arrives later changes it.  Read their outputs with the function beside each job.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.scores import signed_sentiment
from eventide.session import scratch_path
from eventide.sources.tables import table_path
from eventide.streaming import sinks
from eventide.streaming.jobs import CHAT_SCHEMA, file_topic, start

SCORE_SCHEMA = "topic string, timestamp bigint, room string, name string, label string, score double"
#: The kind of text that a topic carries.
TEXT_KINDS = {"messages": "message", "twitch-messages": "message", "drafts": "draft"}
SCORE_KINDS = {"sentiment": "message", "drafts-sentiment": "draft"}
TEXT_KEY = ["kind", "room", "timestamp", "name"]

ECHO_NS = 300_000_000
EDIT, CLEARING, MESSAGE = 0, 1, 2
#: Users share a state with others, as each state costs far more time than the few rows of one user.  The number must
#: stay the same for the life of a stream.
USER_BUCKETS = 512
LOG_STATE = "users array<long>, times array<long>, kinds array<long>, texts array<long>, rows array<long>"
OUTCOMES = ("room string, name string, draft_no long, edits long, first_edit long, last_edit long, outcome string, "
            "ended_at long")
OUTCOME_NAMES = [column.split()[0] for column in OUTCOMES.split(", ")]


def _kind(kinds: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])[F.col("topic")]


def score_reconcile_stream(spark: SparkSession, texts: str, scores: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Match messages and drafts with their scores as both arrive, on kind, room, timestamp and name.

    Either side may come first.  The state holds one small row per key, and each change of a key is published.
    Of several scores the greatest counts, then a positive one.
    """
    seen = file_topic(spark, texts, CHAT_SCHEMA, max_files_per_trigger).withColumn("kind", _kind(TEXT_KINDS))
    scored = file_topic(spark, scores, SCORE_SCHEMA, max_files_per_trigger).withColumn("kind", _kind(SCORE_KINDS))
    best = F.struct("score", (F.col("label") == "POSITIVE").alias("positive"), "label")
    both = seen.where("kind is not null").select(*TEXT_KEY, F.lit(True).alias("has_text")).unionByName(
        scored.where("kind is not null and not isnan(score)").select(*TEXT_KEY, best.alias("best")), allowMissingColumns=True)
    matched = both.groupBy(*TEXT_KEY).agg(F.max("has_text").alias("has_text"), F.max("best").alias("best"))
    status = F.when(F.col("has_text") & F.col("best").isNotNull(), "scored").when(F.col("has_text"), "unscored").otherwise("orphan")
    sentiment = F.when(F.col("best").isNotNull(), signed_sentiment(F.col("best.label"), F.col("best.score")))
    shown = matched.select(*TEXT_KEY, status.alias("status"), sentiment.alias("sentiment"))
    return start(shown, lambda batch, n: sinks.append_batch(batch, table, n), checkpoint, output_mode="update")


def reconciled_scores(spark: SparkSession, table: str) -> DataFrame:
    """Every text and score as last published: scored, unscored, or an orphan without a text."""
    return sinks.read_current(spark, table, TEXT_KEY)


def _drafts(times: np.ndarray, kinds: np.ndarray, texts: np.ndarray) -> list[tuple]:
    """The columns of one user's drafts, from ``draft_no`` on; see ``judge_drafts``."""
    order = np.lexsort((kinds, times))
    # Most logs are short, so plain rows take less time than frames.
    log = list(zip(times[order].tolist(), kinds[order].tolist(), texts[order].tolist()))
    sent = defaultdict(list)
    for time, kind, text in log:
        if kind == MESSAGE:
            sent[text].append(time)
    drafts, edits, first, last = [], 0, None, None
    for time, kind, text in log:
        if kind != MESSAGE:
            before = bisect_right(sent[text], time) if text in sent else 0
            if before and time - sent[text][before - 1] <= ECHO_NS:
                continue
            edits, first, last = edits + 1, first if edits else time, time
        if kind != EDIT and edits:
            drafts.append((len(drafts) + 1, edits, first, last, "cleared" if kind == CLEARING else "sent", time))
            edits = 0
    if edits:
        drafts.append((len(drafts) + 1, edits, first, last, "open", None))
    return drafts


def judge_drafts(times: np.ndarray, kinds: np.ndarray, texts: np.ndarray) -> pd.DataFrame:
    """One user's drafts from the log of their edits and messages.

    An edit that repeats the text of a message sent up to 300 ms before is an echo and does not count.
    """
    return pd.DataFrame(_drafts(*map(np.asarray, (times, kinds, texts))), columns=OUTCOME_NAMES[2:], dtype=object)


def _outcomes(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The drafts of those users of one bucket who have new rows."""
    new = pd.concat(list(pdfs))
    held = np.array(state.get, np.int64).reshape(5, -1) if state.exists else np.empty((5, 0), np.int64)
    log = np.concatenate([held, new[["user_id", "timestamp", "event", "text_id", "row_id"]].to_numpy(np.int64).T], axis=1)
    log = log[:, np.unique(log[[0, 4]], axis=1, return_index=True)[1]]  # in order of users
    state.update(tuple(log.tolist()))
    users = new.drop_duplicates("user_id")
    begins, ends = (np.searchsorted(log[0], users["user_id"].to_numpy(), side) for side in ("left", "right"))
    rows = []
    for room, name, begin, end in zip(users["room"], users["name"], begins, ends):
        # The one row without a number takes the place of drafts that turned out to be echoes.
        rows += [(room, name, *draft) for draft in _drafts(*log[1:4, begin:end]) or [(0, 0, 0, 0, None, None)]]
    yield pd.DataFrame(rows, columns=OUTCOME_NAMES, dtype=object)


def draft_outcome_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow every user's drafts until they are sent, cleared or left open.

    The state keeps a log of all users' edits and messages, five numbers each, and no text.  When rows arrive, even
    late ones, the user's log is judged again and their drafts are published anew.  Equal rows count once.
    """
    events = file_topic(spark, source, CHAT_SCHEMA, max_files_per_trigger).where("topic in ('drafts', 'messages')")
    sent = F.col("topic") == "messages"
    kind = F.when(sent, MESSAGE).when(F.col("message") == "", CLEARING).otherwise(EDIT)
    # A null text equals no other, so edits and messages without one get different numbers.
    text = F.when(F.col("message").isNotNull(), F.xxhash64("message")).when(sent, 1).otherwise(0)
    whole = F.xxhash64(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    user = F.xxhash64("room", F.col("room").isNull(), "name", F.col("name").isNull())
    log = events.select(F.pmod(user, F.lit(USER_BUCKETS)).alias("bucket"), user.alias("user_id"), "room", "name", "timestamp",
                        kind.cast("long").alias("event"), text.alias("text_id"), whole.alias("row_id"))
    drafts = log.groupBy("bucket").applyInPandasWithState(_outcomes, OUTCOMES, LOG_STATE, "update", GroupStateTimeout.NoTimeout)
    return start(drafts, lambda batch, n: sinks.append_batch(batch, table, n), checkpoint, output_mode="update")


def draft_outcomes(spark: SparkSession, table: str) -> DataFrame:
    """Every draft as last judged."""
    return sinks.read_current(spark, table, ["room", "name"]).where("draft_no > 0")


def chat_score_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat texts and their scores matched as two streams, with what either side lacks."""
    root = scratch_path(spark, "scores")
    table = os.path.join(root, "table")
    score_reconcile_stream(spark, table_path(data_dir, "chat_events"), table_path(data_dir, "chat_scores"), table,
                           os.path.join(root, "checkpoint")).awaitTermination()
    return reconciled_scores(spark, table)


def draft_outcome_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every chat draft: sent, cleared or left open."""
    root = scratch_path(spark, "drafts")
    table = os.path.join(root, "table")
    draft_outcome_stream(spark, table_path(data_dir, "chat_events"), table, os.path.join(root, "checkpoint")).awaitTermination()
    return draft_outcomes(spark, table)
