"""Typing sessions, draft edit groups and debouncing over chat drafts.

Inputs are chat rows with ``topic`` 'drafts' or 'messages', keyed by
``(room, name)`` and ordered by ``timestamp`` (ns) with a message placed
after drafts at the same instant.  Every scan is chunked by time so one
very active user does not become one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.times import NS_PER_HOUR
from eventide.operators.ordered import neighbours, next_row, running, time_chunk

KEYS = ["room", "name"]
SESSION_GAP_NS = 3_000_000_000
DEBOUNCE_NS = 300_000_000


def _ordered(df: DataFrame) -> DataFrame:
    is_msg = (F.col("topic") == F.lit("messages")).cast("int")
    return df.withColumn("_is_msg", is_msg)


_ORDER = ["timestamp", "_is_msg", "message", "draft_id"]


def typing_sessions(events: DataFrame, gap_ns: int = SESSION_GAP_NS, chunk_ns: int = NS_PER_HOUR) -> DataFrame:
    """Sessions ``[session_start, session_end)`` per room and user, with their draft counts.

    A draft opens a session when none is open: at the user's first event,
    after a message, or at or after the previous draft's timestamp plus the
    gap.  Every draft moves the end to its timestamp plus the gap; a message
    inside the open session ends it at the message's timestamp.
    """
    ev = _ordered(events.dropDuplicates())
    chunk = time_chunk("timestamp", chunk_ns)
    ev = neighbours(ev, KEYS, _ORDER, chunk, ["timestamp", "_is_msg"], before="_p", after="_n")
    draft = F.col("_is_msg") == 0
    opens = draft & (F.col("_p").isNull() | (F.col("_p._is_msg") == 1)
                     | (F.col("_p.timestamp") + F.lit(gap_ns) <= F.col("timestamp")))
    ev = ev.withColumn("_open", opens.cast("int"))
    ev = running(ev, KEYS, _ORDER, chunk, {"_sid": ("sum", "_open")})
    drafts = ev.where(draft)
    # The end of a draft's session if it is the last draft: a following message
    # inside the gap ends it early, otherwise the gap runs out.
    natural = F.col("timestamp") + F.lit(gap_ns)
    ended_by_msg = (F.col("_n._is_msg") == 1) & (F.col("_n.timestamp") < natural)
    drafts = drafts.withColumn("_end", F.when(ended_by_msg, F.col("_n.timestamp")).otherwise(natural))
    return (drafts.groupBy(*KEYS, "_sid")
            .agg(F.min("timestamp").alias("session_start"),
                 F.max_by("_end", F.struct(*[F.col(c) for c in _ORDER])).alias("session_end"),
                 F.count(F.lit(1)).alias("drafts"))
            .drop("_sid"))


def sessions_as_of(sessions: DataFrame, points: DataFrame, ts: str = "timestamp",
                   chunk_ns: int = NS_PER_HOUR) -> DataFrame:
    """Attach to each point the session of its room and user whose interval holds ``ts``.

    Sessions and points are merged in time order and each point takes the
    latest session started at or before it (a running maximum, chunked by
    time); points outside that session's interval get null.
    """
    s = sessions.select(*KEYS, F.col("session_start").alias("_t"), F.lit(0).alias("_kind"),
                        F.struct("session_start", "session_end").alias("_s"))
    extra = [c for c in points.columns if c not in KEYS]
    p = points.select(*KEYS, F.col(ts).alias("_t"), F.lit(1).alias("_kind"),
                      F.lit(None).cast("struct<session_start:bigint,session_end:bigint>").alias("_s"),
                      F.struct(*extra).alias("_row"))
    u = p.unionByName(s, allowMissingColumns=True)
    u = running(u, KEYS, ["_t", "_kind"], time_chunk("_t", chunk_ns), {"_cur": ("max", "_s")})
    u = u.where(F.col("_kind") == 1)
    inside = (F.col("_cur.session_start") <= F.col("_t")) & (F.col("_t") < F.col("_cur.session_end"))
    return u.select(*KEYS, "_row.*", F.when(inside, F.col("_cur.session_start")).alias("session_start"))


def edit_groups(events: DataFrame, chunk_ns: int = NS_PER_HOUR) -> DataFrame:
    """Draft edit groups: a counter from 0 that rises after every message and every cleared draft."""
    ev = _ordered(events.dropDuplicates())
    boundary = (F.col("_is_msg") == 1) | (F.col("message") == F.lit(""))
    ev = ev.withColumn("_b", boundary.cast("int"))
    ev = running(ev, KEYS, _ORDER, time_chunk("timestamp", chunk_ns), {"edit_group": ("sum", "_b")},
                 inclusive=False)
    return (ev.where(F.col("_is_msg") == 0)
            .select(*KEYS, "timestamp", F.coalesce(F.col("edit_group"), F.lit(0)).cast("long").alias("edit_group")))


def settled_drafts(events: DataFrame, quiet_ns: int = DEBOUNCE_NS, chunk_ns: int = NS_PER_HOUR) -> DataFrame:
    """Drafts not followed by another draft of the user within ``quiet_ns``, minus echoes.

    An echo is a draft whose text equals a message of the same user sent in
    ``[t - quiet_ns, t]``.  The echo test is an equi-join on room, user and
    text with a time condition, so it only pairs identical texts.
    """
    ev = events.dropDuplicates()
    drafts = ev.where(F.col("topic") == F.lit("drafts"))
    msgs = ev.where(F.col("topic") == F.lit("messages")).select(
        *KEYS, F.col("message").alias("_m_text"), F.col("timestamp").alias("_m_ts"))
    order = ["timestamp", "message", "draft_id"]
    d = next_row(drafts, KEYS, order, time_chunk("timestamp", chunk_ns), ["timestamp"], out="_n")
    d = d.where(F.col("_n").isNull() | (F.col("_n.timestamp") >= F.col("timestamp") + F.lit(quiet_ns)))
    cond = ((d["room"] == msgs["room"]) & (d["name"] == msgs["name"]) & (d["message"] == msgs["_m_text"])
            & (msgs["_m_ts"] >= d["timestamp"] - F.lit(quiet_ns)) & (msgs["_m_ts"] <= d["timestamp"]))
    kept = d.join(msgs, cond, "left_anti")
    return kept.select(*KEYS, "timestamp", "draft_id", "message")
