"""How long customers wait in a chat room until an agent answers, kept up to date as messages arrive."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.times import NS_PER_HOUR
from eventide.operators.ordered import running, time_chunk
from eventide.session import scratch_path
from eventide.sources.tables import table_path
from eventide.streaming import sinks
from eventide.streaming.jobs import CHAT_SCHEMA, file_topic, start

MESSAGE = ["room", "timestamp", "name", "role"]
WAIT = ["room", "asked_at", "questions", "customers", "answered_at", "agent"]


def waits(messages: DataFrame, chunk_ns: int = NS_PER_HOUR) -> DataFrame:
    """One row per wait, from the first question after an answer to the next answer, if there is one yet.

    All questions with the same next answer are one wait.  The next answer is found by going back in time in chunks,
    so a busy room is spread over many tasks.  At equal times customers come first; equal messages count once.
    """
    back = messages.select(*MESSAGE).distinct().withColumn("back", -F.col("timestamp"))
    answer = F.when(F.col("role") == "Agent", F.struct("timestamp", "name"))
    # Backwards, agents come first at equal times, as their role does in the alphabet.
    judged = running(back, ["room"], ["back", "role"], time_chunk("back", chunk_ns), {"answer": ("min", answer)})
    return judged.where("role = 'Customer'").groupBy("room", "answer").agg(
        F.min("timestamp").alias("asked_at"), F.count("*").alias("questions"), F.count_distinct("name").alias("customers")
    ).select("room", "asked_at", "questions", "customers", F.col("answer.timestamp").alias("answered_at"), F.col("answer.name").alias("agent"))


def reply_wait_stream(spark: SparkSession, source: str, log: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish waits while they are open, and again when more questions or the answer arrive, in any order.

    Messages are kept in ``log``.  A batch judges a room again from the last answer before the room's earliest new
    message; its waits take the place of all those published before that begin after that answer.
    """
    messages = file_topic(spark, source, CHAT_SCHEMA, max_files_per_trigger).where(
        "topic = 'messages' and role in ('Customer', 'Agent')").select(*MESSAGE)

    def sink(batch: DataFrame, n: int) -> None:
        sinks.append_batch(batch, log, n)
        known = sinks.read_batches(batch.sparkSession, log)
        new = known.where(F.col(sinks.BATCH) == n).groupBy("room").agg(F.min("timestamp").alias("since"))
        touched = known.where(F.col(sinks.BATCH) <= n).join(new, "room")
        settled = touched.groupBy("room").agg(
            F.max(F.when((F.col("role") == "Agent") & (F.col("timestamp") < F.col("since")), F.col("timestamp"))).alias("settled"))
        settled = settled.select("room", F.coalesce("settled", F.lit(-(1 << 63))).alias("settled"))
        again = waits(touched.join(settled, "room").where("timestamp > settled"))
        sinks.append_batch(again.join(settled, "room"), table, n)

    return start(messages, sink, checkpoint)


def reply_waits(spark: SparkSession, table: str) -> DataFrame:
    """Every wait as last published; those without an answer are still open."""
    published = sinks.read_batches(spark, table)
    later = Window.partitionBy("room").orderBy(F.desc(sinks.BATCH)).rowsBetween(Window.unboundedPreceding, -1)
    replaced = published.select("room", sinks.BATCH, "settled").distinct().select(
        "room", sinks.BATCH, F.min("settled").over(later).alias("replaced_after"))
    return published.join(replaced, ["room", sinks.BATCH]).where("replaced_after is null or asked_at <= replaced_after").select(*WAIT)


def chat_reply_wait_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's wait for an answer, room by room, with the questions that nobody has answered."""
    root = scratch_path(spark, "waits")
    log, table, checkpoint = (os.path.join(root, name) for name in ("log", "table", "checkpoint"))
    reply_wait_stream(spark, table_path(data_dir, "chat_events"), log, table, checkpoint).awaitTermination()
    return reply_waits(spark, table)
