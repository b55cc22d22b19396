"""Streams and repairs that keep tables right: gauge streams that end, dead letters, machine status, late means.

Every table here is the same whatever the order in which its input arrives, and however often a job is stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.functions.scores import not_nan
from eventide.operators.records import latest_per_key
from eventide.operators.taps import counted, tap
from eventide.plans import machines, topics
from eventide.session import scratch_path
from eventide.sources.tables import table_path
from eventide.streaming import sinks
from eventide.streaming.jobs import GAUGE_SCHEMA, MACHINE_SCHEMA, file_topic, start, with_lineage

MARKER_SCHEMA = "stream_id string, last_seq bigint"
SUMMARY = "stream_id string, readings long, missing long, started_at timestamp, ended_at timestamp, peak double, closed boolean"
SUMMARY_STATE = "begins array<long>, ends array<long>, started long, ended long, peak double, last_seq long"
RECORD_SCHEMA = ("topic string, partition int, offset bigint, key binary, value binary, "
                 "headers array<struct<key: string, value: binary>>, timestamp timestamp")
WINDOW = ["machineId", "window_end"]


# -- gauge streams that end -----------------------------------------------------

def join_ranges(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of whole numbers, in any order and overlapping, as the fewest ranges in order."""
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    heads = np.flatnonzero(np.append(True, begins[1:] > reach[:-1] + 1)[: len(begins)])
    return begins[heads], reach[np.append(heads[1:], len(begins)) - 1] if len(heads) else reach


def _summary(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    begins, ends, started, ended, peak, last = state.get if state.exists else ([], [], None, None, None, None)
    begins, ends = np.array(begins, np.int64), np.array(ends, np.int64)
    for rows in pdfs:
        last = max([last] * (last is not None) + rows["last_seq"].dropna().astype("int64").tolist(), default=None)
        rows = rows[rows["seq"].notna()]
        if rows.empty:
            continue
        seqs, times = rows["seq"].to_numpy(np.int64), rows["micros"].to_numpy(np.int64)
        if not len(begins) or seqs.min() < begins[0]:
            started = int(times[seqs.argmin()])
        if not len(ends) or seqs.max() > ends[-1]:
            ended = int(times[seqs.argmax()])
        begins, ends = join_ranges(np.concatenate([begins, seqs]), np.concatenate([ends, seqs]))
        peak = max([peak] * (peak is not None) + rows["value"].dropna().tolist(), default=None)
    closed = len(begins) == 1 and last is not None and (begins[0], ends[0]) == (0, last)
    if closed:
        state.remove()
    else:
        state.update((begins.tolist(), ends.tolist(), started, ended, peak, last))
    if len(begins):
        count = int((ends - begins + 1).sum())
        yield pd.DataFrame({"stream_id": [key[0]], "readings": count, "missing": int(ends[-1] - begins[0]) + 1 - count,
                            "started_at": pd.to_datetime([started], unit="us"), "ended_at": pd.to_datetime([ended], unit="us"),
                            "peak": np.array([peak], float), "closed": closed})


def stream_summaries(readings: DataFrame, markers: DataFrame) -> DataFrame:
    """Streaming summaries of gauge streams, again whenever one changes, and for the last time when it closes.

    A marker names a stream's greatest ``seq``.  It may come before some of the readings; the stream closes once
    all from 0 to that one are there, and its state goes.  The state keeps the positions received as ranges.
    """
    both = readings.select("stream_id", "seq", F.unix_micros("ts").alias("micros"), "value").unionByName(
        markers.select("stream_id", "last_seq"), allowMissingColumns=True)
    return both.groupBy("stream_id").applyInPandasWithState(_summary, SUMMARY, SUMMARY_STATE, "update", GroupStateTimeout.NoTimeout)


def stream_close_job(spark: SparkSession, readings: str, markers: str, table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Summarise gauge streams until they end.  Outputs keep the id of their input stream and name it as parent."""
    found = stream_summaries(file_topic(spark, readings, GAUGE_SCHEMA, max_files_per_trigger), file_topic(spark, markers, MARKER_SCHEMA))
    out = with_lineage(found, "stream_id", "gauge-readings", "gauge-summary")
    return start(out, lambda batch, n: sinks.append_batch(batch, table, n), checkpoint, output_mode="update")


def closed_streams(spark: SparkSession, table: str) -> DataFrame:
    """The last summary of every stream.  A closed one stands, whatever copies of its readings arrive later."""
    return latest_per_key(sinks.read_batches(spark, table), ["stream_id"], ["closed", sinks.BATCH]).drop(sinks.BATCH)


# -- dead letters ---------------------------------------------------------------

def dead_letter_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Republish every topic record, unchanged, to its clean topic or to that of its dead letters."""
    checked = topics.checked_records(file_topic(spark, source, RECORD_SCHEMA, max_files_per_trigger))
    return start(checked, lambda batch, n: sinks.append_batch(batch, table, n, partition_by=["out_topic"]), checkpoint)


def topic_dead_letter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record with the topic it was republished to, and why if that is one of dead letters."""
    root = scratch_path(spark, "letters")
    table = os.path.join(root, "table")
    dead_letter_stream(spark, table_path(data_dir, "topic_records"), table, os.path.join(root, "checkpoint")).awaitTermination()
    return sinks.read_batches(spark, table).select("topic", "partition", "offset", "key", "value", "headers", "out_topic", "reason")


# -- machine status -------------------------------------------------------------

def machine_status_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep one row per machine with the last known value of each field, every field with a time of its own."""
    readings = machines.with_event_time(file_topic(spark, source, MACHINE_SCHEMA, max_files_per_trigger)).where("event_time is not null")
    latest = [F.max(F.when(not_nan(F.col(f)).isNotNull(), F.struct("event_time", "received_at", f))).alias(f) for f in machines.FIELDS]
    status = readings.groupBy("machineId").agg(F.max("event_time").alias("last_event"), *latest).select(
        "machineId", "last_event", *(F.col(f"{f}.{f}").alias(f) for f in machines.FIELDS))
    return start(status, lambda batch, n: sinks.upsert_snapshot(batch, table, ["machineId"], n), checkpoint, output_mode="update")


def machine_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's last known temperature, load, power and vibration."""
    root = scratch_path(spark, "status")
    table = os.path.join(root, "table")
    machine_status_stream(spark, table_path(data_dir, "machine_readings"), table, os.path.join(root, "checkpoint")).awaitTermination()
    fields = ", ".join(f"{f} double" for f in machines.FIELDS)
    return sinks.read_latest(spark, table, f"machineId string, last_event timestamp, {fields}")


# -- readings that are watched --------------------------------------------------

def quality_watch_stream(spark: SparkSession, source: str, passed_on: str, checkpoint: str,
                         look: Callable[[pd.DataFrame], None] | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Republish every machine reading unchanged while counting its faults; ``look`` sees the rows as they pass.

    ``taps.passed(query, "faults")`` shows the counts while the stream runs.
    """
    readings = file_topic(spark, source, MACHINE_SCHEMA, max_files_per_trigger)
    watched = counted(machines.with_event_time(readings), "faults", **machines.faults(readings)).drop("event_time")
    return start(tap(watched, look) if look else watched, lambda batch, n: sinks.append_batch(batch, passed_on, n), checkpoint)


def machine_quality_watch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and hour of arrival, how many readings passed and what was wrong with them."""
    root = scratch_path(spark, "watched")
    passed_on = os.path.join(root, "readings")
    quality_watch_stream(spark, table_path(data_dir, "machine_readings"), passed_on, os.path.join(root, "checkpoint")).awaitTermination()
    return machines.quality_counts(sinks.read_batches(spark, passed_on).drop(sinks.BATCH))


# -- late means -----------------------------------------------------------------

def store_means(kept: DataFrame, table: str) -> None:
    """Store the sums and counts behind the one-minute means of ``kept`` readings, as version 0 of a table."""
    sinks.add_snapshot(_sums(kept), table, WINDOW, 0)


def _sums(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*WINDOW).agg(F.sum("value").alias("total"), F.count("*").alias("readings"))


def stored_means(spark: SparkSession, table: str, below: int | None = None) -> DataFrame:
    """The stored one-minute means, as of now or before a version."""
    sums = sinks.read_latest(spark, table, "machineId string, window_end timestamp, total double, readings bigint", below)
    return sums.select(*WINDOW, (F.col("total") / F.col("readings")).alias("value"), "readings")


def repair_means(late: DataFrame, table: str, applied: str, version: int) -> DataFrame:
    """Merge late readings into the stored means; returns the means this version repaired, before and after.

    ``late`` has ``machineId``, ``received_at``, ``window_end`` and ``value``.  Readings are first written down in
    ``applied``, known by machine and time of arrival, and the means are repaired from what this version wrote
    there.  So a reading counts once, even if it is handed in again or the repair breaks off between the two.
    """
    spark = late.sparkSession
    earlier = [folder for n, folder in sinks.committed(spark, applied).items() if n < version]
    if earlier:
        late = late.join(spark.read.parquet(*earlier).select("machineId", "received_at"), ["machineId", "received_at"], "left_anti")
    sinks.append_batch(late.select(*WINDOW, "received_at", "value"), applied, version)
    sums = _sums(spark.read.parquet(sinks.committed(spark, applied)[version]))
    sinks.add_snapshot(sums, table, WINDOW, version)
    before = stored_means(spark, table, version).withColumnsRenamed({"value": "stored_value", "readings": "stored_readings"})
    return sums.select(*WINDOW).join(before, WINDOW, "left").join(stored_means(spark, table), WINDOW).select(
        *WINDOW, "stored_value", F.coalesce("stored_readings", F.lit(0)).alias("stored_readings"), "value", "readings")


def machine_late_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-minute means that readings which came too late for them have changed."""
    root = scratch_path(spark, "means")
    readings = machines.classify_late(machines.machine_readings(spark, data_dir)).withColumnRenamed("temperature", "value")
    store_means(readings.where("not late"), os.path.join(root, "table"))
    return repair_means(readings.where("late"), os.path.join(root, "table"), os.path.join(root, "applied"), 1)
