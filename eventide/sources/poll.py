"""Incremental polling of a time-series table by half-open ranges with a stored cursor.

Each poll reads ``[cursor, cursor + interval)`` of an event-time column,
writes what it found (nothing for an empty range) and only then stores the
new cursor.  A poll that fails leaves the cursor where it was, so the next
attempt reads the same range again; the ranges never overlap and never
leave a gap, so every row is fetched exactly once.  Each poll is one
ordinary Spark job with the range as a filter on the scan.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.streaming import sinks


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_cursor(spark: SparkSession, cursor_path: str) -> dict | None:
    """The stored cursor ``{"poll_no": k, "hi": iso-time}``, or None before the first poll.

    The cursor is a folder with one small file per completed poll
    (``poll-<k>.json``); the one with the highest ``k`` is current.
    """
    fs, p = _fs(spark, cursor_path)
    if not fs.exists(p):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    polls = sorted(int(n[5:-5]) for n in names if n.startswith("poll-") and n.endswith(".json"))
    if not polls:
        return None
    stream = fs.open(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, f"poll-{polls[-1]}.json"))
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def write_cursor(spark: SparkSession, cursor_path: str, cursor: dict) -> None:
    """Store the cursor after poll ``cursor["poll_no"]`` as a new file; nothing is overwritten."""
    fs, p = _fs(spark, cursor_path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, f"poll-{cursor['poll_no']}.json")
    if fs.exists(target):
        return
    out = fs.create(target, False)
    try:
        out.write(bytearray(json.dumps(cursor).encode("utf-8")))
    finally:
        out.close()


class IncrementalPoller:
    """Poll ``source()`` by event-time ranges of ``interval_seconds`` from ``origin``.

    ``source`` returns the table as a DataFrame with the event-time column
    ``time_col``; poll 0 fetches everything before ``origin``.  Found rows
    are appended to ``output_path`` as batch ``poll_no``, so a poll retried
    after a crash between write and cursor update rewrites the same batch.
    """

    def __init__(self, spark: SparkSession, source: Callable[[], DataFrame], time_col: str, origin: str,
                 interval_seconds: int, output_path: str, cursor_path: str, retries: int = 3,
                 retry_delay_seconds: float = 60.0):
        self.spark, self.source, self.time_col = spark, source, time_col
        self.origin = dt.datetime.fromisoformat(origin)
        self.interval = dt.timedelta(seconds=interval_seconds)
        self.output_path, self.cursor_path = output_path, cursor_path
        self.retries, self.retry_delay = retries, retry_delay_seconds

    def _range(self, poll_no: int) -> tuple[dt.datetime | None, dt.datetime]:
        if poll_no == 0:
            return None, self.origin
        return self.origin + (poll_no - 1) * self.interval, self.origin + poll_no * self.interval

    def next_poll(self) -> int:
        cur = read_cursor(self.spark, self.cursor_path)
        return 0 if cur is None else cur["poll_no"] + 1

    def poll_once(self) -> int:
        """Run the next poll; return the number of rows fetched."""
        k = self.next_poll()
        lo, hi = self._range(k)
        t = F.col(self.time_col)
        cond = t < F.lit(hi) if lo is None else (t >= F.lit(lo)) & (t < F.lit(hi))
        attempt = 0
        while True:
            try:
                rows = self.source().where(cond).withColumn("poll_no", F.lit(k).cast("long"))
                rows.persist()
                n = rows.count()
                if n:
                    sinks.append_batch(rows.drop("poll_no"), self.output_path, k)
                rows.unpersist()
                break
            except Exception:
                attempt += 1
                if attempt > self.retries:
                    raise
                time.sleep(self.retry_delay)
        write_cursor(self.spark, self.cursor_path, {"poll_no": k, "hi": hi.isoformat()})
        return n

    def poll_until(self, end: str) -> int:
        """Poll until the next range would start at or after ``end``; return the polls run."""
        stop = dt.datetime.fromisoformat(end)
        done = 0
        while True:
            lo, _ = self._range(self.next_poll())
            if lo is not None and lo >= stop:
                return done
            self.poll_once()
            done += 1
