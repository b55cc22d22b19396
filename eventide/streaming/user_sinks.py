"""Loading streams through a sink that the user writes, which may refuse a batch and get it again."""

from __future__ import annotations

import os
import time
from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans import topics
from eventide.streaming import sinks
from eventide.streaming.jobs import file_topic, start
from eventide.streaming.upkeep import RECORD_SCHEMA

CHUNK = 1000


class RetryLater(Exception):
    """Raised by a sink that cannot take a batch now; it will be handed the whole batch again after ``seconds``."""

    def __init__(self, seconds: float = 60.0):
        super().__init__(seconds)
        self.seconds = seconds


class UserSink(Protocol):
    """What a user writes.  It is copied to the tasks, which call ``write``; the others are called on the driver.

    ``batch_id`` stays the same when a batch is handed in again, after a refusal or a restart; ``attempt`` is new
    each time.  ``commit`` of a batch that is already committed must change nothing.
    """

    def write(self, batch_id: int, attempt: str, chunk: pd.DataFrame) -> None: ...

    def commit(self, batch_id: int, attempt: str) -> None: ...

    def abort(self, batch_id: int, attempt: str) -> None: ...


def write_batch(batch: DataFrame, batch_id: int, sink: UserSink, tries: int = 10, chunk_rows: int = CHUNK) -> None:
    """Hand a batch to a sink in chunks until it takes all of it; a refused attempt is aborted as a whole."""
    def send(frames: Iterator[pd.DataFrame], attempt: str) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        try:
            for frame in frames:
                held = pd.concat([held, frame], ignore_index=True) if len(held) else frame
                while len(held) >= chunk_rows:
                    sink.write(batch_id, attempt, held.iloc[:chunk_rows].reset_index(drop=True))
                    held = held.iloc[chunk_rows:]
            if len(held):
                sink.write(batch_id, attempt, held.reset_index(drop=True))
        except RetryLater as refused:
            yield pd.DataFrame({"seconds": [float(refused.seconds)]})

    for turn in range(tries):
        attempt = f"{turn}-{os.urandom(6).hex()}"
        wait = batch.mapInPandas(lambda frames: send(frames, attempt), "seconds double").agg(F.max("seconds")).first()[0]
        if wait is None:
            sink.commit(batch_id, attempt)
            return
        sink.abort(batch_id, attempt)
        time.sleep(wait)
    raise RuntimeError(f"the sink refused batch {batch_id} {tries} times")


def access_log_stream(spark: SparkSession, source: str, sink: UserSink, malformed: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Load access-log records as typed requests through ``sink``; records without a request go to ``malformed``."""
    requests = topics.access_requests(file_topic(spark, source, RECORD_SCHEMA, max_files_per_trigger))

    def load(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        sinks.append_batch(batch.where("malformed").select("partition", "offset", "value"), malformed, batch_id)
        write_batch(batch.where("not malformed").drop("value", "malformed"), batch_id, sink)
        batch.unpersist()

    return start(requests, load, checkpoint)
