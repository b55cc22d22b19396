"""Replay-safe sinks for micro-batches and batch jobs.

A streaming query replays its last micro-batch after a failure, so every
sink here is idempotent in the batch id, and none of them deletes anything.
Each attempt at a write has a folder of its own and counts once Spark has put
its ``_SUCCESS`` marker there.  What a crash left half-written is never read,
and the replay writes the whole batch again beside it.

* ``append_batch`` adds a batch to a table unless that batch is already
  committed, so writing batch 7 twice leaves one copy; ``read_batches`` reads
  the committed batches;
* ``upsert_snapshot`` and ``merge_snapshot`` write a new version of a keyed
  table, numbered by the batch id.  Keys are spread over hash buckets, and a
  version holds only the buckets that it changes;
* ``deliver`` hands an outbox to a sender and records a status per row,
  keyed by an idempotency key the sender can honour.

Paths may be on any Hadoop file system; listing uses the session's Hadoop
configuration.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.records import latest_per_key, upsert

BATCH = "batch_id"
VERSION = "version"
BUCKET = "hash_bucket"
#: Hash buckets of a keyed table.  The number must stay the same for the life of a table.
BUCKETS = 64
BATCH_BITS = 40


def version_number(logic_version: int, batch_id: int) -> int:
    """Snapshot version for a batch of a job run: later logic versions sort after all earlier batches."""
    return (logic_version << BATCH_BITS) | batch_id


def _matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths below ``folder`` that match a glob pattern."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(re.sub(r"([\[\]{}*?\\])", r"\\\1", folder) + "/" + pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def committed(spark: SparkSession, table_path: str, kind: str = BATCH) -> dict[int, str]:
    """The folder of each finished write of a table by its batch or version number, ascending."""
    found = {}
    for marker in sorted(_matching(spark, table_path, f"{kind}=*/attempt=*/_SUCCESS"), reverse=True):
        folder = marker.rpartition("/")[0]
        found[int(folder.rpartition(f"/{kind}=")[2].partition("/")[0])] = folder
    return dict(sorted(found.items()))


def _write_attempt(df: DataFrame, table_path: str, kind: str, number: int, partition_by: Sequence[str] = (),
                   **options: str) -> None:
    folder = f"{table_path}/{kind}={number}/attempt=run-{uuid.uuid4().hex}"
    df.write.options(**options).partitionBy(*partition_by).parquet(folder)


def append_batch(df: DataFrame, table_path: str, batch_id: int, compression: str = "snappy",
                 partition_by: Sequence[str] = ()) -> None:
    """Append one micro-batch as batch ``batch_id``, unless that batch is already committed."""
    if batch_id not in committed(df.sparkSession, table_path):
        _write_attempt(df, table_path, BATCH, batch_id, partition_by, compression=compression)


def read_batches(spark: SparkSession, table_path: str) -> DataFrame:
    """All committed batches of an append-by-batch table, with their ``batch_id``."""
    folders = committed(spark, table_path).values()
    return spark.read.option("basePath", table_path).parquet(*folders).drop("attempt")


def read_current(spark: SparkSession, table_path: str, group: Sequence[str], few_groups: bool = False) -> DataFrame:
    """The rows that each group was last published with, of a table to which changes are appended.

    A batch that touches a group holds all of its rows.  So nothing stored is rewritten when a group changes.
    With ``few_groups``, such as days, rows stay where they are read instead of meeting in one task for each group.
    """
    rows = read_batches(spark, table_path)
    newest = rows.groupBy(*group).agg(F.max(BATCH).alias(BATCH))
    return rows.join(F.broadcast(newest) if few_groups else newest, [*group, BATCH], "left_semi").drop(BATCH)


def _latest_buckets(spark: SparkSession, table_path: str, below: int | None = None) -> dict[int, str]:
    """The newest folder of each hash bucket, among versions before ``below``."""
    attempts = {folder: v for v, folder in committed(spark, table_path, VERSION).items() if below is None or v < below}
    newest: dict[int, tuple[int, str]] = {}
    for path in _matching(spark, table_path, f"{VERSION}=*/attempt=*/{BUCKET}=*"):
        folder, _, bucket = path.rpartition(f"/{BUCKET}=")
        if folder in attempts:
            newest[int(bucket)] = max(newest.get(int(bucket), (-1, "")), (attempts[folder], path))
    return {bucket: path for bucket, (_, path) in newest.items()}


def read_latest(spark: SparkSession, table_path: str, schema: str | None = None,
                below: int | None = None) -> DataFrame | None:
    """A keyed table as of its latest version, or that before ``below``.

    Without any row yet it is an empty frame of ``schema``, or None if no schema is given.
    """
    buckets = _latest_buckets(spark, table_path, below)
    if not buckets:
        return spark.createDataFrame([], schema) if schema else None
    return spark.read.parquet(*buckets.values())


def _write_version(updates: DataFrame, table_path: str, key: Sequence[str], version: int,
                   merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Write the hash buckets that ``updates`` touch, merged with what earlier versions hold in them."""
    spark = updates.sparkSession
    if version in committed(spark, table_path, VERSION):
        return
    bucket = F.pmod(F.xxhash64(*key), F.lit(BUCKETS)).cast("int")
    touched = {row[0] for row in updates.select(bucket).distinct().collect()}  # at most BUCKETS numbers
    stored = [path for b, path in _latest_buckets(spark, table_path, version).items() if b in touched]
    base = spark.read.parquet(*stored) if stored else updates.limit(0)
    merged = merge(base, updates.select(*base.columns)).withColumn(BUCKET, bucket)
    _write_attempt(merged.repartition(BUCKET), table_path, VERSION, version, [BUCKET])


def upsert_snapshot(updates: DataFrame, table_path: str, key: Sequence[str], version: int) -> int:
    """Write version ``version`` of a keyed table: the latest earlier version upserted with ``updates``.

    Only versions below ``version`` serve as the base, so replaying the
    same batch id gives the same result.  Old versions are kept; the table is
    never overwritten in place while it is read.
    """
    _write_version(updates, table_path, key, version, lambda stored, new: upsert(stored, new, key))
    return version


def add_snapshot(updates: DataFrame, table_path: str, key: Sequence[str], version: int) -> None:
    """Write version ``version`` of a keyed table of numbers: what is stored for a key, plus its ``updates``."""
    numbers = [c for c in updates.columns if c not in key]
    _write_version(updates, table_path, key, version,
                   lambda stored, new: stored.unionByName(new).groupBy(*key).agg(*(F.sum(c).alias(c) for c in numbers)))


def merge_snapshot(updates: DataFrame, table_path: str, key: Sequence[str], order: Sequence[str],
                   version: int) -> DataFrame:
    """Write version ``version``: per key, the row with the greatest ``order`` among stored and new rows.

    Returns the rows of ``updates`` whose key was not stored before (what
    this version adds).  Re-running the same version gives the same table.
    """
    _write_version(updates, table_path, key, version,
                   lambda stored, new: latest_per_key(stored.unionByName(new), key, order))
    stored = read_latest(updates.sparkSession, table_path, below=version)
    return updates if stored is None else updates.join(stored.select(*key), list(key), "left_anti")


def with_retries(write: Callable[[], None], attempts: int = 3, delay_seconds: float = 60.0) -> None:
    """Run a batch write, retrying after ``delay_seconds`` when it fails.

    Meant for the writes of this module, which never read what a failed attempt left behind.
    """
    for attempt in range(attempts):
        try:
            write()
            return
        except Exception:
            if attempt == attempts - 1:
                raise
            time.sleep(delay_seconds)


def upsert_vectors(updates: DataFrame, collection_path: str, version: int, dim: int) -> int:
    """Upsert collection entries by ``id`` as a new version; wrong-dimension vectors are refused.

    The collection is a keyed table of ``id``, content, ``vector`` and
    ``norm``; cosine search divides by the stored norm.  Re-sending the same
    documents rewrites the same ids, so the collection never duplicates.
    """
    bad = updates.where(F.size("vector") != F.lit(dim)).limit(1).count()
    if bad:
        raise ValueError(f"collection dimension is {dim}")
    return upsert_snapshot(updates, collection_path, ["id"], version)


def preview(df: DataFrame, rows: int = 20):
    """Show a stream's rows on the console (or a batch's first rows)."""
    if df.isStreaming:
        return df.writeStream.format("console").option("numRows", rows).start()
    df.show(rows, truncate=False)
    return None


def topic_frame(df: DataFrame, key: str, value_cols: Sequence[str] | None = None,
                headers: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Topic records: UTF-8 key, JSON value of the given columns and optional string headers."""
    cols = list(value_cols) if value_cols is not None else df.columns
    value = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    hdrs = F.array(*[F.struct(F.lit(k).alias("key"), F.encode(F.col(c).cast("string"), "UTF-8").alias("value"))
                     for k, c in headers]) if headers else F.array().cast("array<struct<key:string,value:binary>>")
    return df.select(F.encode(F.col(key).cast("string"), "UTF-8").alias("key"),
                     F.encode(value, "UTF-8").alias("value"), hdrs.alias("headers"))


Sender = Callable[[pd.DataFrame], Sequence[str]]


def deliver(outbox: DataFrame, sender: Sender | None = None, key: str = "idem_key") -> DataFrame:
    """Send each outbox row and record its status; with no sender, sending is off (status null).

    The sender receives pandas batches of outbox rows and returns one
    status string per row ('0' means success).  It runs inside the tasks
    via ``mapInPandas``, so delivery is spread over the cluster; delivery is
    at least once, and ``key`` lets the receiving side drop repeats.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in outbox.schema.fields)
    schema = f"{fields}, status string"
    if sender is None:
        return outbox.withColumn("status", F.lit(None).cast("string"))

    def send(batches):
        for pdf in batches:
            statuses = list(sender(pdf)) if len(pdf) else []
            if len(statuses) != len(pdf):
                raise ValueError("sender must return one status per row")
            yield pdf.assign(status=[None if s is None else str(s) for s in statuses])

    return outbox.mapInPandas(send, schema)


NOTIFICATION = ["channel", "idem_key"]
ATTEMPTS = "channel string, idem_key string, attempt_no int, status string"


def delivery_state(spark: SparkSession, attempts_path: str) -> DataFrame:
    """Per notification that was tried: how often, and whether it was delivered."""
    tried = read_batches(spark, attempts_path) if committed(spark, attempts_path) else spark.createDataFrame([], ATTEMPTS)
    return tried.groupBy(*NOTIFICATION).agg(F.max("attempt_no").alias("attempts"),
                                            F.bool_or(F.coalesce(F.col("status") == "0", F.lit(False))).alias("delivered"))


def deliver_with_retries(outbox: DataFrame, sender: Sender, attempts_path: str, undeliverable_path: str, tries: int = 3) -> DataFrame:
    """Send every notification of an outbox until it succeeds or was refused ``tries`` times.

    Notifications have ``channel`` and ``idem_key``, which name them, and any other columns; the sender also gets
    ``attempt_no``, counted from 1.  Each round writes the status of its attempts before the next one begins, so
    another run, or one after a crash, goes on where they end.  Those refused for good are kept, with their status,
    in a table of their own.  Returns ``delivery_state``.
    """
    spark = outbox.sparkSession
    outbox = outbox.dropDuplicates(NOTIFICATION)
    while True:
        tried = F.coalesce("attempts", F.lit(0))
        waiting = (outbox.join(delivery_state(spark, attempts_path), NOTIFICATION, "left")
                   .where((tried < tries) & ~F.coalesce("delivered", F.lit(False))).withColumn("attempt_no", tried + 1))
        if waiting.isEmpty():
            break
        sent = deliver(waiting.drop("attempts", "delivered"), sender)
        turn = max(committed(spark, attempts_path), default=-1) + 1
        append_batch(sent.select(*NOTIFICATION, "attempt_no", "status"), attempts_path, turn)
    turns = committed(spark, attempts_path)
    if turns:
        state = delivery_state(spark, attempts_path)
        refused = read_batches(spark, attempts_path).drop(BATCH).join(state.where("not delivered"), NOTIFICATION).where("attempt_no = attempts")
        lost = outbox.join(refused.select(*NOTIFICATION, "attempts", "status"), NOTIFICATION)
        upsert_snapshot(lost, undeliverable_path, NOTIFICATION, max(turns))
    return delivery_state(spark, attempts_path)


def webhook_sender(post: Callable[[str, dict], int], url: str, text_col: str = "text") -> Sender:
    """A sender that posts ``{"text": ...}`` per row with ``post(url, body)`` and records its status."""
    def send(pdf: pd.DataFrame) -> list[str]:
        return [str(post(url, {"text": t})) for t in pdf[text_col]]
    return send


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write a CSV export with a header row to a new folder; nulls become empty fields.

    Text keeps its outer spaces, and a quote inside it is doubled.
    """
    as_read = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
    df.write.mode("errorifexists").options(header=True, nullValue="", **as_read).csv(path)


def write_points(points: DataFrame, path: str, rejected_path: str, batch_id: int) -> None:
    """Store a batch of measurement points, partitioned by measurement and UTC date.

    A point that cannot be stored (no time, or no field at all) is not
    dropped silently: it goes to ``rejected_path`` with a reason, and the
    rest of the write goes on.  A replayed batch is stored once.
    """
    ok = F.col("time").isNotNull() & (F.size("fields") > 0)
    reason = F.when(F.col("time").isNull(), F.lit("no_time")).otherwise(F.lit("no_fields"))
    points.persist()
    append_batch(points.where(ok).withColumn("date", F.to_date("time")), path, batch_id,
                 partition_by=["measurement", "date"])
    append_batch(points.where(~ok).withColumn("reason", reason), rejected_path, batch_id)
    points.unpersist()
