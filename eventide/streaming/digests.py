"""Digests of matched feed posts: each post is announced once, in the digest of its tag and hour."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.plans import topics
from eventide.session import scratch_path
from eventide.sources.tables import table_path
from eventide.streaming import sinks
from eventide.streaming.jobs import file_topic, start
from eventide.streaming.upkeep import RECORD_SCHEMA

POST = ["tag_match", "link"]


def first_posts_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the first record of every post, by time, partition and offset, whatever the order of arrival.

    The state holds one row per post; a post is published again if an earlier record of it turns up.
    """
    posts = topics.feed_posts(file_topic(spark, source, RECORD_SCHEMA, max_files_per_trigger)).where(
        "tag_match is not null and link is not null")
    first = posts.groupBy(*POST).agg(F.min(F.struct("timestamp", "partition", "offset", "title")).alias("first"))
    return start(first, lambda batch, n: sinks.append_batch(batch, table, n), checkpoint, output_mode="update")


def digests(posts: DataFrame) -> DataFrame:
    """One row per tag and hour: links and titles of the posts first seen then, in that order."""
    listed = posts.groupBy("tag_match", F.date_trunc("hour", "first.timestamp").alias("hour_start")).agg(
        F.sort_array(F.collect_list(F.struct("first", "link"))).alias("posts"))
    return listed.select("tag_match", "hour_start", F.col("posts.link").alias("links"), F.col("posts.first.title").alias("titles"))


def feed_digests(spark: SparkSession, table: str) -> DataFrame:
    """The digests of all posts so far, those of the running hour included."""
    return digests(sinks.read_current(spark, table, POST))


def queue_digests(spark: SparkSession, table: str, outbox: str) -> None:
    """Queue for a webhook the digests of all hours that are over, by the latest post, leaving out queued posts.

    A post that arrives after its hour's digest was queued follows in a further one for that hour.  The outbox has
    one batch per hour of queueing, so asking twice, or again after a crash, queues nothing twice.
    """
    posts = sinks.read_current(spark, table, POST)
    now = posts.select(F.unix_seconds(F.date_trunc("hour", F.max("first.timestamp")))).first()[0]
    if now is None:
        return
    over = posts.where(F.unix_seconds("first.timestamp") < now)
    earlier = [folder for n, folder in sinks.committed(spark, outbox).items() if n < now]
    if earlier:
        queued = spark.read.parquet(*earlier).select("tag_match", F.explode("links").alias("link"))
        over = over.join(queued, POST, "left_anti")
    key = F.concat_ws(":", "tag_match", F.unix_seconds("hour_start").cast("string"), F.lit(str(now)))
    sinks.append_batch(digests(over).select(key.alias("idem_key"), "*"), outbox, now)


def feed_digest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched feed posts as one digest per tag and hour, after queueing those of hours that are over."""
    root = scratch_path(spark, "digests")
    table = os.path.join(root, "posts")
    first_posts_stream(spark, table_path(data_dir, "topic_records"), table, os.path.join(root, "checkpoint")).awaitTermination()
    queue_digests(spark, table, os.path.join(root, "outbox"))
    return feed_digests(spark, table)
