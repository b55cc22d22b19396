"""Raw topic records: log shipping, host counts, feed posts and read limits.

``topic_records`` is what a topic reader sees: topic, partition, offset,
binary key and value, headers and the record timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import jsonx
from eventide.functions.text import feed_post_text
from eventide.operators.ordered import next_row, time_chunk
from eventide.sources.tables import read_table

ACCESS_LOGS = "access-logs"
FEED = "feed-matches"
READ_LIMIT_SPAN = 49


def topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic records as a reader sees them."""
    return read_table(spark, data_dir, "topic_records")


def of_topic(df: DataFrame, topic: str) -> DataFrame:
    return df.where(F.col("topic") == F.lit(topic))


def log_host(value: F.Column) -> F.Column:
    """Host of a log record whose value is a JSON string holding a JSON log object."""
    return jsonx.field_text(jsonx.parse(jsonx.string_content(jsonx.utf8(value))), "host")


def shipped_logs(records: DataFrame) -> DataFrame:
    logs = of_topic(records, ACCESS_LOGS)
    return logs.select("partition", "offset", jsonx.utf8(F.col("key")).alias("key"),
                       log_host(F.col("value")).alias("host"), "timestamp")


def log_shipping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipped access-log record with its decoded key and extracted host."""
    return shipped_logs(topic_records(spark, data_dir)).drop("timestamp")


def host_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log requests per lower-cased host and hour."""
    logs = shipped_logs(topic_records(spark, data_dir))
    return (logs.groupBy(F.lower("host").alias("host"), F.date_trunc("hour", "timestamp").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("requests")))


def approx_distinct_hosts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hosts per day; mergeable, so it is partial per task."""
    logs = shipped_logs(topic_records(spark, data_dir)).where(F.col("host").isNotNull())
    return (logs.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.approx_count_distinct(F.lower("host"), rsd).alias("hosts")))


def checked_records(records: DataFrame) -> DataFrame:
    """Add ``out_topic`` and ``reason`` to every record: the clean topic of its own, or that of dead letters.

    A feed match must be a JSON object; an access log a JSON string that holds one.  Other topics are not checked.
    """
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    log = F.col("topic") == ACCESS_LOGS
    content = F.when(log, jsonx.string_content(text)).otherwise(text)
    reason = (
        F.when(~F.col("topic").isin(ACCESS_LOGS, FEED), F.lit(None))
        .when(F.col("value").isNotNull() & text.isNull(), "not_utf8")
        .when(jsonx.parse(text).isNull(), "not_json")
        .when(log & ~jsonx.is_string(text), "wrong_kind")
        .when(jsonx.parse(content).isNull(), "not_json")
        .when(~jsonx.is_object(content), "wrong_kind")
    )
    checked = records.withColumn("reason", reason)
    return checked.withColumn("out_topic", F.concat("topic", F.when(F.col("reason").isNull(), "-clean").otherwise("-dead-letter")))


def access_requests(records: DataFrame) -> DataFrame:
    """Access-log records as typed requests; ``malformed`` marks those without a request.

    A field that is absent, or of another kind, form or range, is null.
    """
    value = F.col("value").cast("string")
    content = jsonx.string_content(F.when(F.is_valid_utf8(value), value))
    logs = of_topic(records, ACCESS_LOGS).select("partition", "offset", "value", jsonx.parse(content).alias("v"), jsonx.is_object(content).alias("whole"))

    def field(name: str, kind: str, type_: str) -> Column:
        return F.when(F.schema_of_variant(F.try_variant_get("v", f"$.{name}", "variant")) == kind, F.try_variant_get("v", f"$.{name}", type_))

    time = field("time", "STRING", "string")
    return logs.select(
        "partition", "offset", "value", *(field(f, "STRING", "string").alias(f) for f in ("host", "method", "path")),
        F.when(time.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$"), time.try_cast("timestamp")).alias("request_time"),
        field("status", "BIGINT", "int").alias("status"), field("bytes", "BIGINT", "long").alias("bytes"),
        (~F.coalesce(F.col("whole") & F.col("v").isNotNull(), F.lit(False))).alias("malformed"))


def feed_posts(records: DataFrame) -> DataFrame:
    feed = of_topic(records, FEED)
    text = jsonx.utf8(F.col("value"))
    v = jsonx.parse(text)
    return feed.select("partition", "offset", (v.isNotNull() & jsonx.is_object(text)).alias("_obj"),
                       jsonx.field_text(v, "title").alias("title"),
                       jsonx.field_text(v, "TAG_MATCH").alias("tag_match"),
                       jsonx.field_text(v, "id").alias("link"),
                       jsonx.header_text(F.col("headers"), "uuid").alias("msg_uuid"), "timestamp")


def feed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched feed posts decoded into typed fields with their uuid header."""
    return feed_posts(topic_records(spark, data_dir)).drop("_obj")


def feed_notifications(records: DataFrame) -> DataFrame:
    posts = feed_posts(records).where(F.coalesce(F.col("_obj"), F.lit(False)))
    return posts.select("partition", "offset",
                        feed_post_text(F.col("title"), F.col("tag_match"), F.col("link")).alias("text"))


def feed_outbox(records: DataFrame) -> DataFrame:
    """Webhook outbox: one ``{"text": ...}`` body per post, idempotent on topic, partition and offset."""
    n = feed_notifications(records)
    return n.select(F.concat_ws(":", F.lit(FEED), F.col("partition").cast("string"),
                                F.col("offset").cast("string")).alias("idem_key"),
                    "text", F.to_json(F.struct("text")).alias("body"))


def feed_notify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The webhook notification text for every matched feed post."""
    return feed_notifications(topic_records(spark, data_dir))


def topic_processed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records handled per topic and partition, with the offset range seen."""
    return (topic_records(spark, data_dir).groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset")))


def offset_gaps(records: DataFrame, chunk_width: int = 1 << 20) -> DataFrame:
    """Missing offset ranges per topic and partition between the smallest and greatest offset seen.

    Each record's next offset comes from a chunked ``lead``; a gap is where
    it is more than one ahead.  ``missing`` is the gap's length.
    """
    offs = records.select("topic", "partition", "offset").distinct()
    nxt = next_row(offs, ["topic", "partition"], ["offset"], time_chunk("offset", chunk_width), ["offset"], out="_n")
    gaps = nxt.where(F.col("_n.offset") > F.col("offset") + 1)
    return gaps.select("topic", "partition", (F.col("offset") + 1).alias("gap_start"),
                       (F.col("_n.offset") - 1).alias("gap_end"),
                       (F.col("_n.offset") - F.col("offset") - 1).alias("missing"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges per topic and partition."""
    return offset_gaps(topic_records(spark, data_dir))


def read_until(records: DataFrame, limit: F.Column) -> DataFrame:
    """Per partition, records up to ``limit`` plus the first record past it."""
    first_past = (records.where(F.col("offset") > limit).groupBy("partition")
                  .agg(F.min("offset").alias("_past")))
    r = records.join(first_past, "partition", "left")
    return r.where((F.col("offset") <= limit) | (F.col("offset") == F.col("_past"))).drop("_past")


def topic_read_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records up to a limit offset, plus the record that crosses it, per partition."""
    feed = of_topic(topic_records(spark, data_dir), FEED)
    limit = feed.select(F.min("offset") + F.lit(READ_LIMIT_SPAN)).scalar()
    return read_until(feed, limit).select("partition", "offset", jsonx.utf8(F.col("value")).alias("value"))


# Reference SQL (DuckDB) over views named after the tables.

_LOGS_SQL = """
WITH l AS (SELECT partition, "offset", key, decode(value) AS v, timestamp AT TIME ZONE 'UTC' AS ts
           FROM topic_records WHERE topic = 'access-logs'),
o AS (SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'VARCHAR' THEN json_extract_string(v, '$') END AS inner_text
      FROM l),
h AS (SELECT partition, "offset", decode(key) AS key, ts,
             CASE WHEN json_valid(inner_text) AND json_type(inner_text) = 'OBJECT'
                  THEN json_extract_string(inner_text, '$.host') END AS host FROM o)
"""

LOG_SHIPPING_SQL = _LOGS_SQL + "SELECT partition, \"offset\", key, host FROM h"

HOST_COUNTS_SQL = _LOGS_SQL + """
SELECT lower(host) AS host, date_trunc('hour', ts) AS hour_start, count(*) AS requests
FROM h GROUP BY lower(host), date_trunc('hour', ts)
"""

_FEED_SQL = """
WITH f AS (SELECT partition, "offset", decode(value) AS v, headers, timestamp AT TIME ZONE 'UTC' AS timestamp
           FROM topic_records WHERE topic = 'feed-matches'),
p AS (SELECT partition, "offset", json_valid(v) AND json_type(v) = 'OBJECT' AS obj, v, headers, timestamp FROM f),
d AS (SELECT partition, "offset", obj,
             CASE WHEN obj THEN json_extract_string(v, '$.title') END AS title,
             CASE WHEN obj THEN json_extract_string(v, '$.TAG_MATCH') END AS tag_match,
             CASE WHEN obj THEN json_extract_string(v, '$.id') END AS link,
             decode(list_filter(headers, lambda h: h.key = 'uuid')[1].value) AS msg_uuid, timestamp
      FROM p)
"""

FEED_DECODE_SQL = _FEED_SQL + "SELECT partition, \"offset\", title, tag_match, link, msg_uuid, timestamp FROM d"

FEED_NOTIFY_SQL = _FEED_SQL + """
SELECT partition, "offset",
       'HEY! A new post is up on StackOverflow!' || chr(10) || coalesce(title, 'None') || ' ' || chr(10)
       || 'matched tag ''' || coalesce(tag_match, 'None') || '''' || chr(10)
       || 'see more here ' || coalesce(link, 'None') AS text
FROM d WHERE obj
"""

PROCESSED_COUNTS_SQL = """
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset
FROM topic_records GROUP BY topic, partition
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM o)
SELECT topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

READ_UNTIL_SQL = """
WITH f AS (SELECT * FROM topic_records WHERE topic = 'feed-matches'),
lim AS (SELECT min("offset") + 49 AS lim FROM f),
past AS (SELECT partition, min("offset") AS first_past FROM f, lim WHERE "offset" > lim GROUP BY partition)
SELECT f.partition, f."offset", decode(f.value) AS value
FROM f CROSS JOIN lim LEFT JOIN past USING (partition)
WHERE f."offset" <= lim.lim OR f."offset" = past.first_past
"""
