"""Machine-health readings: time normalising, de-duplication, downsampling, points.

Readings are polled from a time-series table, published keyed by machine
and downsampled to one-minute means on event time.  Event time is the text
``time_recorded``; arrival order is ``received_at`` (unique).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.scores import not_nan
from eventide.functions.times import floor_timestamp, parse_event_time
from eventide.operators.ordered import running, ts_chunk
from eventide.sources.tables import read_table

FIELDS = ["temperature", "load", "power", "vibration"]
MINUTE_US = 60_000_000
POLL_ORIGIN = "2026-03-02 00:00:00"


def machine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Machine health readings as polled from the time-series table."""
    return read_table(spark, data_dir, "machine_readings")


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_time`` parsed from ``time_recorded`` (null when unusable)."""
    return df.withColumn("event_time", parse_event_time(F.col("time_recorded")))


def normalize_times(df: DataFrame) -> DataFrame:
    """event_time, epoch milliseconds, arrival lag in microseconds and a usable flag."""
    t = with_event_time(df)
    return t.select(
        "received_at", "machineId", "event_time",
        F.unix_millis("event_time").alias("event_ms"),
        (F.unix_micros("received_at") - F.unix_micros("event_time")).alias("lag_us"),
        F.col("event_time").isNotNull().alias("time_ok"))


def machine_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading's parsed event time, epoch milliseconds, arrival lag and usability."""
    return normalize_times(machine_readings(spark, data_dir))


def dedup_redeliveries(df: DataFrame) -> DataFrame:
    """One row per payload (all columns but received_at): its first delivery and copy count.

    Grouping treats null equal to null and NaN equal to NaN; the aggregate
    is partial, so a payload delivered many times is combined map-side.
    """
    payload = [c for c in df.columns if c != "received_at"]
    agg = df.groupBy(*payload).agg(F.min("received_at").alias("received_at"),
                                   F.count(F.lit(1)).alias("copies"))
    return agg.select("received_at", *payload, "copies")


def machine_readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings without redeliveries: the first delivery of each payload and its copy count."""
    return dedup_redeliveries(machine_readings(spark, data_dir))


def faults(df: DataFrame) -> dict[str, Column]:
    """What can be wrong with a reading that has an ``event_time`` column: conditions by name."""
    return {"untimed": F.col("event_time").isNull(), **{f"no_{f}": not_nan(F.col(f)).isNull() for f in FIELDS}}


def quality_counts(df: DataFrame) -> DataFrame:
    """Per machine and hour of arrival: readings, faults, greatest lag, and readings that repeat an earlier one.

    Copies are first counted per payload and hour, so a payload sent a million times is one row for each hour.
    """
    t = with_event_time(df).withColumn("hour_start", F.date_trunc("hour", "received_at"))
    payload = [c for c in df.columns if c != "received_at"]
    per_hour = t.groupBy(*payload, "event_time", "hour_start").agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("last"))
    first = F.min("hour_start").over(Window.partitionBy(*payload))  # one row per hour
    n = F.col("n")
    marked = per_hour.select("*", (n - (F.col("hour_start") == first).cast("int")).alias("again"))
    sums = {name: F.sum(F.when(fault, n).otherwise(0)).alias(name) for name, fault in faults(df).items()}
    lag = F.max(F.unix_micros("last") - F.unix_micros("event_time")).alias("max_lag_us")
    return marked.groupBy("machineId", "hour_start").agg(
        F.sum(n).alias("readings"), sums.pop("untimed"), lag, *sums.values(), F.sum("again").alias("repeated"))


def minute_stats(df: DataFrame) -> DataFrame:
    """Per machine and event-time minute: count, and mean/min/max of each field."""
    t = with_event_time(df).where(F.col("event_time").isNotNull())
    aggs = [F.count(F.lit(1)).alias("readings")]
    for f in FIELDS:
        v = not_nan(F.col(f))
        aggs += [F.avg(v).alias(f"mean_{f}"), F.min(v).alias(f"min_{f}"), F.max(v).alias(f"max_{f}")]
    return (t.groupBy("machineId", floor_timestamp(F.col("event_time"), MINUTE_US).alias("window_start"))
            .agg(*aggs))


def machine_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine and event-time minute: count and mean, min and max of every field."""
    deduped = dedup_redeliveries(machine_readings(spark, data_dir)).drop("copies")
    return minute_stats(deduped)


def classify_late(df: DataFrame, field: str = "temperature", chunk_seconds: int = 3600) -> DataFrame:
    """Mark readings that arrive after their one-minute window has closed.

    Rows without a usable event time or value are dropped first.  Per
    machine, in ``received_at`` order, ``closed_by`` is the greatest window
    end among earlier rows; a row is late when its own window ends before
    that.  Late rows never raise ``closed_by`` (their window is smaller), so
    the running maximum over all earlier rows equals the one over kept rows.
    """
    t = with_event_time(df)
    t = t.where(F.col("event_time").isNotNull() & F.col(field).isNotNull() & ~F.isnan(field))
    t = t.withColumn("window_end", F.timestamp_micros(
        F.unix_micros(floor_timestamp(F.col("event_time"), MINUTE_US)) + F.lit(MINUTE_US)))
    t = running(t, ["machineId"], ["received_at"], ts_chunk("received_at", chunk_seconds),
                {"closed_by": ("max", "window_end")}, inclusive=False)
    return t.withColumn("late", F.coalesce(F.col("window_end") < F.col("closed_by"), F.lit(False)))


def downsample(df: DataFrame, field: str = "temperature") -> DataFrame:
    """One-minute mean of ``field`` per machine over the kept (not late) readings."""
    kept = classify_late(df, field).where(~F.col("late"))
    return (kept.groupBy("machineId", "window_end")
            .agg(F.avg(field).alias("value"), F.count(F.lit(1)).alias("readings")))


def machine_downsample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute mean temperature per machine on event time, late readings dropped."""
    return downsample(machine_readings(spark, data_dir))


def downsample_interim(df: DataFrame, field: str = "temperature") -> DataFrame:
    """After each kept reading, the running mean and count of its open window."""
    kept = classify_late(df, field).where(~F.col("late"))
    w = (Window.partitionBy("machineId", "window_end").orderBy("received_at")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return kept.select("received_at", "machineId", "window_end",
                       F.avg(field).over(w).alias("value"),
                       F.count(F.lit(1)).over(w).alias("readings"))


def machine_downsample_interim(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each kept reading, the running mean of its open one-minute window."""
    return downsample_interim(machine_readings(spark, data_dir))


def late_readings(df: DataFrame, field: str = "temperature") -> DataFrame:
    late = classify_late(df, field).where(F.col("late"))
    return late.select("received_at", "machineId", "event_time", "window_end", "closed_by")


def machine_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings the downsampling drops as late, with the window that closed them out."""
    return late_readings(machine_readings(spark, data_dir))


def poll_numbers(df: DataFrame, origin: str = POLL_ORIGIN, interval_seconds: int = 30) -> DataFrame:
    """Assign each reading the poll that fetches it under half-open ranges.

    Poll ``k >= 1`` fetches ``[origin + (k-1) * interval, origin + k * interval)``;
    poll 0 fetches everything before ``origin``.  The ranges neither overlap
    nor leave gaps, so each reading is fetched exactly once.
    """
    t = with_event_time(df).where(F.col("event_time").isNotNull())
    origin_us = F.unix_micros(F.to_timestamp(F.lit(origin)))
    offset = F.unix_micros("event_time") - origin_us
    k = F.when(offset < 0, F.lit(0)).otherwise(
        F.floor(offset / F.lit(interval_seconds * 1_000_000)) + 1).cast("long")
    return t.select("received_at", "machineId", "event_time", k.alias("poll_no"))


def machine_incremental_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which 30-second poll fetches each reading under half-open event-time ranges."""
    return poll_numbers(machine_readings(spark, data_dir))


def to_points(df: DataFrame, measurement: str = "machine_data",
              tag_keys: tuple[str, ...] = ("machineId", "barcode", "provider"),
              field_keys: tuple[str, ...] = tuple(FIELDS)) -> DataFrame:
    """Measurement points: tag and field maps without null (or NaN) entries, ms time."""
    t = with_event_time(df).where(F.col("event_time").isNotNull())
    tags = F.map_filter(F.create_map(*[x for k in tag_keys for x in (F.lit(k), F.col(k))]),
                        lambda k, v: v.isNotNull())
    fields = F.map_filter(F.create_map(*[x for k in field_keys for x in (F.lit(k), not_nan(F.col(k)))]),
                          lambda k, v: v.isNotNull())
    return t.select("received_at", F.lit(measurement).alias("measurement"), tags.alias("tags"),
                    fields.alias("fields"), F.date_trunc("millisecond", "event_time").alias("time"))


def machine_points_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as measurement points with tag and field maps at millisecond time."""
    return to_points(machine_readings(spark, data_dir))


# Reference SQL (DuckDB) for the deterministic reports above, over views named
# after the tables.  Tests compare each query with its statement.

_EVENT_TIME_SQL = r"""
CASE WHEN regexp_full_match(time_recorded, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
       THEN try_strptime(time_recorded, '%Y-%m-%d %H:%M:%S.%g')
     WHEN regexp_full_match(time_recorded, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z')
       THEN try_strptime(time_recorded, '%Y-%m-%dT%H:%M:%S.%gZ') END"""

TIME_NORMALIZE_SQL = f"""
WITH t AS (SELECT received_at AT TIME ZONE 'UTC' AS received_at, machineId, {_EVENT_TIME_SQL} AS event_time
           FROM machine_readings)
SELECT received_at, machineId, event_time, epoch_ms(event_time) AS event_ms,
       epoch_us(received_at) - epoch_us(event_time) AS lag_us, event_time IS NOT NULL AS time_ok
FROM t
"""

READINGS_DEDUP_SQL = """
SELECT min(received_at) AT TIME ZONE 'UTC' AS received_at, time_recorded, machineId, barcode, provider,
       temperature, load, power, vibration, count(*) AS copies
FROM machine_readings
GROUP BY time_recorded, machineId, barcode, provider, temperature, load, power, vibration
"""

MINUTE_STATS_SQL = f"""
WITH d AS ({READINGS_DEDUP_SQL}),
t AS (SELECT *, {_EVENT_TIME_SQL} AS event_time FROM d),
v AS (SELECT machineId, time_bucket(INTERVAL 1 minute, event_time) AS window_start,
             CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature,
             CASE WHEN isnan(load) THEN NULL ELSE load END AS load,
             CASE WHEN isnan(power) THEN NULL ELSE power END AS power,
             CASE WHEN isnan(vibration) THEN NULL ELSE vibration END AS vibration
      FROM t WHERE event_time IS NOT NULL)
SELECT machineId, window_start, count(*) AS readings,
       avg(temperature) AS mean_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(load) AS mean_load, min(load) AS min_load, max(load) AS max_load,
       avg(power) AS mean_power, min(power) AS min_power, max(power) AS max_power,
       avg(vibration) AS mean_vibration, min(vibration) AS min_vibration, max(vibration) AS max_vibration
FROM v GROUP BY machineId, window_start
"""

_LATE_SQL = f"""
WITH t AS (SELECT received_at AT TIME ZONE 'UTC' AS received_at, machineId, temperature,
                  {_EVENT_TIME_SQL} AS event_time FROM machine_readings),
k AS (SELECT *, time_bucket(INTERVAL 1 minute, event_time) + INTERVAL 1 minute AS window_end
      FROM t WHERE event_time IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)),
c AS (SELECT *, max(window_end) OVER (PARTITION BY machineId ORDER BY received_at
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closed_by
      FROM k)
"""

DOWNSAMPLE_SQL = _LATE_SQL + """
SELECT machineId, window_end, avg(temperature) AS value, count(*) AS readings
FROM c WHERE closed_by IS NULL OR window_end >= closed_by
GROUP BY machineId, window_end
"""

DOWNSAMPLE_INTERIM_SQL = _LATE_SQL + """
SELECT received_at, machineId, window_end,
       avg(temperature) OVER w AS value, count(*) OVER w AS readings
FROM c WHERE closed_by IS NULL OR window_end >= closed_by
WINDOW w AS (PARTITION BY machineId, window_end ORDER BY received_at
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATE_READINGS_SQL = _LATE_SQL + """
SELECT received_at, machineId, event_time, window_end, closed_by FROM c WHERE window_end < closed_by
"""

INCREMENTAL_POLL_SQL = f"""
WITH t AS (SELECT received_at AT TIME ZONE 'UTC' AS received_at, machineId, {_EVENT_TIME_SQL} AS event_time
           FROM machine_readings)
SELECT received_at, machineId, event_time,
       CASE WHEN event_time < TIMESTAMP '{POLL_ORIGIN}' THEN 0
            ELSE floor(epoch_us(event_time - TIMESTAMP '{POLL_ORIGIN}') / 30000000)::BIGINT + 1 END AS poll_no
FROM t WHERE event_time IS NOT NULL
"""


def flatten_readings(nested: DataFrame) -> DataFrame:
    """Nested readings (a metadata struct and a list of one-entry field maps) as flat rows.

    ``data`` is folded into one map with ``map_concat`` (later entries win),
    and each metadata member becomes a tag column.
    """
    merged = F.aggregate(F.col("data"), F.create_map().cast("map<string,double>"),
                         lambda acc, m: F.map_concat(acc, m))
    meta = nested.schema["metadata"].dataType.fieldNames()
    return nested.select(*[F.col(f"metadata.{m}").alias(m) for m in meta],
                         *[F.try_element_at(merged, F.lit(f)).alias(f) for f in FIELDS])


def downsample_all_fields(df: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """One-minute means of every measured field per machine, each field with its own late rule.

    A reading counts for a field when that field has a value; lateness is
    judged per field exactly as in ``downsample``.  One chunked scan keeps a
    running maximum of window ends per field (masked to that field's
    readings), and one aggregation forms all means; a window appears when
    any field has a kept reading there.
    """
    t = with_event_time(df).where(F.col("event_time").isNotNull())
    t = t.withColumn("window_end", F.timestamp_micros(
        F.unix_micros(floor_timestamp(F.col("event_time"), MINUTE_US)) + F.lit(MINUTE_US)))
    valid = {f: F.col(f).isNotNull() & ~F.isnan(f) for f in FIELDS}
    t = running(t, ["machineId"], ["received_at"], ts_chunk("received_at", chunk_seconds),
                {f"_closed_{f}": ("max", F.when(valid[f], F.col("window_end"))) for f in FIELDS},
                inclusive=False)
    kept = {f: valid[f] & (F.col(f"_closed_{f}").isNull() | (F.col("window_end") >= F.col(f"_closed_{f}")))
            for f in FIELDS}
    aggs = []
    for f in FIELDS:
        aggs += [F.avg(F.when(kept[f], F.col(f))).alias(f"mean_{f}"), F.count_if(kept[f]).alias(f"{f}_readings")]
    out = t.groupBy("machineId", "window_end").agg(*aggs)
    out = out.where(sum((F.col(f"{f}_readings") for f in FIELDS), F.lit(0)) > 0)
    return out.select("machineId", "window_end",
                      *[x for f in FIELDS for x in (F.col(f"mean_{f}"),
                                                    F.when(F.col(f"{f}_readings") > 0, F.col(f"{f}_readings"))
                                                    .alias(f"{f}_readings"))])


def machine_downsample_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute means of all four fields per machine, each with its own late rule."""
    return downsample_all_fields(machine_readings(spark, data_dir))
