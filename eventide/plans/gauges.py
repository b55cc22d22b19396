"""Gauge parameter streams: CPU alerts and pressure ON/OFF episodes.

``gauge_readings`` holds CPU samplers and pressure lines in delivery order.
``seq`` is a reading's position in its stream; rows equal in
``(stream_id, seq)`` are redelivered copies of one reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import alert_text
from eventide.functions.times import floor_timestamp
from eventide.operators.episodes import episode_changes
from eventide.sources.tables import read_table

CPU = "CPU_Load"
PRESSURE = "Pressure"
CPU_THRESHOLD = 50.0
ROUTES = {"ON": "UP", "OFF": "DOWN"}


def gauge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU and pressure parameter readings in delivery order."""
    return read_table(spark, data_dir, "gauge_readings")


def readings_of(df: DataFrame, parameter: str) -> DataFrame:
    """Readings of one parameter, one row per (stream_id, seq)."""
    return df.where(F.col("parameter") == F.lit(parameter)).dropDuplicates(["stream_id", "seq"])


def above(value: F.Column, threshold: float) -> F.Column:
    """Strictly above the threshold; null and NaN never are."""
    return F.coalesce((value > F.lit(threshold)) & ~F.isnan(value), F.lit(False))


def cpu_alerts(readings: DataFrame, threshold: float = CPU_THRESHOLD) -> DataFrame:
    """Every reading strictly above the threshold becomes a warning message."""
    hits = readings.where(above(F.col("value"), threshold))
    return hits.select("stream_id", "seq", "ts", F.col("value").alias("cpu_load"),
                       alert_text(F.col("value")).alias("message"))


def cpu_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A warning message for every CPU reading strictly above 50."""
    high = gauge_readings(spark, data_dir).where(above(F.col("value"), CPU_THRESHOLD))  # before copies are shuffled
    return cpu_alerts(readings_of(high, CPU))


def alert_outbox(alerts: DataFrame, channel: str = "sms") -> DataFrame:
    """One outbound message per alert with an idempotency key ``stream_id:seq``."""
    return alerts.select(F.concat_ws(":", "stream_id", F.col("seq").cast("string")).alias("idem_key"),
                         F.col("message").alias("text"), F.lit(channel).alias("channel"))


def cpu_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SMS outbox of CPU alerts, one message per alert with an idempotency key."""
    return alert_outbox(cpu_alert_job(spark, data_dir))


def hourly_alert_counts(readings: DataFrame, threshold: float = CPU_THRESHOLD) -> DataFrame:
    v = F.col("value")
    return (readings.groupBy("stream_id", F.date_trunc("hour", "ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(above(v, threshold)).alias("alerts"),
                 F.max(F.when(~F.isnan(v), v)).alias("max_load")))


def cpu_alert_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CPU stream and hour: readings, alerts and the highest load."""
    return hourly_alert_counts(readings_of(gauge_readings(spark, data_dir), CPU))


def first_in_batch(readings: DataFrame, batch_ms: int = 100, threshold: float = CPU_THRESHOLD) -> DataFrame:
    """Test only the first reading (smallest seq) of each delivery batch, as a frame consumer does."""
    batch = floor_timestamp(F.col("ts"), batch_ms * 1000)
    first = (readings.groupBy("stream_id", batch.alias("batch_start"))
             .agg(F.min_by(F.struct("seq", "value"), F.col("seq")).alias("f")))
    return (first.where(above(F.col("f.value"), threshold))
            .select("stream_id", "batch_start", F.col("f.seq").alias("seq"), F.col("f.value").alias("cpu_load")))


def cpu_first_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts judged on the first reading of each 100 ms delivery batch only."""
    return first_in_batch(readings_of(gauge_readings(spark, data_dir), CPU))


def pressure_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure ON/OFF state changes with episode numbers, means and lengths."""
    readings = readings_of(gauge_readings(spark, data_dir), PRESSURE)
    return episode_changes(readings, key="stream_id", order="seq", value="value")


def pressure_episode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure ON/OFF state changes per stream and the mean of each closed episode."""
    return pressure_changes(spark, data_dir).select(
        "stream_id", "seq", "ts", "state", "episode_no", "episode_mean")


def episode_stats(changes: DataFrame) -> DataFrame:
    """Per stream: closed episodes, open at end, mean of means and longest episode."""
    off = F.col("state") == F.lit("OFF")
    return (changes.groupBy("stream_id")
            .agg(F.count_if(off).alias("episodes"),
                 (F.max_by("state", "seq") == F.lit("ON")).alias("open_at_end"),
                 F.avg(F.when(off, F.col("episode_mean"))).alias("mean_of_means"),
                 F.max(F.when(off, F.col("episode_readings"))).alias("longest_readings"),
                 F.count_if(F.col("state") == F.lit("ON")).alias("_ons"))
            .where(F.col("_ons") > 0).drop("_ons"))


def pressure_episode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pressure stream: closed episodes, whether one is open, mean of means, longest."""
    return episode_stats(pressure_changes(spark, data_dir))


def route_events(changes: DataFrame, routes: dict[str, str] | None = None, value: str = "state") -> DataFrame:
    """Dispatch each event through a route table; values it does not list are ignored."""
    routes = ROUTES if routes is None else routes
    table = F.create_map(*[x for k, v in routes.items() for x in (F.lit(k), F.lit(v))])
    return (changes.withColumn("route", F.try_element_at(table, F.col(value)))
            .where(F.col("route").isNotNull()))


def pressure_event_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pressure state changes dispatched through the ON->UP, OFF->DOWN route table."""
    return route_events(pressure_changes(spark, data_dir)).select("stream_id", "seq", "state", "route")


# Reference SQL (DuckDB) over views named after the tables.

_CPU_SQL = """
WITH r AS (SELECT stream_id, seq, ts AT TIME ZONE 'UTC' AS ts, value FROM gauge_readings
           WHERE parameter = 'CPU_Load' QUALIFY row_number() OVER (PARTITION BY stream_id, seq) = 1)
"""

CPU_ALERTS_SQL = _CPU_SQL + """
SELECT stream_id, seq, ts, value AS cpu_load, 'Warning! CPU spike of ' || CAST(value AS VARCHAR) || ' detected.' AS message
FROM r WHERE value > 50 AND NOT isnan(value)
"""

CPU_OUTBOX_SQL = _CPU_SQL + """
SELECT stream_id || ':' || CAST(seq AS VARCHAR) AS idem_key,
       'Warning! CPU spike of ' || CAST(value AS VARCHAR) || ' detected.' AS text, 'sms' AS channel
FROM r WHERE value > 50 AND NOT isnan(value)
"""

CPU_HOURLY_SQL = _CPU_SQL + """
SELECT stream_id, date_trunc('hour', ts) AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE value > 50 AND NOT isnan(value)) AS alerts,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_load
FROM r GROUP BY stream_id, date_trunc('hour', ts)
"""

CPU_FIRST_IN_BATCH_SQL = _CPU_SQL + """
, b AS (SELECT stream_id, make_timestamp(epoch_us(ts) - epoch_us(ts) % 100000) AS batch_start, seq, value
        FROM r QUALIFY row_number() OVER (PARTITION BY stream_id, batch_start ORDER BY seq) = 1)
SELECT stream_id, batch_start, seq, value AS cpu_load FROM b WHERE value > 50 AND NOT isnan(value)
"""

_EPISODES_SQL = """
WITH r AS (SELECT stream_id, seq, ts AT TIME ZONE 'UTC' AS ts, value FROM gauge_readings
           WHERE parameter = 'Pressure' AND value IS NOT NULL AND NOT isnan(value)
           QUALIFY row_number() OVER (PARTITION BY stream_id, seq) = 1),
a AS (SELECT *, value > 0 AS active,
             coalesce(lag(value > 0) OVER (PARTITION BY stream_id ORDER BY seq), false) AS prev_active FROM r),
e AS (SELECT *, sum(CASE WHEN active AND NOT prev_active THEN 1 ELSE 0 END)
                  OVER (PARTITION BY stream_id ORDER BY seq ROWS UNBOUNDED PRECEDING)::INTEGER AS episode_no FROM a),
m AS (SELECT stream_id, episode_no, avg(value) AS mean, count(*) AS n FROM e WHERE prev_active
      GROUP BY stream_id, episode_no),
changes AS (
  SELECT e.stream_id, e.seq, e.ts, CASE WHEN e.active THEN 'ON' ELSE 'OFF' END AS state, e.episode_no,
         CASE WHEN NOT e.active THEN m.mean END AS episode_mean,
         CASE WHEN NOT e.active THEN m.n END AS episode_readings
  FROM e LEFT JOIN m USING (stream_id, episode_no) WHERE e.active <> e.prev_active)
"""

EPISODES_SQL = _EPISODES_SQL + "SELECT stream_id, seq, ts, state, episode_no, episode_mean FROM changes"

EPISODE_STATS_SQL = _EPISODES_SQL + """
SELECT stream_id, count(*) FILTER (WHERE state = 'OFF') AS episodes,
       arg_max(state, seq) = 'ON' AS open_at_end,
       avg(episode_mean) FILTER (WHERE state = 'OFF') AS mean_of_means,
       max(episode_readings) FILTER (WHERE state = 'OFF') AS longest_readings
FROM changes GROUP BY stream_id HAVING count(*) FILTER (WHERE state = 'ON') > 0
"""

EVENT_ROUTES_SQL = _EPISODES_SQL + """
SELECT stream_id, seq, state, CASE state WHEN 'ON' THEN 'UP' WHEN 'OFF' THEN 'DOWN' END AS route FROM changes
"""
