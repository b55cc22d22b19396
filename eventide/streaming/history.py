"""The stored history of machine readings: the newest day in full, some days by the minute, older ones by the hour.

Each run takes in what arrived since the last one and makes days coarser as they age.  It needs no reading that an
earlier run has summarised: counts, sums and extremes of finer rows add up to those of coarser ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.scores import not_nan
from eventide.plans import machines
from eventide.session import scratch_path
from eventide.streaming import sinks

MINUTE_DAYS = 3
HISTORY = "machineId string, period_start timestamp, resolution string, readings long, total double, lowest double, highest double, day date"


def _stored(spark: SparkSession, table: str) -> DataFrame:
    """The rows of each day as last written."""
    if not sinks.committed(spark, table):
        return spark.createDataFrame([], HISTORY)
    return sinks.read_current(spark, table, ["day"], few_groups=True)


def shrink_history(readings: DataFrame, table: str, minute_days: int = MINUTE_DAYS) -> None:
    """Merge newly arrived readings into the history and make its older days coarser.

    ``readings`` may hold earlier arrivals too.  A run's batch number is the time of the last arrival it covers, in
    microseconds, so the next one knows where to go on, and a run that fails leaves the history as it was.  Only
    days with new readings, or of a new resolution, are written again.  Their former rows stay on disk, unread,
    until the owner of the table removes old batches.
    """
    spark = readings.sparkSession
    covered = max(sinks.committed(spark, table), default=None)
    if covered is not None:
        readings = readings.where(F.col("received_at") > F.timestamp_micros(F.lit(covered)))
    until = readings.agg(F.max(F.unix_micros("received_at"))).first()[0]
    if until is None:
        return
    value = not_nan(F.col("temperature"))
    new = machines.with_event_time(readings).where(F.col("event_time").isNotNull() & value.isNotNull()).select(
        "machineId", F.col("event_time").alias("period_start"), F.lit(None).cast("string").alias("resolution"),
        F.lit(1).cast("long").alias("readings"), value.alias("total"), value.alias("lowest"), value.alias("highest"),
        F.to_date("event_time").alias("day"))
    age = F.date_diff(F.to_date(F.timestamp_micros(F.lit(until))), "day")
    resolution = F.when(age <= 0, "full").when(age <= minute_days, "minute").otherwise("hour")
    rows = _stored(spark, table).unionByName(new).withColumn("now", resolution)
    changed = rows.where(~F.col("resolution").eqNullSafe(F.col("now"))).select("day").distinct()
    period = (F.when(F.col("now") == "full", F.col("period_start")).when(F.col("now") == "minute", F.date_trunc("minute", "period_start"))
              .otherwise(F.date_trunc("hour", "period_start")))
    merged = rows.join(F.broadcast(changed), "day", "left_semi").groupBy("machineId", period.alias("period_start"), F.col("now").alias("resolution"), "day").agg(
        F.sum("readings").alias("readings"), F.sum("total").alias("total"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    sinks.append_batch(merged, table, until, partition_by=["day"])


def machine_history(spark: SparkSession, table: str) -> DataFrame:
    """The history as it stands: one row per machine and period, with the mean and the extremes of its readings."""
    return _stored(spark, table).select(
        "machineId", "period_start", "resolution", "readings", (F.col("total") / F.col("readings")).alias("mean_temperature"),
        F.col("lowest").alias("min_temperature"), F.col("highest").alias("max_temperature"))


def machine_history_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shrunken history of machine temperatures after two runs: one for the backlog, one for the newest day."""
    readings = machines.machine_readings(spark, data_dir)
    table = scratch_path(spark, "history")
    newest = readings.select(F.date_trunc("day", F.max("received_at"))).first()[0]
    shrink_history(readings.where(F.col("received_at") < newest), table)
    shrink_history(readings, table)
    return machine_history(spark, table)


# Reference SQL (DuckDB) over views named after the tables.

HISTORY_TIERS_SQL = f"""
WITH t AS ({machines.TIME_NORMALIZE_SQL}),
     r AS (SELECT m.machineId, t.event_time, m.temperature,
                  date_diff('day', CAST(t.event_time AS DATE), (SELECT CAST(max(received_at) AS DATE) FROM machine_readings)) AS age
           FROM machine_readings m JOIN t USING (received_at)
           WHERE t.event_time IS NOT NULL AND m.temperature IS NOT NULL AND NOT isnan(m.temperature))
SELECT machineId,
       CASE WHEN age <= 0 THEN event_time WHEN age <= 3 THEN date_trunc('minute', event_time) ELSE date_trunc('hour', event_time) END AS period_start,
       CASE WHEN age <= 0 THEN 'full' WHEN age <= 3 THEN 'minute' ELSE 'hour' END AS resolution,
       count(*) AS readings, avg(temperature) AS mean_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM r GROUP BY ALL
"""
