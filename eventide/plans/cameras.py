"""Traffic cameras: trailing 24-hour maxima, change events, high water and fleet totals.

``camera_counts`` has one row per camera frame with vehicle counts per
class; ``timestamp`` is epoch nanoseconds.  Windows run on event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.scores import not_nan
from eventide.functions.times import NS_PER_DAY, NS_PER_HOUR, NS_PER_MINUTE, floor_ns, ns_to_timestamp
from eventide.operators.ordered import previous_row, running, time_chunk
from eventide.operators.trailing import trailing_max
from eventide.sources.tables import read_table

CLASSES = ["vehicles", "bus", "car", "truck", "motorcycle"]
FLEET_CLASSES = {"bus": "buses", "car": "cars", "truck": "trucks", "motorcycle": "motorbikes"}


def camera_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-frame vehicle counts of all traffic cameras."""
    return read_table(spark, data_dir, "camera_counts")


def _floor0(c: F.Column) -> F.Column:
    return F.greatest(F.lit(0.0), F.coalesce(c, F.lit(0.0)))


def trailing_maxima(df: DataFrame, span_ns: int = NS_PER_DAY) -> DataFrame:
    """Per distinct (camera, timestamp): trailing maximum of every class, never below 0."""
    tm = trailing_max(df, "key", "timestamp", CLASSES, span_ns)
    return tm.select("key", "timestamp", *[_floor0(F.col(f"max_{c}")).alias(f"max_{c}") for c in CLASSES])


def camera_trailing_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera and reading time, the trailing 24-hour maximum of every vehicle class."""
    return trailing_maxima(camera_counts(spark, data_dir))


def emit_on_change(df: DataFrame, key: str, order: str, value: str, chunk: F.Column,
                   initial: float = 0.0) -> DataFrame:
    """Rows whose value differs from the key's previous row; the value before the first row is ``initial``."""
    p = previous_row(df, [key], [order], chunk, [value], out="_p")
    before = F.coalesce(F.col(f"_p.{value}"), F.lit(initial))
    return p.where(F.col(value) != before).drop("_p")


def vehicle_peaks(df: DataFrame, span_ns: int = NS_PER_DAY) -> DataFrame:
    tm = trailing_maxima(df, span_ns).select("key", "timestamp", "max_vehicles")
    return emit_on_change(tm, "key", "timestamp", "max_vehicles", time_chunk("timestamp", NS_PER_HOUR))


def vehicle_peak_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each camera's trailing 24-hour vehicle maximum, one row whenever it changes."""
    return vehicle_peaks(camera_counts(spark, data_dir))


def high_water(df: DataFrame) -> DataFrame:
    """Each camera's all-time highest count per class (the highest trailing maximum), at least 0."""
    return df.groupBy("key").agg(
        *[_floor0(F.max(F.when(~F.isnan(c), F.col(c)))).alias(f"max_{c}") for c in CLASSES])


def camera_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each camera's all-time highest trailing maximum per vehicle class."""
    return high_water(camera_counts(spark, data_dir))


def peak_history(df: DataFrame, chunk_ns: int = NS_PER_HOUR) -> DataFrame:
    """Every time at which a camera's all-time high of a class rises, with the high before and from then on."""
    at = df.groupBy("key", "timestamp").agg(*[_floor0(F.max(F.when(~F.isnan(c), F.col(c)))).alias(c) for c in CLASSES])
    before = running(at, ["key"], ["timestamp"], time_chunk("timestamp", chunk_ns),
                     {f"previous_{c}": ("max", c) for c in CLASSES}, inclusive=False)
    classes = F.explode(F.array(*[F.struct(F.lit(c).alias("vehicle_class"), _floor0(F.col(f"previous_{c}")).alias("previous_peak"),
                                           F.col(c).alias("peak")) for c in CLASSES]))
    return before.select("key", "timestamp", classes.alias("c")).where("c.peak > c.previous_peak").select("key", "timestamp", "c.*")


def camera_peak_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each camera's all-time high of each vehicle class rose, and by how much."""
    return peak_history(camera_counts(spark, data_dir))


def fleet_totals(df: DataFrame, camera_chunk_ns: int = NS_PER_HOUR, time_chunk_ns: int = NS_PER_MINUTE) -> DataFrame:
    """After each distinct timestamp, the sum over cameras of each class's high water.

    Per camera, the high water is a running maximum (chunked by hour); its
    increments are summed per timestamp and prefix-summed over all cameras'
    time in minute chunks, so neither a hot camera nor the global time order
    lands in one task.
    """
    classes = list(FLEET_CLASSES)
    per_ts = (df.groupBy("key", "timestamp")
              .agg(*[F.max(F.when(~F.isnan(c), F.col(c))).alias(c) for c in classes]))
    chunk = time_chunk("timestamp", camera_chunk_ns)
    hw = running(per_ts, ["key"], ["timestamp"], chunk, {f"_{when}_{c}": ("max", c) for when in ("hw", "pv") for c in classes},
                 inclusive=[f"_hw_{c}" for c in classes])
    inc = hw.select("timestamp", *[(_floor0(F.col(f"_hw_{c}")) - _floor0(F.col(f"_pv_{c}"))).alias(c)
                                   for c in classes])
    per_time = inc.groupBy("timestamp").agg(*[F.sum(c).alias(c) for c in classes])
    total = running(per_time.withColumn("_all", F.lit(0)), ["_all"], ["timestamp"],
                    time_chunk("timestamp", time_chunk_ns),
                    {f"_t_{c}": ("sum", c) for c in classes})
    cols = {c: F.col(f"_t_{c}") for c in classes}
    combined = cols["bus"] + cols["car"] + cols["truck"] + cols["motorcycle"]
    return total.select(
        "timestamp",
        combined.alias("combined_max_vehicles_for_all_cameras"),
        *[cols[c].alias(f"combined_max_{FLEET_CLASSES[c]}_for_all_cameras") for c in classes])


def camera_fleet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """After every reading time, the per-class high waters summed over all cameras."""
    return fleet_totals(camera_counts(spark, data_dir))


def hourly_traffic(df: DataFrame) -> DataFrame:
    """Each camera's mean traffic per hour beside what was usual at that hour of day on earlier dates.

    Hours run from a camera's first frame to the latest of any camera, so a dead camera shows as hours without
    frames.  Equal frames count once.  Only whole hours are put in order, never single frames.
    """
    hour = ns_to_timestamp(floor_ns(F.col("timestamp"), NS_PER_HOUR)).alias("hour_start")
    seen = df.distinct().groupBy("key", hour).agg(F.count("*").alias("frames"), F.avg(not_nan(F.col("vehicles"))).alias("traffic"))
    latest = df.select(ns_to_timestamp(floor_ns(F.max("timestamp"), NS_PER_HOUR))).scalar()
    first = df.groupBy("key").agg(ns_to_timestamp(floor_ns(F.min("timestamp"), NS_PER_HOUR)).alias("first"))
    hours = first.select("key", F.explode(F.sequence("first", latest, F.expr("interval 1 hour"))).alias("hour_start"))
    earlier = Window.partitionBy("key", F.hour("hour_start")).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    return hours.join(seen, ["key", "hour_start"], "left").select(
        "key", "hour_start", F.coalesce("frames", F.lit(0)).alias("frames"), "traffic", F.avg("traffic").over(earlier).alias("usual")
    ).withColumn("ratio", F.try_divide("traffic", "usual"))


def camera_unusual_traffic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every camera's hourly traffic against its usual traffic, to find jams and dead cameras."""
    return hourly_traffic(camera_counts(spark, data_dir))


# Reference SQL (DuckDB) over views named after the tables.

TRAILING_MAX_SQL = """
WITH d AS (SELECT key, timestamp,
                  max(CASE WHEN isnan(vehicles) THEN NULL ELSE vehicles END) AS vehicles,
                  max(CASE WHEN isnan(bus) THEN NULL ELSE bus END) AS bus,
                  max(CASE WHEN isnan(car) THEN NULL ELSE car END) AS car,
                  max(CASE WHEN isnan(truck) THEN NULL ELSE truck END) AS truck,
                  max(CASE WHEN isnan(motorcycle) THEN NULL ELSE motorcycle END) AS motorcycle
           FROM camera_counts GROUP BY key, timestamp)
SELECT key, timestamp,
       greatest(0.0, coalesce(max(vehicles) OVER w, 0.0)) AS max_vehicles,
       greatest(0.0, coalesce(max(bus) OVER w, 0.0)) AS max_bus,
       greatest(0.0, coalesce(max(car) OVER w, 0.0)) AS max_car,
       greatest(0.0, coalesce(max(truck) OVER w, 0.0)) AS max_truck,
       greatest(0.0, coalesce(max(motorcycle) OVER w, 0.0)) AS max_motorcycle
FROM d
WINDOW w AS (PARTITION BY key ORDER BY timestamp RANGE BETWEEN 86400000000000 PRECEDING AND CURRENT ROW)
"""

VEHICLE_PEAKS_SQL = f"""
WITH t AS ({TRAILING_MAX_SQL}),
c AS (SELECT key, timestamp, max_vehicles,
             coalesce(lag(max_vehicles) OVER (PARTITION BY key ORDER BY timestamp), 0.0) AS before FROM t)
SELECT key, timestamp, max_vehicles FROM c WHERE max_vehicles <> before
"""

HIGH_WATER_SQL = """
SELECT key,
       greatest(0.0, coalesce(max(vehicles) FILTER (WHERE NOT isnan(vehicles)), 0.0)) AS max_vehicles,
       greatest(0.0, coalesce(max(bus) FILTER (WHERE NOT isnan(bus)), 0.0)) AS max_bus,
       greatest(0.0, coalesce(max(car) FILTER (WHERE NOT isnan(car)), 0.0)) AS max_car,
       greatest(0.0, coalesce(max(truck) FILTER (WHERE NOT isnan(truck)), 0.0)) AS max_truck,
       greatest(0.0, coalesce(max(motorcycle) FILTER (WHERE NOT isnan(motorcycle)), 0.0)) AS max_motorcycle
FROM camera_counts GROUP BY key
"""

FLEET_TOTALS_SQL = """
WITH d AS (SELECT key, timestamp,
                  max(CASE WHEN isnan(bus) THEN NULL ELSE bus END) AS bus,
                  max(CASE WHEN isnan(car) THEN NULL ELSE car END) AS car,
                  max(CASE WHEN isnan(truck) THEN NULL ELSE truck END) AS truck,
                  max(CASE WHEN isnan(motorcycle) THEN NULL ELSE motorcycle END) AS motorcycle
           FROM camera_counts GROUP BY key, timestamp),
hw AS (SELECT key, timestamp,
              greatest(0.0, coalesce(max(bus) OVER w, 0.0)) AS bus,
              greatest(0.0, coalesce(max(car) OVER w, 0.0)) AS car,
              greatest(0.0, coalesce(max(truck) OVER w, 0.0)) AS truck,
              greatest(0.0, coalesce(max(motorcycle) OVER w, 0.0)) AS motorcycle
       FROM d WINDOW w AS (PARTITION BY key ORDER BY timestamp ROWS UNBOUNDED PRECEDING)),
times AS (SELECT DISTINCT timestamp FROM camera_counts),
cams AS (SELECT DISTINCT key FROM camera_counts),
grid AS (SELECT t.timestamp, c.key FROM times t, cams c),
hw_at AS (SELECT g.timestamp, coalesce(h.bus, 0.0) AS bus, coalesce(h.car, 0.0) AS car,
                coalesce(h.truck, 0.0) AS truck, coalesce(h.motorcycle, 0.0) AS motorcycle
         FROM grid g ASOF LEFT JOIN hw h ON g.key = h.key AND g.timestamp >= h.timestamp),
s AS (SELECT timestamp, sum(bus) AS b, sum(car) AS c, sum(truck) AS t, sum(motorcycle) AS m
      FROM hw_at GROUP BY timestamp)
SELECT timestamp, b + c + t + m AS combined_max_vehicles_for_all_cameras,
       b AS combined_max_buses_for_all_cameras, c AS combined_max_cars_for_all_cameras,
       t AS combined_max_trucks_for_all_cameras, m AS combined_max_motorbikes_for_all_cameras
FROM s
"""

PEAK_HISTORY_SQL = """
WITH l AS (UNPIVOT (SELECT key, timestamp, vehicles, bus, car, truck, motorcycle FROM camera_counts)
           ON vehicles, bus, car, truck, motorcycle INTO NAME vehicle_class VALUE n),
a AS (SELECT key, timestamp, vehicle_class, max(n) AS n FROM l WHERE NOT isnan(n) GROUP BY ALL),
h AS (SELECT *, greatest(0, coalesce(max(n) OVER (PARTITION BY key, vehicle_class ORDER BY timestamp
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS previous_peak FROM a)
SELECT key, timestamp, vehicle_class, previous_peak, n AS peak FROM h WHERE n > previous_peak
"""

HOURLY_TRAFFIC_SQL = """
WITH seen AS (SELECT key, make_timestamp(timestamp // 3600000000000 * 3600000000) AS hour_start, count(*) AS frames,
                     avg(CASE WHEN isnan(vehicles) THEN NULL ELSE vehicles END) AS traffic
              FROM (SELECT DISTINCT * FROM camera_counts) GROUP BY ALL),
     hours AS (SELECT key, unnest(generate_series(min(hour_start), (SELECT max(hour_start) FROM seen), INTERVAL 1 HOUR)) AS hour_start
               FROM seen GROUP BY key),
     compared AS (SELECT key, hour_start, coalesce(frames, 0) AS frames, traffic,
                         (SELECT avg(e.traffic) FROM seen e WHERE e.key = h.key AND e.hour_start < h.hour_start
                                                             AND hour(e.hour_start) = hour(h.hour_start)) AS usual
                  FROM hours h LEFT JOIN seen USING (key, hour_start))
SELECT *, traffic / nullif(usual, 0) AS ratio FROM compared
"""
