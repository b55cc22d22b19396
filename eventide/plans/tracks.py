"""GPS tracks: typed points, leg lengths, cumulative distance and the distance table.

Points are ordered by ``id`` within ``track_id`` (their minute-resolution
``time`` cannot order them).  A point without latitude or longitude is
skipped; each leg joins a kept point to the previous kept point of its
track and is measured on the WGS-84 ellipsoid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.geo import KM_PER_MILE, geodesic_km, km_to_miles
from eventide.functions.times import parse_pattern
from eventide.operators.ordered import previous_row, running, time_chunk
from eventide.sources.tables import read_table

TIME_PATTERN = "M/d/yyyy H:mm"
ID_CHUNK = 65536
FIRST_LOAD_BEFORE = "2026-03-05 12:00:00"


def track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The GPS points of all tracks."""
    return read_table(spark, data_dir, "track_points")


def typed_points(df: DataFrame) -> DataFrame:
    """Typed rows: parsed UTC time and the stream key ``device_<track_id>``."""
    return df.select("id", "track_id",
                     F.concat(F.lit("device_"), F.col("track_id").cast("string")).alias("device"),
                     "latitude", "longitude",
                     parse_pattern(F.col("time"), TIME_PATTERN).alias("point_time"))


def track_points_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed track points with parsed time and the device key."""
    return typed_points(track_points(spark, data_dir))


def legs(df: DataFrame, chunk_width: int = ID_CHUNK) -> DataFrame:
    """One row per leg: the later point ``id``, ``prev_id``, ``track_id``, ``km`` and ``miles``."""
    kept = df.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    kept = kept.select("id", "track_id", "latitude", "longitude")
    with_prev = previous_row(kept, ["track_id"], ["id"], time_chunk("id", chunk_width),
                             ["id", "latitude", "longitude"], out="p")
    leg = with_prev.where(F.col("p").isNotNull())
    km = geodesic_km(F.col("p.latitude"), F.col("p.longitude"), F.col("latitude"), F.col("longitude"))
    return (leg.select("id", F.col("p.id").alias("prev_id"), "track_id", km.alias("km"))
            .withColumn("miles", km_to_miles("km")))


def track_step_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ellipsoidal length of every leg of every track, in km and miles."""
    return legs(track_points(spark, data_dir))


def cumulative_distance(df: DataFrame, chunk_width: int = ID_CHUNK) -> DataFrame:
    """Every kept point after its track's first: previous id, leg and running total in km."""
    lg = legs(df, chunk_width)
    out = running(lg, ["track_id"], ["id"], time_chunk("id", chunk_width), {"total_km": ("sum", "km")})
    return out.select("id", "track_id", "prev_id", F.col("km").alias("step_km"), "total_km")


def track_cumulative_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point after a track's first: previous point, leg and running km."""
    return cumulative_distance(track_points(spark, data_dir))


def distance_totals(df: DataFrame, unit: str = "km") -> DataFrame:
    """Per track with two or more kept points: kept points and total distance.

    The total is an aggregate of the legs, partial per task, so it does not
    depend on how the input is split or batched.
    """
    lg = legs(df)
    col = "km" if unit == "km" else "miles"
    return (lg.groupBy("track_id")
            .agg((F.count(F.lit(1)) + 1).alias("points"), F.sum(col).alias("distance")))


def gps_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's kept points and total geodesic distance in km."""
    t = distance_totals(track_points(spark, data_dir), "km")
    return t.select("track_id", "points", F.col("distance").alias("distance_km"))


def gps_distance_replay_miles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distance table after replaying all points through miles logic over the km table.

    The replay covers every track of the stored table, so it replaces every total.
    """
    return distance_totals(track_points(spark, data_dir), "miles").select("track_id", "distance")


def change_kinds(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Mark each incoming key as an insert (new) or an update (already stored)."""
    seen = stored.select(*key).distinct().withColumn("_seen", F.lit(True))
    out = incoming.join(seen, on=key, how="left")
    return out.withColumn("kind", F.when(F.col("_seen"), F.lit("update")).otherwise(F.lit("insert"))).drop("_seen")


def _first_load(points: DataFrame) -> DataFrame:
    """The distance table as of the first load."""
    cutoff = F.to_timestamp(F.lit(FIRST_LOAD_BEFORE))
    return distance_totals(points.where(parse_pattern(F.col("time"), TIME_PATTERN) < cutoff), "km")


def replay_diff(stored: DataFrame, replayed: DataFrame, tolerance_km: float = 0.001) -> DataFrame:
    """Stored kilometre totals beside replayed totals in miles: new, lost, changed, or the same within a metre."""
    both = (stored.select("track_id", F.col("distance").alias("stored_km"))
            .join(replayed.select("track_id", F.col("distance").alias("replayed_miles")), "track_id", "full"))
    apart = F.abs(F.col("stored_km") - F.col("replayed_miles") * KM_PER_MILE)
    status = (F.when(F.col("stored_km").isNull(), "new").when(F.col("replayed_miles").isNull(), "lost")
              .when(apart <= tolerance_km, "same").otherwise("changed"))
    return both.withColumn("status", status)


def gps_track_replay_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a replay in miles would change in the stored distance table, track by track."""
    return replay_diff(_first_load(track_points(spark, data_dir)), gps_distance_replay_miles(spark, data_dir))


def distance_change_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's new total marked as an insert or an update of the stored table."""
    pts = track_points(spark, data_dir)
    stored = _first_load(pts)
    new = distance_totals(pts, "km").select("track_id", F.col("distance").alias("distance_km"))
    return change_kinds(stored, new, ["track_id"]).select("track_id", "kind", "distance_km")


def point_batches(df: DataFrame, size: int = 5, chunk_width: int = ID_CHUNK) -> DataFrame:
    """Release each track's points ``size`` at a time in id order."""
    n = running(df.select("track_id", "id"), ["track_id"], ["id"], time_chunk("id", chunk_width),
                {"_n": ("count", F.lit(1))})
    n = n.withColumn("batch_no", F.floor((F.col("_n") - 1) / F.lit(size)).cast("long"))
    return (n.groupBy("track_id", "batch_no")
            .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).cast("int").alias("points")))


def track_point_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's points released five at a time in id order."""
    return point_batches(track_points(spark, data_dir))


def track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per track: points, kept points, time span and total distance."""
    pts = track_points(spark, data_dir)
    typed = typed_points(pts)
    summary = typed.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("kept_points"),
        F.min("point_time").alias("first_time"), F.max("point_time").alias("last_time"))
    dist = distance_totals(pts, "km").select("track_id", F.col("distance").alias("distance_km"))
    return (summary.join(dist, on="track_id", how="left")
            .withColumn("distance_km", F.coalesce("distance_km", F.lit(0.0))))


# Reference SQL (DuckDB) over views named after the tables.

POINTS_TYPED_SQL = """
SELECT id, track_id, 'device_' || CAST(track_id AS VARCHAR) AS device, latitude, longitude,
       try_strptime(time, '%m/%d/%Y %H:%M') AS point_time
FROM track_points
"""

POINT_BATCHES_SQL = """
WITH n AS (SELECT track_id, id, (row_number() OVER (PARTITION BY track_id ORDER BY id) - 1) // 5 AS batch_no
           FROM track_points)
SELECT track_id, batch_no::BIGINT AS batch_no, list(id ORDER BY id) AS ids, count(*)::INTEGER AS points
FROM n GROUP BY track_id, batch_no
"""
