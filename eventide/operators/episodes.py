"""Threshold state changes and episode means.

A stream starts OFF, turns ON at the first reading above the threshold and
OFF at the next reading at or below it.  So the state after a reading is
just ``value > threshold``, and a change is a reading whose state differs
from the previous reading's.  An episode's mean covers the readings *after*
its ON reading up to and including its OFF reading: exactly the readings
whose previous reading was ON.  Episodes still open at the end emit only
their ON row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ordered import previous_row, running, time_chunk


def episode_changes(df: DataFrame, key: str, order: str, value: str, threshold: float = 0.0,
                    chunk_width: int = 65536) -> DataFrame:
    """State-change rows with ``state``, ``episode_no`` and, on OFF rows, ``episode_mean``.

    Null and NaN readings are skipped entirely.  ``order`` must be unique
    within ``key``; ``chunk_width`` is the span of ``order`` handled by one
    window partition, which keeps a hot stream spread over many tasks.
    ``episode_readings`` holds the number of readings averaged.
    """
    chunk = time_chunk(order, chunk_width)
    r = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    r = r.withColumn("_active", F.col(value) > F.lit(threshold))
    r = previous_row(r, [key], [order], chunk, ["_active"], out="_prev")
    r = r.withColumn("_prev_active", F.coalesce(F.col("_prev._active"), F.lit(False))).drop("_prev")
    r = r.withColumn("_on", (F.col("_active") & ~F.col("_prev_active")).cast("int"))
    r = running(r, [key], [order], chunk, {"episode_no": ("sum", "_on")})
    r = r.withColumn("episode_no", F.col("episode_no").cast("int"))

    inside = (r.where(F.col("_prev_active"))
              .groupBy(key, "episode_no")
              .agg(F.avg(value).alias("_mean"), F.count(F.lit(1)).alias("_n")))
    changes = r.where(F.col("_active") != F.col("_prev_active")).withColumn(
        "state", F.when(F.col("_active"), F.lit("ON")).otherwise(F.lit("OFF")))
    out = changes.join(inside, on=[key, "episode_no"], how="left")
    off = F.col("state") == F.lit("OFF")
    return (out.withColumn("episode_mean", F.when(off, F.col("_mean")))
            .withColumn("episode_readings", F.when(off, F.col("_n")))
            .drop("_active", "_prev_active", "_on", "_mean", "_n"))
