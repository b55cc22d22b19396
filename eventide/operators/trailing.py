"""Trailing maxima over a fixed event-time span, without a sliding frame.

A range frame ``[t - span, t]`` makes Spark re-scan the frame whenever its
lower bound moves, which is quadratic for dense keys.  Instead, time is cut
into blocks of ``span / parts``.  For a row at ``t`` in block ``b`` the span
covers

* the prefix of block ``b`` up to ``t`` (a running maximum),
* the whole blocks ``b - parts + 1 .. b - 1`` (a range frame over the small
  table of per-block maxima), and
* the suffix of block ``b - parts`` from ``t - span`` on: suffix maxima of
  that block are shifted by ``span`` into block ``b`` and looked up as of
  ``t`` with a running ``last`` over the union in descending time.

Every window over rows is partitioned by ``(key, block)``, so a dense key is
spread over as many tasks as it has blocks, and each task holds one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.times import floor_div


def trailing_max(df: DataFrame, key: str, ts: str, values: Sequence[str], span: int, prefix: str = "max_",
                 parts: int = 24) -> DataFrame:
    """Per distinct ``(key, ts)``: the greatest non-null value of each column in ``[ts - span, ts]``.

    ``ts`` is numeric (for example epoch nanoseconds); both bounds are
    inclusive and rows with equal ``ts`` are included.  Null and NaN values
    are ignored; a span without values gives null.  ``span`` must be a
    multiple of ``parts``.
    """
    if span % parts:
        raise ValueError("span must be a multiple of parts")
    width = span // parts
    clean = [F.when(~F.isnan(v), F.col(v)).alias(v) for v in values]
    base = (df.select(key, ts, *clean).groupBy(key, ts)
            .agg(*[F.max(v).alias(v) for v in values])
            .withColumn("_blk", floor_div(F.col(ts), width)))

    w_desc = (Window.partitionBy(key, "_blk").orderBy(F.col(ts).desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    suffix = base.select(key, (F.col("_blk") + parts).alias("_blk"), (F.col(ts) + F.lit(span)).alias("_at"),
                         F.lit(0).alias("_kind"),
                         *[F.max(v).over(w_desc).alias(f"_c_{v}") for v in values],
                         *[F.lit(None).cast("double").alias(v) for v in values])
    query = base.select(key, "_blk", F.col(ts).alias("_at"), F.lit(1).alias("_kind"),
                        *[F.lit(None).cast("double").alias(f"_c_{v}") for v in values],
                        *[F.col(v) for v in values])
    u = query.unionByName(suffix)
    w_look = (Window.partitionBy(key, "_blk").orderBy(F.col("_at").desc(), F.col("_kind").asc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_pre = (Window.partitionBy(key, "_blk").orderBy(F.col("_at").asc(), F.col("_kind").asc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    partial = u.select(key, "_blk", "_at", "_kind",
                       *[F.greatest(F.max(v).over(w_pre), F.last(f"_c_{v}", ignorenulls=True).over(w_look))
                         .alias(f"_p_{v}") for v in values]).where(F.col("_kind") == 1)

    out = partial
    if parts > 1:
        w_full = Window.partitionBy(key).orderBy("_blk").rangeBetween(-(parts - 1), -1)
        blocks = (base.groupBy(key, "_blk").agg(*[F.max(v).alias(v) for v in values])
                  .select(key, "_blk", *[F.max(v).over(w_full).alias(f"_f_{v}") for v in values]))
        out = partial.join(blocks, [key, "_blk"], "inner")
    cols = [F.greatest(F.col(f"_p_{v}"), F.col(f"_f_{v}")) if parts > 1 else F.col(f"_p_{v}") for v in values]
    return out.select(F.col(key), F.col("_at").alias(ts), *[c.alias(prefix + v) for c, v in zip(cols, values)])
