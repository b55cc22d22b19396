"""Order-sensitive operators that stay distributed when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to
one task.  When one device, room or camera holds a large share of all rows,
that task becomes the whole job.  The helpers here split each key into
*chunks*: ranges of the order column (an hour of timestamps, a block of
ids).  The window then runs per ``(key, chunk)``, and a small table with one
row per chunk carries what crosses a chunk boundary (the running total of
earlier chunks, the last row of the previous non-empty chunk).  That table
is joined back on ``(key, chunk)``, the same keys the window was
partitioned by, so the large side is shuffled once.

Requirements shared by all helpers:

* key columns are not null (equi-joins drop null keys);
* ``chunk`` is a Column that never decreases along the order within a key;
* the order columns are ascending and unique within a key, unless noted.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.times import floor_div

_CHUNK = "_chunk"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def time_chunk(col: str | Column, width: int) -> Column:
    """Chunk id of a numeric order column: ``floor(col / width)``."""
    c = F.col(col) if isinstance(col, str) else col
    return floor_div(c, width)


def ts_chunk(col: str | Column, width_seconds: int = 3600) -> Column:
    """Chunk id of a timestamp column, in units of ``width_seconds``."""
    c = F.col(col) if isinstance(col, str) else col
    return floor_div(F.unix_micros(c), width_seconds * 1_000_000)


_COMBINE = {
    "sum": F.sum,
    "count": F.sum,
    "max": F.max,
    "min": F.min,
    "xor": F.bit_xor,
}


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], chunk: Column,
            aggs: dict[str, tuple[str, str | Column]], inclusive: bool | Collection[str] = True) -> DataFrame:
    """Add running aggregates per key along ``order``.

    ``aggs`` maps an output column to ``(op, value)`` with ``op`` one of
    ``sum``, ``count``, ``max``, ``min`` or ``xor`` (of whole numbers, bit by
    bit).  ``inclusive=False`` gives the aggregates over the rows strictly
    before each row; a list names those that take in the row itself.  Nulls are ignored as in the SQL aggregates; a running
    ``sum``, ``max`` or ``min`` over no non-null value is null, a running
    ``count`` or ``xor`` is 0.
    """
    keys = list(keys)
    base = df.withColumn(_CHUNK, chunk)
    taking_in = (aggs if inclusive else ()) if isinstance(inclusive, bool) else inclusive
    w_local = Window.partitionBy(*keys, _CHUNK).orderBy(*_cols(order))
    local_exprs = []
    total_exprs = []
    for name, (op, value) in aggs.items():
        v = F.col(value) if isinstance(value, str) else value
        fn = F.count if op == "count" else _COMBINE[op]
        upto = Window.currentRow if name in taking_in else -1
        local_exprs.append(fn(v).over(w_local.rowsBetween(Window.unboundedPreceding, upto)).alias(f"_loc_{name}"))
        total_exprs.append(fn(v).alias(f"_tot_{name}"))
    local = base.select("*", *local_exprs)

    w_prev = (Window.partitionBy(*keys).orderBy(_CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    totals = base.groupBy(*keys, _CHUNK).agg(*total_exprs)
    offsets = totals.select(
        *keys, _CHUNK,
        *[_COMBINE[op](F.col(f"_tot_{name}")).over(w_prev).alias(f"_off_{name}")
          for name, (op, _) in aggs.items()])

    out = local.join(offsets, on=[*keys, _CHUNK], how="inner")
    finals = []
    for name, (op, _) in aggs.items():
        loc, off = F.col(f"_loc_{name}"), F.col(f"_off_{name}")
        if op == "count":
            expr = loc + F.coalesce(off, F.lit(0))
        elif op == "xor":
            expr = F.coalesce(loc, F.lit(0)).bitwiseXOR(F.coalesce(off, F.lit(0)))
        elif op == "sum":
            expr = F.when(loc.isNull() & off.isNull(), F.lit(None)).otherwise(
                F.coalesce(loc, F.lit(0)) + F.coalesce(off, F.lit(0)))
        elif op == "max":
            expr = F.greatest(loc, off)
        else:
            expr = F.least(loc, off)
        finals.append(expr.alias(name))
    drop = [_CHUNK] + [f"_loc_{n}" for n in aggs] + [f"_off_{n}" for n in aggs]
    return out.select("*", *finals).drop(*drop)


def neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], chunk: Column,
               cols: Sequence[str], before: str | None = "prev", after: str | None = "next") -> DataFrame:
    """Add ``before`` and ``after``: structs of ``cols`` from the previous and the next row of the key, or null.

    Both come out of one shuffle.  None leaves a side out.
    """
    keys, order_cols = list(keys), _cols(order)
    payload, place = F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols)
    # Per side: the neighbour in the chunk, the row at a chunk's far end, and the chunk to take that from.
    sides = {before: (F.lag, F.max_by), after: (F.lead, F.min_by)}
    sides.pop(None, None)
    rows = Window.partitionBy(*keys, _CHUNK).orderBy(*order_cols)
    chunks = Window.partitionBy(*keys).orderBy(_CHUNK)
    base = df.withColumn(_CHUNK, chunk)
    local = base.select("*", *[step(payload).over(rows).alias(f"_in_{name}") for name, (step, _) in sides.items()])
    ends = base.groupBy(*keys, _CHUNK).agg(*[end(payload, place).alias(f"_end_{name}") for name, (_, end) in sides.items()])
    across = ends.select(*keys, _CHUNK, *[step(f"_end_{name}").over(chunks).alias(f"_over_{name}")
                                          for name, (step, _) in sides.items()])
    # A struct is never null itself, so a null stands for the chunk's edge.
    return (local.join(across, on=[*keys, _CHUNK], how="inner")
            .withColumns({name: F.coalesce(f"_in_{name}", f"_over_{name}") for name in sides})
            .drop(_CHUNK, *[f"{part}_{name}" for part in ("_in", "_over") for name in sides]))


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], chunk: Column,
                 cols: Sequence[str], out: str = "prev") -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the previous row of the key, or null."""
    return neighbours(df, keys, order, chunk, cols, before=out, after=None)


def next_row(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], chunk: Column,
             cols: Sequence[str], out: str = "next") -> DataFrame:
    """Add ``out``: a struct of ``cols`` from the next row of the key, or null."""
    return neighbours(df, keys, order, chunk, cols, before=None, after=out)


def sequence_numbers(df: DataFrame, order: Sequence[str | Column], block: Column,
                     out: str = "row_no") -> DataFrame:
    """Number all rows from 0 in ``order`` without one global window.

    Rows are counted per ``block`` (a non-decreasing function of the order),
    the few block counts are prefix-summed, and each row adds its block's
    offset to its position inside the block.  ``order`` must be unique.
    """
    base = df.withColumn("_blk", block)
    counts = base.groupBy("_blk").count()
    offsets = counts.select(
        "_blk",
        F.coalesce(F.sum("count").over(
            Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_blk_off"))
    w = Window.partitionBy("_blk").orderBy(*_cols(order))
    local = base.withColumn("_pos", F.row_number().over(w))
    res = local.join(offsets, on="_blk", how="inner")
    return (res.withColumn(out, (F.col("_pos") - 1 + F.col("_blk_off")).cast("long"))
            .drop("_blk", "_pos", "_blk_off"))
