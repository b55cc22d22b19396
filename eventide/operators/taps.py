"""Looking at rows as they pass, on tables and on streams, without changing them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def tap(df: DataFrame, look: Callable[[pd.DataFrame], None]) -> DataFrame:
    """Call ``look`` with the passing rows, some at a time, and pass them on unchanged.

    It runs in the tasks, so it sees rows again if a task is repeated, and its own copy of whatever it refers to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            look(batch.to_pandas())
            yield batch

    return df.mapInArrow(run, df.schema)


def counted(df: DataFrame, name: str, **counts: Column) -> DataFrame:
    """Count all passing rows (``rows``) and those for which a condition holds, at no extra pass over them."""
    return df.observe(name, F.count(F.lit(1)).alias("rows"), *(F.count_if(c).alias(k) for k, c in counts.items()))


def passed(query: StreamingQuery, name: str) -> dict[str, int]:
    """What a stream has counted under a name since it started, as far as Spark still holds its progress."""
    total: dict[str, int] = {}
    for progress in query.recentProgress:
        row = progress["observedMetrics"].get(name)
        for key, value in (row.asDict() if row else {}).items():
            total[key] = total.get(key, 0) + value
    return total
