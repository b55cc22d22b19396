"""Reading the named tables of a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Reads go through ``spark.read.parquet`` so column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventide.session import pin_settings


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` under the library's session settings."""
    pin_settings(spark)
    return spark.read.parquet(table_path(data_dir, name))
