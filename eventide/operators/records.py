"""Record-level operators: upsert, latest per key, schema conforming, packing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def upsert(existing: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Insert new keys and overwrite existing ones; the update wins.

    Expressed as an anti-join plus a union so it works on any table format
    (a new snapshot is written, the old one is never overwritten in place).
    ``updates`` must hold at most one row per key.
    """
    keep = existing.join(updates.select(*key), on=list(key), how="left_anti")
    return keep.unionByName(updates, allowMissingColumns=True)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """The row with the greatest ``order`` per key, as a partial aggregate."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rest = [c for c in df.columns if c not in key]
    best = df.groupBy(*key).agg(F.max_by(F.struct(*rest), F.struct(*order_cols)).alias("_r"))
    return best.select(*key, *[F.col(f"_r.{c}").alias(c) for c in rest])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name and type; a missing column is null.

    A column present in ``df`` but not declared is an error, as the sink
    would not know where to store it.
    """
    declared = {f.name for f in schema.fields}
    unknown = [c for c in df.columns if c not in declared]
    if unknown:
        raise ValueError(f"columns not in the declared schema: {unknown}")
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def pack_columns(df: DataFrame, group: Sequence[str], index: str, columns: Sequence[str]) -> DataFrame:
    """Pack each group's rows into one ``{column: {index: value}}`` JSON message.

    Groups must be small and bounded (a chunk of n rows).  The index becomes
    the member key as a decimal string; null values stay JSON nulls.
    """
    members = [F.map_from_entries(F.collect_list(F.struct(F.col(index).cast("string"), F.col(c)))).alias(c)
               for c in columns]
    packed = df.groupBy(*group).agg(F.count(F.lit(1)).cast("int").alias("rows"), *members)
    msg = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return packed.select(*group, "rows", msg.alias("message"))


def unpack_columns(df: DataFrame, message: str, schema: StructType, index: str,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Inverse of ``pack_columns``: one row per member key of the first column's map.

    ``schema`` gives each column's value type; the maps are parsed with
    ``from_json`` to ``map<string, type>``.
    """
    from pyspark.sql.types import MapType, StringType, StructField

    map_schema = StructType([StructField(f.name, MapType(StringType(), f.dataType)) for f in schema.fields])
    parsed = df.select(*carry, F.from_json(F.col(message), map_schema).alias("_m"))
    first = schema.fields[0].name
    rows = parsed.select(*carry, "_m", F.explode(F.map_keys(F.col(f"_m.{first}"))).alias("_k"))
    return rows.select(*carry, F.col("_k").cast("long").alias(index),
                       *[F.try_element_at(F.col(f"_m.{f.name}"), F.col("_k")).alias(f.name) for f in schema.fields])


def pack_packets(df: DataFrame, group: Sequence[str], ts: str, order: Sequence[str],
                 string_cols: Sequence[str]) -> DataFrame:
    """Parallel-array packets: sorted ``timestamps`` and a map of aligned string arrays."""
    entries = F.array_sort(F.collect_list(F.struct(F.col(ts), *[F.col(c) for c in order],
                                                   *[F.col(c).alias(f"_v_{c}") for c in string_cols])))
    packed = df.groupBy(*group).agg(entries.alias("_e"))
    def field(name: str):
        return lambda e: e[f"_v_{name}"]

    values = F.create_map(*[x for c in string_cols for x in (F.lit(c), F.transform("_e", field(c)))])
    return packed.select(*group, F.transform("_e", lambda e: e[ts]).alias("timestamps"),
                         values.alias("stringValues"))


def unpack_packets(df: DataFrame, carry: Sequence[str], ts_out: str, string_cols: Sequence[str]) -> DataFrame:
    """One row per timestamp entry; the entry's position picks each array's element."""
    exploded = df.select(*carry, "stringValues", F.posexplode("timestamps").alias("_pos", ts_out))
    idx = F.col("_pos") + 1
    return exploded.select(
        *carry, ts_out,
        *[F.try_element_at(F.try_element_at(F.col("stringValues"), F.lit(c)), idx).alias(c) for c in string_cols])
