"""Game telemetry: JSON Lines into a typed tick table, quarantine and audits.

Each ``game_ticks`` line should hold one JSON object.  Lines that are not
valid JSON, or valid JSON of another kind, are quarantined with a reason;
the rest are typed by name against the declared tick schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import jsonx
from eventide.functions.times import parse_pattern
from eventide.operators.ordered import sequence_numbers, time_chunk
from eventide.sources.tables import read_table

TICK_FIELDS = [
    ("timestamp", "timestamp"), ("tick", "int"), ("inventory", "string"), ("accuracy_penalty", "float"),
    ("zoom_lvl", "string"), ("is_bomb_planted", "boolean"), ("ping", "int"), ("health", "int"),
    ("has_defuser", "boolean"), ("has_helmet", "boolean"), ("flash_duration", "int"),
    ("last_place_name", "string"), ("which_bomb_zone", "int"), ("armor_value", "int"),
    ("current_equip_value", "int"), ("team_name", "string"), ("team_clan_name", "string"),
    ("game_time", "float"), ("pitch", "float"), ("yaw", "float"), ("X", "float"), ("Y", "float"),
    ("Z", "float"), ("steamid", "string"), ("name", "string"), ("round", "int"),
]
TICK_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
AUDIT_CHUNK = 1000
LINE_BLOCK = 1 << 20
# The JSON is read with the timestamp as text; it is parsed separately so a
# missing value can take the load time.
_READ_SCHEMA = ", ".join(f"`{n}` {'string' if n == 'timestamp' else t}" for n, t in TICK_FIELDS)


def game_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game telemetry JSON lines."""
    return read_table(spark, data_dir, "game_ticks")


def classify_lines(df: DataFrame) -> DataFrame:
    """Add ``reason``: null for a JSON object, 'not_json' or 'not_object' otherwise."""
    line = F.col("line")
    reason = F.when(jsonx.parse(line).isNull(), F.lit("not_json")).when(~jsonx.is_object(line), F.lit("not_object"))
    return df.withColumn("reason", reason)


def quarantine(df: DataFrame) -> DataFrame:
    return classify_lines(df).where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def game_ticks_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry lines the load rejects, with the reason."""
    return quarantine(game_ticks(spark, data_dir))


def typed_ticks(df: DataFrame, load_time: F.Column | None = None, keep_given_time: bool = False) -> DataFrame:
    """Typed tick rows of the valid lines; an absent or null timestamp takes the load time."""
    load_time = F.current_timestamp() if load_time is None else load_time
    ok = classify_lines(df).where(F.col("reason").isNull())
    parsed = ok.select("line_no", F.from_json("line", _READ_SCHEMA).alias("j"))
    given = parse_pattern(F.col("j.timestamp"), TICK_TIME_PATTERN)
    cols = [F.col("line_no"), F.coalesce(given, load_time).alias("timestamp")]
    cols += [F.col(f"j.{n}").alias(n) for n, _ in TICK_FIELDS if n != "timestamp"]
    if keep_given_time:
        cols.append(given.alias("given_ts"))
    return parsed.select(*cols)


def game_tick_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed tick table: every valid JSON line typed by name, missing times set to load time."""
    return typed_ticks(game_ticks(spark, data_dir))


def chunk_audit(ticks: DataFrame, size: int = AUDIT_CHUNK) -> DataFrame:
    """Per chunk of ``size`` loaded rows in line order: count and earliest/latest given time."""
    n = sequence_numbers(ticks.select("line_no", "given_ts"), ["line_no"], time_chunk("line_no", LINE_BLOCK))
    n = n.withColumn("chunk_id", F.floor(F.col("row_no") / F.lit(size)).cast("long"))
    return n.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("rows"), F.min("given_ts").alias("first_ts"),
                                     F.max("given_ts").alias("last_ts"))


def tick_chunk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chunk of 1,000 loaded rows: count and earliest and latest given time."""
    return chunk_audit(typed_ticks(game_ticks(spark, data_dir), keep_given_time=True))


def player_round_summary(ticks: DataFrame) -> DataFrame:
    fields = [n for n, _ in TICK_FIELDS]
    t = ticks.dropDuplicates(fields).where(F.col("steamid").isNotNull() & F.col("round").isNotNull())
    place = F.col("last_place_name")
    return t.groupBy("steamid", "round").agg(
        F.count_distinct("tick").alias("ticks"), F.min("health").alias("min_health"),
        F.max("ping").alias("max_ping"), F.avg("ping").alias("mean_ping"),
        F.min_by(place, F.when(place.isNotNull() & F.col("tick").isNotNull(), F.struct((-F.col("tick")).alias("t"), place.alias("p"))))
        .alias("last_place"))


def tick_player_round_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player and round: distinct ticks, health, ping and last place."""
    return player_round_summary(typed_ticks(game_ticks(spark, data_dir)))


# Reference SQL (DuckDB) over views named after the tables.

QUARANTINE_SQL = """
SELECT line_no, line, CASE WHEN NOT json_valid(line) OR line IS NULL THEN 'not_json' ELSE 'not_object' END AS reason
FROM game_ticks WHERE line IS NULL OR NOT json_valid(line) OR json_type(line) <> 'OBJECT'
"""

_VALID_SQL = """
WITH v AS (SELECT line_no, line FROM game_ticks WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
t AS (SELECT line_no, try_strptime(json_extract_string(line, '$.timestamp'), '%Y-%m-%d %H:%M:%S.%g') AS ts,
             json_extract_string(line, '$.steamid') AS steamid,
             TRY_CAST(json_extract(line, '$.round') AS INTEGER) AS round,
             TRY_CAST(json_extract(line, '$.tick') AS INTEGER) AS tick,
             TRY_CAST(json_extract(line, '$.health') AS INTEGER) AS health,
             TRY_CAST(json_extract(line, '$.ping') AS INTEGER) AS ping,
             json_extract_string(line, '$.last_place_name') AS last_place_name
      FROM v)
"""

CHUNK_AUDIT_SQL = _VALID_SQL + """
SELECT (row_number() OVER (ORDER BY line_no) - 1) // 1000 AS chunk_id, ts FROM t
"""
CHUNK_AUDIT_SQL = f"""
WITH a AS ({CHUNK_AUDIT_SQL})
SELECT chunk_id, count(*) AS rows, min(ts) AS first_ts, max(ts) AS last_ts FROM a GROUP BY chunk_id
"""
