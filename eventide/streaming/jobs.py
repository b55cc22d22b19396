"""Structured Streaming jobs over file-backed topics.

Each job reads an append-only folder of Parquet files (a topic as the
reader sees it) with a declared schema, applies the same operators as the
batch plans and writes through replay-safe sinks in ``foreachBatch``.  The
checkpoint folder plays the consumer group: restarting on it resumes after
the last committed micro-batch, and a new checkpoint replays everything
(reprocessing through changed logic).

The same code runs on Kafka by swapping the source for
``spark.readStream.format("kafka")`` and decoding ``value`` with
``from_json``; that path needs the Kafka connector on the cluster.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.times import NS_PER_HOUR, floor_div, floor_timestamp, parse_event_time
from eventide.functions.text import censor_words
from eventide.operators.ordered import running
from eventide.operators.records import latest_per_key
from eventide.plans import books, cameras, chat, emails, gauges, ticks, topics
from eventide.session import pin_settings
from eventide.streaming import sinks, stateful

GAUGE_SCHEMA = "stream_id string, seq bigint, ts timestamp, parameter string, value double"
TRACK_SCHEMA = "id bigint, latitude double, longitude double, track_id int, time string"
MACHINE_SCHEMA = ("received_at timestamp, time_recorded string, machineId string, barcode string, "
                  "provider string, temperature double, load double, power double, vibration double")
TICK_LINE_SCHEMA = "line_no bigint, line string"
CHAT_SCHEMA = ("topic string, timestamp bigint, room string, role string, name string, profilePic string, "
               "profilePicColor string, draft_id string, message string")
CAMERA_SCHEMA = ("key string, timestamp bigint, vehicles double, bus double, car double, truck double, "
                 "motorcycle double")
EMAIL_SCHEMA = "ID bigint, Message string, is_spam int"
SCORED_SCHEMA = "room string, timestamp bigint, name string, label string, score double"
BOOK_SCHEMA = ("Timestamp bigint, load_no int, doc_id bigint, doc_uuid string, doc_name string, doc_descr string, "
               "doc_author string, doc_year int, embeddings array<float>")


def with_lineage(df: DataFrame, key: str, parent_topic: str, name: str) -> DataFrame:
    """Tag output records with their stream name and parent stream (``<topic>/<key>``).

    An output stream keeps its input's key, so a consumer can follow each
    record back to the stream it came from.
    """
    return df.withColumn("stream_name", F.lit(name)).withColumn(
        "parent_keys", F.array(F.concat(F.lit(parent_topic + "/"), F.col(key).cast("string"))))


def file_topic(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of an append-only Parquet folder, or of one file, with a declared schema."""
    reader = pin_settings(spark).readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(where) and files.getFileStatus(where).isFile():  # Spark watches folders only
        return reader.option("pathGlobFilter", where.getName()).parquet(where.getParent().toString())
    return reader.parquet(path)


def kafka_topic(spark: SparkSession, servers: str, topic: str, value_schema: str,
                starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """A Kafka topic as a stream of its JSON values with record metadata.

    ``startingOffsets=earliest`` under a new checkpoint replays everything the
    topic retains; a restart on the same checkpoint resumes after the last
    committed offsets.  Needs the Spark Kafka connector on the cluster.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets)
              .option("includeHeaders", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select("topic", "partition", "offset", "timestamp", F.decode("key", "UTF-8").alias("key"),
                      F.from_json(F.decode("value", "UTF-8"), value_schema).alias("v"), "headers").select(
        "topic", "partition", "offset", "timestamp", "key", "v.*", "headers")


def start(df: DataFrame, sink, checkpoint: str, available_now: bool = True, name: str | None = None,
          output_mode: str = "append") -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``sink(batch, batch_id)``."""
    w = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


# -- CPU alerts ---------------------------------------------------------------

def cpu_alerts_stream(spark: SparkSession, source: str, alerts_path: str, outbox_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Alert on every CPU reading above 50; publish alerts keyed by stream and queue the outbox.

    Readings may arrive in any order and however late.  The state holds the
    key of each alert, not of each reading, and drops redelivered ones.  Both
    outputs are written per batch id and a replayed batch is skipped, so a
    restart on the checkpoint neither repeats nor skips alerts.
    """
    readings = file_topic(spark, source, GAUGE_SCHEMA, max_files_per_trigger)
    alerts = gauges.cpu_alerts(readings.where(F.col("parameter") == F.lit(gauges.CPU))).dropDuplicates(
        ["stream_id", "seq"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        sinks.append_batch(sinks.topic_frame(batch, "stream_id"), alerts_path, batch_id)
        sinks.append_batch(gauges.alert_outbox(batch), outbox_path, batch_id)
        batch.unpersist()

    return start(alerts, sink, checkpoint, name=None)


# -- pressure episodes --------------------------------------------------------

def episode_events_stream(spark: SparkSession, source: str, states_path: str, averages_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """PressureState changes on the stream's key and PressureAverage rows on a separate output.

    Readings may arrive in any order; one that comes before its predecessors waits for them in state.
    """
    readings = file_topic(spark, source, GAUGE_SCHEMA, max_files_per_trigger)
    changes = stateful.episode_stream(readings.where(F.col("parameter") == F.lit(gauges.PRESSURE)))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        sinks.append_batch(batch.withColumn("event", F.lit("PressureState")), states_path, batch_id)
        averages = batch.where(F.col("state") == F.lit("OFF")).withColumn("event", F.lit("PressureAverage"))
        sinks.append_batch(averages, averages_path, batch_id)
        batch.unpersist()

    return start(changes, sink, checkpoint)


# -- GPS distance -------------------------------------------------------------

def distance_stream_job(spark: SparkSession, source: str, running_path: str, table_path: str, checkpoint: str,
                        unit: str = "km", logic_version: int = 0,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish the running distance per point and upsert each track's latest total.

    The distance table is versioned by ``(logic_version, batch id)``.
    Changed logic (``unit='miles'``) runs under a new checkpoint and a higher
    ``logic_version``: it replays all retained points from the earliest
    position and overwrites every total, last write winning.
    """
    pts = file_topic(spark, source, TRACK_SCHEMA, max_files_per_trigger)
    running = stateful.distance_stream(pts)
    factor = 1.0 if unit == "km" else 1 / 1.609344

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        out = batch.withColumn("distance", F.col("distance_km") * F.lit(factor)).withColumn(
            "device", F.concat(F.lit("device_"), F.col("track_id").cast("string")))
        sinks.append_batch(out, running_path, batch_id)
        latest = (out.groupBy("track_id").agg(F.max_by("distance", "id").alias("distance")))
        sinks.upsert_snapshot(latest, table_path, ["track_id"], sinks.version_number(logic_version, batch_id))
        batch.unpersist()

    return start(running, sink, checkpoint)


def distance_table(spark: SparkSession, table_path: str) -> DataFrame:
    return sinks.read_latest(spark, table_path, "track_id int, distance double")


# -- machine downsampling -----------------------------------------------------

def downsample_stream_job(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                          field: str = "temperature", max_files_per_trigger: int | None = None,
                          points_path: str | None = None, rejected_path: str | None = None) -> StreamingQuery:
    """One-minute means per machine on event time, each window emitted once when it closes.

    With ``points_path``, each closed window is also stored as a measurement
    point (``machineId`` as tag, the mean as field, millisecond time);
    points that cannot be stored go to ``rejected_path``.
    """
    raw = file_topic(spark, source, MACHINE_SCHEMA, max_files_per_trigger)
    t = raw.withColumn("event_time", parse_event_time(F.col("time_recorded")))
    t = t.where(F.col("event_time").isNotNull() & F.col(field).isNotNull() & ~F.isnan(field))
    t = t.select("machineId", "received_at", F.col(field).alias("value"),
                 F.timestamp_micros(F.unix_micros(floor_timestamp(F.col("event_time"), 60_000_000))
                                    + F.lit(60_000_000)).alias("window_end"))
    windows = stateful.downsample_stream(t)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        sinks.append_batch(batch, output_path, batch_id)
        if points_path:
            points = batch.select(
                F.lit(f"{field}_1m").alias("measurement"),
                F.create_map(F.lit("machineId"), F.col("machineId")).alias("tags"),
                F.map_filter(F.create_map(F.lit(field), F.col("value")), lambda k, v: v.isNotNull()).alias("fields"),
                F.date_trunc("millisecond", "window_end").alias("time"))
            sinks.write_points(points, points_path, rejected_path or points_path + "_rejected", batch_id)
        batch.unpersist()

    return start(windows, sink, checkpoint)


# -- game tick load -----------------------------------------------------------

def tick_load_stream(spark: SparkSession, source: str, table_path: str, quarantine_path: str, audit_path: str,
                     checkpoint: str, max_files_per_trigger: int | None = None,
                     retry_delay_seconds: float = 60.0) -> StreamingQuery:
    """Load JSON lines into the typed tick table, one atomic append per micro-batch.

    Each batch is written as its own partition, skipped on replay, so the
    table holds every valid line exactly once however often the load stops
    and restarts.  Malformed lines go to the quarantine with their reason;
    the audit records each batch's row count and time range.
    """
    lines = file_topic(spark, source, TICK_LINE_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        typed = ticks.typed_ticks(batch, keep_given_time=True)
        sinks.with_retries(lambda: sinks.append_batch(typed.drop("given_ts"), table_path, batch_id),
                           delay_seconds=retry_delay_seconds)
        sinks.append_batch(ticks.quarantine(batch), quarantine_path, batch_id)
        processed = batch.count()
        audit = typed.agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_ts"),
                          F.max("timestamp").alias("last_ts")).withColumn("messages", F.lit(processed))
        sinks.append_batch(audit, audit_path, batch_id)
        batch.unpersist()

    return start(lines, sink, checkpoint)


# -- vector collection ingest -------------------------------------------------

def vector_ingest_stream(spark: SparkSession, source: str, collection_path: str, added_path: str,
                         quarantine_path: str, checkpoint: str, dim: int = books.DIM,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Continuously ingest embedded documents into the content-keyed collection.

    Rows with a missing, wrong-length or all-zero vector are quarantined.
    Each micro-batch writes a new collection version (latest row per content
    id wins, the whole row kept as payload) and records the documents it
    added; restarting on the checkpoint never reprocesses committed input.
    """
    docs = file_topic(spark, source, BOOK_SCHEMA, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        sinks.append_batch(books.quarantine_vectors(batch, dim), quarantine_path, batch_id)
        entries = books.collection_entries(batch, dim)
        added = sinks.merge_snapshot(entries, collection_path, ["id"], ["Timestamp", "doc_uuid"], batch_id)
        sinks.append_batch(added.select("id", *books.CONTENT), added_path, batch_id)
        batch.unpersist()

    return start(docs, sink, checkpoint)


def collection_table(spark: SparkSession, collection_path: str) -> DataFrame:
    return sinks.read_latest(spark, collection_path)


# -- log shipping -------------------------------------------------------------

def ship_log_lines(lines: DataFrame, topic_path: str, batch_id: int = 0, compression: str = "gzip") -> None:
    """Publish log lines keyed by their position from 0, the value a JSON string of the line.

    The topic files are compressed (gzip by default); readers decompress
    transparently and see the same values.
    """
    records = lines.select(F.encode(F.col("line_no").cast("string"), "UTF-8").alias("key"),
                           F.encode(F.to_json(F.array(F.col("line")))
                                    .substr(F.lit(2), F.length(F.to_json(F.array(F.col("line")))) - 2),
                                    "UTF-8").alias("value"))
    sinks.append_batch(records, topic_path, batch_id, compression=compression)


def read_shipped_hosts(spark: SparkSession, topic_path: str) -> DataFrame:
    """The reading side: key as text and the host of each shipped log line."""
    recs = sinks.read_batches(spark, topic_path)
    return recs.select(F.decode("key", "UTF-8").alias("key"), topics.log_host(F.col("value")).alias("host"))


# -- chat moderation and running sentiment --------------------------------------

def moderation_stream(spark: SparkSession, source: str, words: list[str], sanitized_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Censor every message and publish it to the sanitized topic, one record per input message.

    The query is stateless and ends when its input ends (``availableNow``),
    which closes the sanitized output with it.
    """
    ev = file_topic(spark, source, CHAT_SCHEMA, max_files_per_trigger)
    clean = ev.where(F.col("topic") == F.lit("messages")).withColumn(
        "message", censor_words(F.col("message"), words))

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = with_lineage(batch.withColumn("topic", F.lit("messages-sanitized")), "room", "messages",
                           "sanitized messages")
        sinks.append_batch(out, sanitized_path, batch_id)

    return start(clean, sink, checkpoint)


def running_sentiment_stream(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish scored messages with signed sentiment and the room's running mean, whatever order they arrive in.

    A late score changes the means of all later messages of its room, so each
    micro-batch publishes a room anew from the hour of its earliest new score
    on.  Everything before that hour enters as one sum and count per room and
    hour, kept beside the scores.  ``running_sentiment_table`` gives the
    latest value of every message.
    """
    scored = chat.with_signed(file_topic(spark, source, SCORED_SCHEMA, max_files_per_trigger))
    scores_path, hours_path = output_path + "_scores", output_path + "_hours"
    hours_schema = "room string, hour bigint, total double, n bigint"

    def sink(batch: DataFrame, batch_id: int) -> None:
        hour = floor_div(F.col("timestamp"), NS_PER_HOUR)
        new = (batch.where("sentiment is not null").withColumn("hour", hour)
               .withColumn("day", floor_div(F.col("hour"), 24)))
        sinks.append_batch(new, scores_path, batch_id, partition_by=["day"])
        first_day = new.agg(F.min("day")).first()[0]
        if first_day is None:
            return
        changed = new.groupBy("room").agg(F.min("hour").alias("_from"))
        known = sinks.read_batches(spark, scores_path).where(F.col("day") >= first_day)
        rows = chat.with_signed(chat.greatest_score(
            known.join(changed, "room").where("hour >= _from"))).withColumn("hour", hour)
        rows = rows.persist()
        before = (sinks.read_latest(spark, hours_path, hours_schema, below=batch_id).join(changed, "room")
                  .where("hour < _from").groupBy("room").agg(F.sum("total").alias("_total"), F.sum("n").alias("_n")))
        sums = running(rows, ["room"], ["timestamp", "name"], F.col("hour"),
                       {"_s": ("sum", "sentiment"), "_c": ("count", "sentiment")}).join(before, "room", "left")
        mean = (F.col("_s") + F.coalesce("_total", F.lit(0.0))) / (F.col("_c") + F.coalesce("_n", F.lit(0)))
        sinks.append_batch(sums.select(*chat.MATCH_KEY, "label", "score", "sentiment",
                                       mean.alias("average_sentiment")), output_path, batch_id)
        hours = rows.groupBy("room", "hour").agg(F.sum("sentiment").alias("total"), F.count("sentiment").alias("n"))
        sinks.upsert_snapshot(hours, hours_path, ["room", "hour"], batch_id)
        rows.unpersist()

    return start(scored, sink, checkpoint)


def running_sentiment_table(spark: SparkSession, output_path: str) -> DataFrame:
    """Every scored message with its running mean as last published."""
    return latest_per_key(sinks.read_batches(spark, output_path), chat.MATCH_KEY, ["batch_id"]).drop("batch_id")


# -- spam predictions -------------------------------------------------------------

def spam_prediction_stream(spark: SparkSession, source: str, model: PipelineModel, predictions_path: str,
                           checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish a spam flag for every email, keyed by its ID, once per ID; the text is not published."""
    mails = file_topic(spark, source, EMAIL_SCHEMA, max_files_per_trigger)
    flags = emails.score_spam(mails, model)
    return start(flags, lambda b, i: sinks.append_batch(
        sinks.topic_frame(b, "ID", ["ID", "Spamflag", "TimestampInference"]), predictions_path, i), checkpoint)


# -- vehicle peaks --------------------------------------------------------------

def vehicle_peak_stream_job(spark: SparkSession, source: str, changes_path: str, high_water_path: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publish each camera's trailing 24 h maximum when it changes, keyed by camera, and its high waters."""
    counts = file_topic(spark, source, CAMERA_SCHEMA, max_files_per_trigger)
    peaks = stateful.vehicle_peak_stream(counts)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        changes = batch.where(F.col("changed")).select("key", "timestamp", "max_vehicles")
        sinks.append_batch(changes, changes_path, batch_id)
        sinks.append_batch(batch.drop("changed", "max_vehicles"), high_water_path, batch_id)
        batch.unpersist()

    return start(peaks, sink, checkpoint)


def fleet_totals_table(spark: SparkSession, high_water_path: str) -> DataFrame:
    """The totals over all cameras after each reading time, from the high waters published so far.

    They are worked out when read, so a camera that lags behind the others corrects the totals it belongs to.
    """
    published = sinks.read_batches(spark, high_water_path)
    return cameras.fleet_totals(published.select(
        "key", "timestamp", *[F.col(f"max_{c}").alias(c) for c in cameras.FLEET_CLASSES]))


# -- release batches ----------------------------------------------------------

def point_batch_stream_job(spark: SparkSession, source: str, output_path: str, checkpoint: str, size: int = 5,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Release each track's points five at a time, in id order, as soon as five have arrived."""
    pts = file_topic(spark, source, TRACK_SCHEMA, max_files_per_trigger)
    out = stateful.count_batch_stream(pts, size)
    return start(out, lambda b, i: sinks.append_batch(b, output_path, i), checkpoint)


def chat_time_batch_stream_job(spark: SparkSession, source: str, output_path: str, checkpoint: str,
                               batch_ms: int = 200, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Group each room's messages into epoch-aligned ``batch_ms`` windows.

    Every micro-batch publishes its share of each window at once.  A message
    that arrives late adds another share, and ``time_batch_table`` puts the
    shares together, so none is dropped and no window has to be kept in state.
    """
    msgs = chat.messages_of(file_topic(spark, source, CHAT_SCHEMA, max_files_per_trigger), ["messages"])
    return start(msgs, lambda b, i: sinks.append_batch(chat.time_batches(b, batch_ms * 1_000_000), output_path, i),
                  checkpoint)


def time_batch_table(spark: SparkSession, output_path: str) -> DataFrame:
    """All release batches published so far, one row each."""
    return (sinks.read_batches(spark, output_path).groupBy("room", "batch_start")
            .agg(F.sum("rows").alias("rows"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))
