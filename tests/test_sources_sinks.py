"""Poller, nested readings, vector collection stream and compressed log shipping."""

import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import books, machines
from eventide.sources.poll import IncrementalPoller, read_cursor
from eventide.streaming import jobs, sinks

from .reference import spark_rows


def test_poller_fetches_every_row_once_and_retries_without_moving(spark, sf0001, tmp_path):
    base = machines.with_event_time(machines.machine_readings(spark, sf0001)).where(F.col("event_time").isNotNull())
    base = base.select("received_at", "machineId", "event_time").cache()
    out, cursor = str(tmp_path / "polled"), str(tmp_path / "cursor")
    calls = {"n": 0}

    def flaky():
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("made-up transient read failure for the test")
        return base

    poller = IncrementalPoller(spark, flaky, "event_time", "2026-03-02T00:00:00", 6 * 3600, out, cursor,
                               retries=2, retry_delay_seconds=0)
    last = base.agg(F.max("event_time")).first()[0]
    polls = poller.poll_until((last + __import__("datetime").timedelta(seconds=1)).isoformat())
    assert polls >= 2 and read_cursor(spark, cursor)["poll_no"] == polls - 1
    got = sinks.read_batches(spark, out)
    assert got.count() == base.count()
    assert got.select("received_at").distinct().count() == base.count()
    want = machines.poll_numbers(machines.machine_readings(spark, sf0001), interval_seconds=6 * 3600)
    assert spark_rows(got.select("received_at", F.col("batch_id").alias("poll_no")))[1] == \
        spark_rows(want.select("received_at", "poll_no"))[1]


def test_flatten_nested_readings(spark):
    # Invented nested machine reading for the test.
    rows = [({"machineID": "m1", "barcode": "b", "provider": "p"},
             [{"temperature": 20.5}, {"load": 3.0}, {"power": 1.0}, {"vibration": 0.2}]),
            ({"machineID": "m2", "barcode": None, "provider": "p"}, [{"temperature": 1.0}])]
    df = spark.createDataFrame(rows, "metadata struct<machineID:string,barcode:string,provider:string>, "
                                     "data array<map<string,double>>")
    got = sorted(map(tuple, machines.flatten_readings(df).collect()))
    assert got == [("m1", "b", "p", 20.5, 3.0, 1.0, 0.2), ("m2", None, "p", 1.0, None, None, None)]


def test_vector_stream_two_loads(spark, sf001, tmp_path):
    docs = books.book_docs(spark, sf001)
    src = str(tmp_path / "docs")
    coll, added, quar, ckpt = (str(tmp_path / n) for n in ("coll", "added", "quar", "ckpt"))
    docs.where("load_no = 1").coalesce(1).write.parquet(src)
    jobs.vector_ingest_stream(spark, src, coll, added, quar, ckpt).awaitTermination()
    first_added = sinks.read_batches(spark, added).count()
    docs.where("load_no = 2").coalesce(1).write.mode("append").parquet(src)
    jobs.vector_ingest_stream(spark, src, coll, added, quar, ckpt).awaitTermination()
    table = jobs.collection_table(spark, coll)
    want = books.vector_ingest_job(spark, sf001)
    cols = ["id", "doc_name", "doc_descr", "doc_author", "doc_year", "vector"]
    assert spark_rows(table.select(*cols))[1] == spark_rows(want.select(*cols))[1]
    second = sinks.read_batches(spark, added).where(F.col("batch_id") == 1).select(*books.CONTENT)
    assert spark_rows(second)[1] == spark_rows(books.vector_incremental_ingest(spark, sf001))[1]
    assert first_added == books.collection(docs.where("load_no = 1")).count()
    with pytest.raises(ValueError):
        sinks.upsert_vectors(table.withColumn("vector", F.slice("vector", 1, 47)), str(tmp_path / "v"), 0, 48)


def test_feed_outbox_delivery(spark, sf001):
    from eventide.plans import topics

    outbox = topics.feed_outbox(topics.topic_records(spark, sf001))
    def post(url, body):
        # The sender runs inside the tasks; its answer is the only thing that comes back.
        return 200 if url == "http://hook.invalid" and set(body) == {"text"} and body["text"] else 400

    sent = sinks.deliver(outbox.select("idem_key", "text"), sinks.webhook_sender(post, "http://hook.invalid"))
    rows = sent.collect()
    assert len(rows) == outbox.count() == outbox.select("idem_key").distinct().count()
    assert all(r.status == "200" for r in rows)


def test_downsample_stream_writes_points(spark, sf0001, tmp_path):
    raw = machines.machine_readings(spark, sf0001)
    src = str(tmp_path / "readings")
    raw.coalesce(1).write.parquet(src)
    out, pts = str(tmp_path / "out"), str(tmp_path / "points")
    jobs.downsample_stream_job(spark, src, out, str(tmp_path / "ckpt"), points_path=pts).awaitTermination()
    windows = sinks.read_batches(spark, out)
    stored = sinks.read_batches(spark, pts)
    assert stored.count() == windows.count() > 0
    assert stored.where(F.col("measurement") != "temperature_1m").count() == 0


def test_hashed_embedding_search_finds_its_own_text(spark, sf001):
    from eventide.operators.inference import hashed_embedding

    docs = books.book_docs(spark, sf001).where("load_no = 1").drop("embeddings")
    embedded = hashed_embedding(docs, F.col("doc_descr"), 48)
    coll = books.collection(embedded)
    target = coll.orderBy("id").first()
    top = books.search_text(coll, target.doc_descr, 10).collect()
    assert top[0].score == pytest.approx(1.0, abs=1e-6)
    assert target.doc_descr in {r.doc_descr for r in top if r.score > 1 - 1e-6}


def test_conform_schema(spark):
    from pyspark.sql.types import IntegerType, StringType, StructField, StructType
    from eventide.operators.records import conform

    schema = StructType([StructField("a", IntegerType()), StructField("b", StringType())])
    df = spark.createDataFrame([("7",), ("x",)], "a string")
    assert [tuple(r) for r in conform(df, schema).collect()] == [(7, None), (None, None)]
    with pytest.raises(ValueError):
        conform(spark.createDataFrame([(1, 2)], "a int, z int"), schema)
