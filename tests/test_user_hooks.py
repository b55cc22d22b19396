"""Hooks for users: looking at passing rows, sinks that refuse, and a searchable collection of texts."""

import glob
import json
import math
import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from eventide.operators.taps import counted, passed, tap
from eventide.plans import machines, topics
from eventide.streaming import sinks, text_search, upkeep, user_sinks

from .arrivals import shuffled


def test_a_table_is_counted_and_looked_at_as_it_passes(spark, tmp_path):
    def look(rows):
        with open(tmp_path / f"{os.urandom(4).hex()}", "w") as file:
            json.dump(rows["id"].tolist(), file)
        rows["id"] = -1  # changes a copy only

    seen = Observation()
    frame = tap(counted(spark.range(1000), seen, odd=F.col("id") % 2 == 1), look)
    assert sorted(r.id for r in frame.collect()) == list(range(1000))
    assert seen.get == {"rows": 1000, "odd": 500}
    assert sorted(i for p in tmp_path.iterdir() for i in json.loads(p.read_text())) == list(range(1000))


def test_watched_readings_pass_unchanged(spark, data_root, tmp_path):
    source, out, checkpoint, seen = (str(tmp_path / n) for n in ("readings", "out", "checkpoint", "seen"))
    rows = shuffled(os.path.join(data_root, "sf0.001"), "machine_readings", source, 3, 8)
    os.makedirs(seen)

    def look(batch):
        open(os.path.join(seen, f"{len(batch)}-{os.urandom(4).hex()}"), "w").close()

    query = upkeep.quality_watch_stream(spark, source, out, checkpoint, look, 1)
    query.awaitTermination()
    counts = passed(query, "faults")
    same = sinks.read_batches(spark, out).drop("batch_id")
    assert same.exceptAll(machines.machine_readings(spark, os.path.join(data_root, "sf0.001"))).count() == 0 and same.count() == len(rows)
    assert sum(int(os.path.basename(p).split("-")[0]) for p in glob.glob(f"{seen}/*")) == len(rows) == counts["rows"]
    missing = lambda v: v is None or math.isnan(v)
    assert counts["no_load"] == sum(missing(r["load"]) for r in rows)

    times = {r.received_at: r.event_time for r in machines.with_event_time(same).collect()}
    want, known = {}, set()
    for r in sorted(rows, key=lambda r: r["received_at"]):
        at = r["received_at"].replace(tzinfo=None)
        payload = tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for k, v in sorted(r.items()) if k != "received_at")
        row = want.setdefault((r["machineId"], at.replace(minute=0, second=0, microsecond=0)), [0, 0, None, 0, 0, 0, 0, 0])
        row[0] += 1
        row[1] += times[at] is None
        if times[at] is not None:
            lag = at - times[at]
            lag = (lag.days * 86_400 + lag.seconds) * 1_000_000 + lag.microseconds
            row[2] = lag if row[2] is None else max(row[2], lag)
        for i, f in enumerate(machines.FIELDS):
            row[3 + i] += missing(r[f])
        row[7] += payload in known
        known.add(payload)
    got = machines.quality_counts(same).collect()
    assert {tuple(r[:2]): list(r[2:]) for r in got} == want and sum(r.repeated for r in got) > 0


class Shelf:
    """A sink for the test: files in a folder; refuses a number of attempts after taking some of the rows."""

    def __init__(self, folder, refusals):
        self.folder, self.refusals = str(folder), refusals

    def write(self, batch_id, attempt, chunk):
        with open(f"{self.folder}/{batch_id}.{attempt}.{len(chunk)}.{os.urandom(4).hex()}", "w") as file:
            file.write(" ".join(map(str, chunk["id"])))
        if int(attempt.split("-")[0]) < self.refusals:
            raise user_sinks.RetryLater(0.01)

    def commit(self, batch_id, attempt):
        open(f"{self.folder}/committed.{batch_id}.{attempt}", "w").close()

    def abort(self, batch_id, attempt):
        open(f"{self.folder}/aborted.{batch_id}.{attempt}", "w").close()


def test_a_refused_batch_is_handed_in_again(spark, tmp_path):
    frame = spark.range(0, 5300, numPartitions=2)
    user_sinks.write_batch(frame, 7, Shelf(tmp_path, 2))
    names = os.listdir(tmp_path)
    committed = [n.split(".")[2] for n in names if n.startswith("committed.7.")]
    assert len(committed) == 1 and len([n for n in names if n.startswith("aborted.7.")]) == 2
    taken = [n for n in names if n.startswith(f"7.{committed[0]}.")]
    assert sorted(int(n.split(".")[2]) for n in taken) == [650, 650, 1000, 1000, 1000, 1000]
    assert sorted(int(i) for n in taken for i in (tmp_path / n).read_text().split()) == list(range(5300))
    with pytest.raises(RuntimeError, match="refused"):
        user_sinks.write_batch(frame, 8, Shelf(tmp_path, 99), tries=2)


def test_access_requests_are_typed(spark):
    """Log records made up for the test, some deliberately corrupted."""
    value = lambda text: json.dumps(text).encode()
    cases = {
        '{"host":"a","host":"B ","method":"GET","path":null,"time":"2026-03-02T00:00:01Z","status":200,"bytes":5000000000}':
            ("B ", "GET", None, "2026-03-02 00:00:01", 200, 5_000_000_000),
        '{"host":1,"method":{},"time":"2026-02-30T00:00:01Z","status":5000000000,"bytes":1.0}': (None,) * 6,
        '{"time":"2026-03-02 00:00:01","status":"200","bytes":1e2}': (None,) * 6,
    }
    rows = [(topics.ACCESS_LOGS, 0, i, None, value(text), None, None) for i, text in enumerate(cases)]
    bad = [b'{"host":"a"}', value("[]"), value("{"), b'"\xff"', b""]
    rows += [(topics.ACCESS_LOGS, 1, i, None, v, None, None) for i, v in enumerate(bad)]
    got = topics.access_requests(spark.createDataFrame(rows, upkeep.RECORD_SCHEMA)).withColumn("request_time", F.col("request_time").cast("string"))
    by_id = {(r.partition, r.offset): r for r in got.collect()}
    assert [tuple(by_id[0, i])[3:9] for i in range(3)] == list(cases.values())
    assert [by_id[0, i].malformed for i in range(3)] == [False] * 3 and all(by_id[1, i].malformed for i in range(len(bad)))


def test_later_loads_embed_new_books_only(spark, tmp_path):
    """Books made up for the test."""
    schema = "doc_name string, doc_descr string, doc_author string, doc_year int"
    books = [("A", "a whale hunts a captain", "m", 1851), ("B", "a hobbit finds a ring", "t", None), ("B2", "a hobbit finds a ring", "t", 1), ("C", "...", "", 2)]
    collection, topic = str(tmp_path / "books"), str(tmp_path / "vectors")
    text_search.add_books(spark.createDataFrame(books[:2] * 2, schema), collection, topic, 1)
    for _ in range(2):
        text_search.add_books(spark.createDataFrame(books, schema), collection, topic, 2)
    stored = sinks.read_batches(spark, collection)
    assert sorted((r.batch_id, r.doc_name) for r in stored.collect()) == [(1, "A"), (1, "B"), (2, "B2"), (2, "C")]
    assert sinks.read_batches(spark, topic).count() == 4
    found = text_search.search_texts(spark, collection, spark.createDataFrame([(1, "hobbit ring"), (2, "?")], "id int, query string"), 3)
    rows = sorted(found.collect())
    assert [r.doc_name for r in rows if r.id == 1][:2] == ["B", "B2"] and rows[0].score == rows[1].score > 0.5
    assert [(r["rank"], r.score) for r in rows if r.id == 2] == [(1, 0.0), (2, 0.0), (3, 0.0)]
