"""The history of machine readings and feed digests, over several runs."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from eventide.plans import machines, topics
from eventide.streaming import digests, history, sinks

from .arrivals import hide, shuffled
from .reference import assert_same, duck


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_history_is_the_same_after_nightly_runs(spark, data_root, tmp_path, size):
    folder, table = os.path.join(data_root, size), str(tmp_path / "history")
    readings = machines.machine_readings(spark, folder)
    nights = sorted(r[0] for r in readings.select(F.to_date("received_at")).distinct().collect())
    for night in nights[3::3] + nights[-1:]:
        history.shrink_history(readings.where(F.to_date("received_at") <= F.lit(night)), table)
    batches = sinks.committed(spark, table)
    assert_same(history.machine_history(spark, table), duck(folder), history.HISTORY_TIERS_SQL)
    history.shrink_history(readings, table)
    assert sinks.committed(spark, table) == batches


def test_rows_of_a_day_do_not_meet_in_one_task(spark, data_root, tmp_path):
    table, limit = str(tmp_path / "history"), "spark.sql.autoBroadcastJoinThreshold"
    history.shrink_history(machines.machine_readings(spark, os.path.join(data_root, "sf0.001")), table)
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for a table that is too large to send to every task
    try:
        plan = history.machine_history(spark, table)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def _record(offset, minute, link, title="t"):
    # Made-up feed posts, all of one tag.
    value = json.dumps({"title": title, "TAG_MATCH": "news", "id": link}).encode()
    return (topics.FEED, 0, offset, None, value, [], dt.datetime(2026, 3, 2, 9, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute))


def test_each_post_is_announced_once(spark, tmp_path):
    source, table, checkpoint, outbox = (str(tmp_path / x) for x in ("records", "posts", "checkpoint", "outbox"))

    def arrive(*records):
        spark.createDataFrame(records, digests.RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        digests.first_posts_stream(spark, source, table, checkpoint).awaitTermination()
        for _ in range(2):
            digests.queue_digests(spark, table, outbox)
        return [(r.hour_start.astimezone(dt.timezone.utc).hour, r.links) for r in sinks.read_batches(spark, outbox).orderBy("batch_id", "hour_start").collect()]

    assert arrive(_record(1, 20, "b", None), _record(0, 10, "a"), _record(2, 30, "a")) == []
    assert arrive(_record(3, 65, "a"), _record(4, 70, "c")) == [(9, ["a", "b"])]
    assert arrive(_record(5, 15, "late"), _record(6, 130, "d")) == [(9, ["a", "b"]), (9, ["late"]), (10, ["c"])]
    whole = {r.hour_start.astimezone(dt.timezone.utc).hour: (r.links, r.titles) for r in digests.feed_digests(spark, table).collect()}
    assert whole == {9: (["a", "late", "b"], ["t", "t", None]), 10: (["c"], ["t"]), 11: (["d"], ["t"])}


def test_digests_do_not_depend_on_the_order_of_arrival(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    source, table, checkpoint = (str(tmp_path / x) for x in ("records", "posts", "checkpoint"))
    shuffled(folder, "topic_records", source, 3, 5)
    show = hide(source, 1)
    digests.first_posts_stream(spark, source, table, checkpoint, 1).awaitTermination()
    show()
    digests.first_posts_stream(spark, source, table, checkpoint, 1).awaitTermination()
    seen, expected = set(), {}
    posts = topics.feed_posts(topics.topic_records(spark, folder)).where("tag_match is not null and link is not null").collect()
    for r in sorted(posts, key=lambda r: (r.timestamp, r.partition, r.offset)):
        if (r.tag_match, r.link) not in seen:
            seen.add((r.tag_match, r.link))
            links, titles = expected.setdefault((r.tag_match, r.timestamp.replace(minute=0, second=0, microsecond=0)), ([], []))
            links.append(r.link)
            titles.append(r.title)
    got = {(r.tag_match, r.hour_start): (r.links, r.titles) for r in digests.feed_digests(spark, table).collect()}
    assert got == expected and got
