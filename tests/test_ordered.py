"""The chunked ordered helpers agree with single-window results."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators.ordered import neighbours, next_row, previous_row, running, sequence_numbers, time_chunk


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice(["hot", "hot", "hot", "a", "b"])
        val = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        rows.append((key, i * 3 + rnd.randint(0, 2), val))
    return rows


def test_running_matches_plain_window(spark):
    df = spark.createDataFrame(_rows(), "k string, t long, v long")
    got = running(df, ["k"], ["t"], time_chunk("t", 37),
                  {"s": ("sum", "v"), "c": ("count", "v"), "mx": ("max", "v"), "mn": ("min", "v")})
    got_ex = running(df, ["k"], ["t"], time_chunk("t", 37), {"s": ("sum", "v"), "c": ("count", "v")},
                     inclusive=False)
    mixed = running(df, ["k"], ["t"], time_chunk("t", 37), {"s": ("sum", "v"), "e": ("sum", "v")}, inclusive=["s"])
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    we = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    exp = df.select("k", "t", F.sum("v").over(w).alias("s"), F.count("v").over(w).alias("c"),
                    F.max("v").over(w).alias("mx"), F.min("v").over(w).alias("mn"))
    exp_ex = df.select("k", "t", F.sum("v").over(we).alias("s"), F.count("v").over(we).alias("c"))
    assert sorted(got.select("k", "t", "s", "c", "mx", "mn").collect()) == sorted(exp.collect())
    assert sorted(got_ex.select("k", "t", "s", "c").collect()) == sorted(exp_ex.collect())
    assert sorted(mixed.select("k", "t", "s").collect()) == sorted(exp.select("k", "t", "s").collect())
    assert sorted(mixed.select("k", "t", "e").collect()) == sorted(exp_ex.select("k", "t", "s").collect())


def test_previous_and_next_cross_empty_chunks(spark):
    rows = [("x", t, t * 10) for t in [1, 2, 50, 51, 300, 1000]] + [("y", 5, 1)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = previous_row(df, ["k"], ["t"], time_chunk("t", 10), ["t", "v"])
    got = next_row(got, ["k"], ["t"], time_chunk("t", 10), ["t"])
    res = {(r.k, r.t): (r.prev.t if r.prev else None, r.next.t if r.next else None) for r in got.collect()}
    assert res == {("x", 1): (None, 2), ("x", 2): (1, 50), ("x", 50): (2, 51), ("x", 51): (50, 300),
                   ("x", 300): (51, 1000), ("x", 1000): (300, None), ("y", 5): (None, None)}
    both = neighbours(df, ["k"], ["t"], time_chunk("t", 10), ["t"]).collect()
    assert {(r.k, r.t): (r.prev.t if r.prev else None, r.next.t if r.next else None) for r in both} == res


def test_sequence_numbers_dense(spark):
    ids = random.Random(3).sample(range(10_000), 500)
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    got = sequence_numbers(df, ["id"], time_chunk("id", 777))
    pairs = sorted((r.id, r.row_no) for r in got.collect())
    assert [p[1] for p in pairs] == list(range(500))


from hypothesis import given, settings
from hypothesis import strategies as st


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 500),
                               st.one_of(st.none(), st.integers(-9, 9))), min_size=1, max_size=60,
                     unique_by=lambda r: (r[0], r[1])),
       width=st.integers(1, 200))
def test_running_and_previous_equal_plain_window_for_any_chunking(spark, rows, width):
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = running(df, ["k"], ["t"], time_chunk("t", width), {"s": ("sum", "v"), "m": ("max", "v")})
    got = previous_row(got, ["k"], ["t"], time_chunk("t", width), ["t"], out="p")
    w = Window.partitionBy("k").orderBy("t")
    wr = w.rowsBetween(Window.unboundedPreceding, 0)
    exp = df.select("k", "t", F.sum("v").over(wr).alias("s"), F.max("v").over(wr).alias("m"),
                    F.lag("t").over(w).alias("p"))
    assert sorted((r.k, r.t, r.s, r.m, r.p.t if r.p else None) for r in got.collect()) == sorted(
        tuple(r) for r in exp.collect())
