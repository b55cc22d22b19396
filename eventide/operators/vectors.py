"""Vector collection operators: validation, content identity, cosine top-k.

Nearest-neighbour search for many queries is done per *group* of
documents (one group for exact search, one per centre for approximate
search).  A group is cut into sub-blocks of at most ``block_rows`` rows; each
pair of sub-blocks is one task that scores its block pair with one NumPy
matrix product, some rows at a time, and keeps only the best ``k`` per query.
No pair list is ever materialised and no task holds more
than two sub-blocks, however large a group is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

CONTENT = ["doc_name", "doc_descr", "doc_author", "doc_year"]
#: Rows on either side of a block pair.  Every row goes to as many tasks as there are blocks, so blocks are large.
BLOCK_ROWS = 32_768
#: Scores that a task works out at once.
SCORES_HELD = 1 << 22
#: Vectors on which the approximate search is fitted, on the driver, and those of them whose neighbours are looked up.
SAMPLE, JUDGED = 20_000, 1_000
#: The share of exact neighbours in the sample that the approximate search must find.
FOUND = 0.98


def dot(a: Column, b: Column) -> Column:
    """Dot product of two numeric arrays in double."""
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def l2_norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def valid_vector(a: Column, dim: int) -> Column:
    """Not null, exactly ``dim`` elements and not all zero."""
    return (a.isNotNull() & (F.size(a) == F.lit(dim))
            & F.exists(a, lambda x: x != F.lit(0.0)))


def content_id(cols: list[str]) -> Column:
    """A stable id from content alone: SHA-256 of the JSON of the content, nulls kept."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), 256)


def _best(sims: np.ndarray, k: int, ties: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest finite values of each row; of equal ones the first columns, or all."""
    k = min(k, sims.shape[1])
    kth = np.partition(sims, sims.shape[1] - k, axis=1)[:, [sims.shape[1] - k]]
    taken = sims >= kth
    tied = np.flatnonzero(taken.sum(axis=1) > k)
    if len(tied) and not ties:
        above = sims[tied] > kth[tied]
        equal = sims[tied] == kth[tied]
        taken[tied] = above | (equal & (np.cumsum(equal, axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)))
    return np.nonzero(taken & np.isfinite(sims))


def _topk_block_pairs(k: int, ties: bool):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        q = pdf[pdf["_side"] != 1]
        c = pdf[pdf["_side"] != 0].sort_values("id")
        found = [pd.DataFrame({"q_id": q["id"][:0], "n_id": c["id"][:0], "score": np.empty(0)})]
        if len(q) and len(c):
            qid, cid = q["id"].to_numpy(), c["id"].to_numpy()
            qn, cn = q["norm"].to_numpy(), c["norm"].to_numpy()
            cv = np.vstack(c["vector"].to_numpy()).astype(np.float64).T
            step = max(1, SCORES_HELD // len(c))
            for at in range(0, len(q), step):
                part = slice(at, at + step)
                sims = np.vstack(q["vector"].to_numpy()[part]).astype(np.float64) @ cv
                sims /= np.outer(qn[part], cn)
                sims[qid[part, None] == cid[None, :]] = -np.inf
                rows, cols = _best(sims, k, ties)
                found.append(pd.DataFrame({"q_id": qid[part][rows], "n_id": cid[cols], "score": sims[rows, cols]}))
        return pd.concat(found)
    return fn


def group_top_k(docs: DataFrame, group: list[str], k: int, block_rows: int = BLOCK_ROWS,
                queries: DataFrame | None = None, ties: bool = True) -> DataFrame:
    """Per group, each query document's ``k`` most cosine-similar other documents of the group.

    ``docs`` (the candidates) and ``queries`` (default: the same documents)
    have ``id``, ``vector`` and ``norm`` plus the group columns.  Each side
    of a group is cut into sub-blocks of about ``block_rows`` rows, and every
    (query block, candidate block) pair is one task.  Returns ``(q_id, n_id,
    score)``: the best ``k`` of each block pair, with all ``ties`` at the
    ``k``-th score or else those with the smallest ``id``.
    """
    def nsub(c: str) -> Column:
        # Smaller groups are cut too, into at most eight blocks, so that several tasks share their work.
        return F.greatest(F.ceil(F.col(c) / block_rows), F.least(F.lit(8), F.ceil(4 * F.col(c) / block_rows)), F.lit(1)).cast("int")

    ids = docs.schema["id"].dataType.simpleString()
    if queries is None:
        sizes = docs.groupBy(*group).agg(F.count(F.lit(1)).alias("_size"))
        own = docs.join(sizes.select(*group, nsub("_size").alias("_n")), group, "inner").withColumn(
            "_own", F.pmod(F.xxhash64("id"), F.col("_n")).cast("int"))
        # A block meets itself once, with rows that are both query (0) and candidate (1).
        places = F.flatten(F.transform(F.sequence(F.lit(0), F.col("_n") - 1), lambda x: F.when(
            x == F.col("_own"), F.array(F.struct(x.alias("_qs"), x.alias("_cs"), F.lit(2).alias("_side")))).otherwise(
            F.array(F.struct(F.col("_own").alias("_qs"), x.alias("_cs"), F.lit(0).alias("_side")),
                    F.struct(x.alias("_qs"), F.col("_own").alias("_cs"), F.lit(1).alias("_side"))))))
        both = own.select(*group, "id", "vector", "norm", F.inline(places))
    else:
        c_sizes = docs.groupBy(*group).agg(F.count(F.lit(1)).alias("_c_size"))
        q_sizes = queries.groupBy(*group).agg(F.count(F.lit(1)).alias("_q_size"))
        sizes = c_sizes.join(q_sizes, group, "inner").select(*group, nsub("_c_size").alias("_c_n"),
                                                              nsub("_q_size").alias("_q_n"))
        q = queries.join(sizes, group, "inner").select(
            *group, "id", "vector", "norm", F.pmod(F.xxhash64("id"), F.col("_q_n")).cast("int").alias("_qs"),
            F.explode(F.sequence(F.lit(0), F.col("_c_n") - 1)).alias("_cs"), F.lit(0).alias("_side"))
        c = docs.join(sizes, group, "inner").select(
            *group, "id", "vector", "norm", F.explode(F.sequence(F.lit(0), F.col("_q_n") - 1)).alias("_qs"),
            F.pmod(F.xxhash64("id"), F.col("_c_n")).cast("int").alias("_cs"), F.lit(1).alias("_side"))
        both = q.unionByName(c)
    return both.groupBy(*group, "_qs", "_cs").applyInPandas(_topk_block_pairs(k, ties), f"q_id {ids}, n_id {ids}, score double")


def numbered(coll: DataFrame) -> DataFrame:
    """The collection with a number as ``id`` that rises with the content, nulls first."""
    ordered = coll.orderBy(*[F.col(c).asc_nulls_first() for c in CONTENT])
    checkpoint_root(coll.sparkSession)
    return ordered.select(F.monotonically_increasing_id().alias("id"), *CONTENT, "vector", "norm").checkpoint()


def rank_neighbours(cands: DataFrame, coll: DataFrame, k: int) -> DataFrame:
    """Final ranking: dedupe pairs, order by score then neighbour content, keep ``k`` per query.

    ``coll`` is ``numbered``, so the content joins only the pairs that stay.
    """
    w = Window.partitionBy("q_id").orderBy(F.desc("score"), "n_id")
    pairs = cands.repartition("q_id").groupBy("q_id", "n_id").agg(F.max("score").alias("score"))
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    n = coll.select(F.col("id").alias("n_id"), *[F.col(c).alias("n_" + c[4:]) for c in CONTENT])
    qd = coll.select(F.col("id").alias("q_id"), *[F.col(c).alias("q_" + c[4:]) for c in CONTENT])
    return ranked.join(n, "n_id").join(qd, "q_id").select(
        "q_name", "q_descr", "q_author", "q_year", F.col("rank").cast("int").alias("rank"),
        "n_name", "n_descr", "n_author", "n_year", "score")


def exact_neighbours(coll: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact ``k`` nearest neighbours by cosine for every document of the collection."""
    coll = numbered(coll)
    docs = coll.select("id", "vector", "norm").withColumn("_g", F.lit(0))
    return rank_neighbours(group_top_k(docs, ["_g"], k, block_rows, ties=False), coll, k)


def _fit_cells(sample: np.ndarray, cells: int, k: int, least: int, seed: int) -> tuple[np.ndarray, int]:
    """Centres of cells among vectors of length 1, and in how many nearest cells each document must stand.

    That number is the smallest from ``least`` at which the vectors, searched in their own cells only, would find
    ``FOUND`` of their exact neighbours in the sample.
    """
    rng = np.random.default_rng(seed)
    centres = sample[rng.permutation(len(sample))[:cells]]
    for _ in range(8):
        own = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-30), centres)
    asked = rng.permutation(len(sample))[:JUDGED]
    likeness = sample[asked] @ sample.T
    likeness[np.arange(len(asked)), asked] = -np.inf
    near = np.argpartition(-likeness, min(k, len(sample) - 1), axis=1)[:, :k]
    to_cells = sample @ centres.T
    own = to_cells[asked].argmax(axis=1)
    nearer = (to_cells[near] > to_cells[near, own[:, None]][:, :, None]).sum(axis=2)
    return centres, min(len(centres), max(least, 1 + int(np.quantile(nearer, FOUND, method="higher"))))


def _nearest_cells(centres: np.ndarray, count: int):
    def fn(batches):
        for pdf in batches:
            if len(pdf):
                likeness = np.vstack(pdf["vector"].to_numpy()).astype(np.float64) @ centres.T
                yield pdf.assign(_cells=list(np.argsort(-likeness, axis=1, kind="stable")[:, :count]))
    return fn


def approximate_neighbours(coll: DataFrame, k: int = 10, tables: int = 4, bits: int = 6,
                           seed: int = 17, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Approximate ``k`` nearest neighbours: each document is compared with those around the same centre.

    2 ** ``bits`` centres are fitted on at most ``SAMPLE`` vectors.  Each has a table of candidates, and every
    document is entered in those of its nearest centres: ``tables`` or more, as many as the sample needs to find its
    neighbours.  It is compared exactly with the table of its very nearest centre.  So a vector travels a few times
    only, and each document gets one list of neighbours.  Scores are exact cosines, and runs are repeatable.
    """
    coll = numbered(coll)
    docs = coll.select("id", "vector", "norm")
    chosen = docs.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()["vector"].to_pylist()
    if not chosen:
        return rank_neighbours(coll.sparkSession.createDataFrame([], "q_id long, n_id long, score double"),
                               coll, k)
    sample = np.unique(np.array(chosen, np.float64), axis=0)
    centres, count = _fit_cells(sample / np.linalg.norm(sample, axis=1, keepdims=True), 1 << bits, k, tables, seed)
    placed = docs.mapInPandas(_nearest_cells(centres, count), "id long, vector array<float>, norm double, _cells array<int>")
    queries = placed.select("id", "vector", "norm", F.col("_cells")[0].alias("_cell"))
    entered = placed.select("id", "vector", "norm", F.explode("_cells").alias("_cell"))
    cands = group_top_k(entered, ["_cell"], k, block_rows, queries=queries, ties=False)
    # A document whose table has no k others is searched exactly against the whole collection, so nobody gets fewer
    # than k neighbours unless the collection is smaller.
    small = entered.groupBy("_cell").count().where(F.col("count") <= k).select("_cell")
    short = queries.join(F.broadcast(small), "_cell", "left_semi").drop("_cell")
    g = F.lit(0).alias("_g")
    exact = group_top_k(docs.select("*", g), ["_g"], k, block_rows, queries=short.select("*", g), ties=False)
    return rank_neighbours(cands.unionByName(exact), coll, k)
