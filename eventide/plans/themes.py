"""Books sorted into groups of similar ones, with stored centres that place new books without regrouping."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.vectors import CONTENT
from eventide.plans import books
from eventide.session import scratch_path

GROUPS = 20
#: Distinct vectors from which the first centres are found, on the driver.
SAMPLE = 20_000
#: The share of documents that may still be nearer to another centre at the end.
RESTLESS = 0.002


def _rows(vectors: pa.Array) -> np.ndarray:
    """Arrays of numbers as the rows of a matrix, each scaled to length 1."""
    found = np.array(vectors.to_pylist(), np.float64)
    return found / np.linalg.norm(found, axis=1, keepdims=True) if len(found) else found.reshape(0, 1)


def nearest(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of length 1, the place of its most similar centre and their cosine similarity."""
    likeness = vectors @ (centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-30)).T
    best = likeness.argmax(axis=1)
    return best, likeness[np.arange(len(vectors)), best]


def first_centres(vectors: np.ndarray, groups: int, rounds: int = 50) -> np.ndarray:
    """Centres of some distinct vectors: start from vectors far apart, then move each to the mean of its group."""
    chosen, likeness = [0], vectors @ vectors[0]
    while len(chosen) < min(groups, len(vectors)):
        likeness[chosen] = np.inf
        chosen.append(int(likeness.argmin()))
        likeness = np.maximum(likeness, vectors @ vectors[chosen[-1]])
    centres = vectors[chosen]
    for _ in range(rounds if len(vectors) > groups else 0):
        own, _ = nearest(vectors, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        counts = np.bincount(own, minlength=len(centres))
        if not counts.all() or np.allclose(sums / counts[:, None], centres, atol=1e-12):
            break
        centres = sums / counts[:, None]
    return centres


def _means(collection: DataFrame, centres: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums and sizes of the groups around ``centres``, and how many documents were elsewhere around ``before``."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, moved = np.zeros((len(centres), centres.shape[1] + 1)), 0
        for batch in batches:
            if len(batch):
                vectors = _rows(batch["vector"])
                own, _ = nearest(vectors, centres)
                np.add.at(sums, own, np.column_stack([vectors, np.ones(len(own))]))
                moved += int((own != nearest(vectors, before)[0]).sum())
        yield pa.RecordBatch.from_pydict({"place": np.arange(sums.size + 1), "total": np.append(sums.ravel(), moved)})

    added = collection.select("vector").mapInArrow(add_up, "place long, total double").groupBy("place").agg(F.sum("total"))
    found = np.array([total for _, total in sorted(added.collect())])  # one number per group and dimension
    sums = found[:-1].reshape(len(centres), -1)
    return sums[:, :-1], sums[:, -1], int(found[-1])


def find_groups(collection: DataFrame, groups: int = GROUPS, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Centres that part the collection into groups, and the means of these groups.

    The first centres come from at most ``SAMPLE`` distinct vectors.  Then all documents are placed in each round,
    until all but a share of ``RESTLESS`` are nearest to the mean of their own group.  With fewer than ``groups``
    distinct vectors, each is a group.  A round that would leave a group empty is not taken.
    """
    distinct = collection.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()["vector"]
    sample = _rows(distinct)
    if not len(sample):
        return sample, sample
    _, kept = np.unique(sample.round(9), axis=0, return_index=True)
    centres = first_centres(sample[np.sort(kept)], groups)
    sums, sizes, _ = _means(collection, centres, centres)
    means = sums / sizes[:, None]
    for _ in range(rounds):
        sums, sizes, moved = _means(collection, means, centres)
        if moved <= RESTLESS * sizes.sum() or not sizes.all():
            break
        centres, means = means, sums / sizes[:, None]
    return centres, means


def place_books(collection: DataFrame, centres: np.ndarray, means: np.ndarray) -> DataFrame:
    """Each book with the number of its group, from 1, and its cosine similarity to the group's mean."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = _rows(batch["vector"])
                own, _ = nearest(vectors, centres)
                likeness = (vectors * means[own]).sum(axis=1) / np.maximum(np.linalg.norm(means[own], axis=1), 1e-30)
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in CONTENT), pa.array((own + 1).astype(np.int32)), pa.array(likeness)],
                                                 names=[*CONTENT, "group_no", "similarity"])

    schema = collection.select(*CONTENT, F.lit(1).alias("group_no"), F.lit(0.0).alias("similarity")).schema
    return collection.select(*CONTENT, "vector").mapInArrow(place, schema)


def store_centres(spark: SparkSession, means: np.ndarray, folder: str) -> None:
    """Write the groups' means; ``stored_centres`` reads them to place books that come later."""
    rows = [(i + 1, mean.tolist()) for i, mean in enumerate(means)]
    spark.createDataFrame(rows, "group_no int, centre array<double>").coalesce(1).write.parquet(folder)


def stored_centres(spark: SparkSession, folder: str) -> np.ndarray:
    """The stored means in the order of their groups."""
    return np.array([r.centre for r in spark.read.parquet(folder).orderBy("group_no").collect()])


def book_topic_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vector collection sorted into 20 groups of similar books."""
    root = scratch_path(spark, "themes")
    books.vector_ingest_job(spark, data_dir).select(*CONTENT, "vector").write.parquet(os.path.join(root, "collection"))
    collection = spark.read.parquet(os.path.join(root, "collection"))
    centres, means = find_groups(collection)
    store_centres(spark, means, os.path.join(root, "centres"))
    return place_books(collection, centres, means)
