"""A learned quality score: a factorisation machine over hashed words and the structure of a text.

Besides a weight for each feature, every pair of features interacts through short vectors.  The sum over all
pairs is half the squared sum less the sum of squares, so a text is scored in time linear in its words.  The
machine is fitted on a bounded sample of labelled documents; Spark tasks then score all documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventide.llm.hashing import pieces, words_in
from eventide.sources.tables import read_table

#: Hashed words that the machine tells apart.
BUCKETS = 1 << 11
FACTORS = 6
#: Labelled documents that it is fitted on, at most.
SAMPLE_ROWS = 6000
STEPS = 250
GOOD_FROM = 0.3

CLASSES = [b"#*$%&|<>", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:", b"\n"]
STATISTICS = len(CLASSES) + 6


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, bucket and value of each hashed word, and a row of statistics per text.

    Word values are root shares, so every text that has words has length one.  Statistics are shares of bytes
    by class, text and word length, and how many words are new, or repeat the one before.
    """
    words = words_in(texts)
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(texts)), counts)
    keys, times = np.unique(owner * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    of = keys // BUCKETS
    n, size = np.maximum(counts, 1), np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(size + 1)
    stats = []
    for some in CLASSES:
        hits = np.zeros(256, bool)
        hits[list(some)] = True
        sums = np.concatenate([[0], np.cumsum(hits[words.data])])
        stats.append((sums[ends] - sums[ends - size]) / np.maximum(size, 1))
    same = np.append(False, words.hashes[1:] == words.hashes[:-1])[: len(owner)]
    stats += [np.log1p(counts), np.log1p(size), size / n / 10, np.bincount(of, minlength=len(texts)) / n,
              np.bincount(owner, same, len(texts)) / n, np.minimum(counts, 50) / 50]
    return of, keys % BUCKETS, np.sqrt(times / n[of]), np.column_stack(stats)


@dataclass
class FactorisationMachine:
    """Weights and factors of all features: the hashed words, then the statistics, scaled by mean and spread."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Each text's probability of being good."""
        of, bucket, value, stats = text_features(texts)
        stats = np.clip((stats - self.mean) / self.spread, -5, 5)
        total = lambda x: np.bincount(of, x, len(texts))
        out = self.bias + total(value * self.weights[bucket]) + stats @ self.weights[BUCKETS:]
        for f in self.factors.T:
            part = value * f[bucket]
            out += 0.5 * ((total(part) + stats @ f[BUCKETS:]) ** 2 - total(part**2) - stats**2 @ f[BUCKETS:] ** 2)
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


def packed_features(docs: DataFrame) -> DataFrame:
    """The features of each ``text`` beside its ``doc_id``: at most BUCKETS words, whatever the text's length."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in pieces(batch["text"].to_pylist()):
                of, bucket, value, stats = text_features(texts)
                cuts = np.searchsorted(of, np.arange(1, len(texts)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(begin, len(texts)),
                     pa.array([x.astype("<i4").tobytes() for x in np.split(bucket, cuts)], pa.binary()),
                     pa.array([x.astype("<f4").tobytes() for x in np.split(value, cuts)], pa.binary()),
                     pa.array([x.tobytes() for x in stats.astype("<f8")], pa.binary())],
                    names=["doc_id", "buckets", "shares", "stats"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, buckets binary, shares binary, stats binary")


def fit_machine(features: Sequence[Row], good: np.ndarray, steps: int = STEPS) -> FactorisationMachine:
    """Fit by Adam on the logistic loss, from rows of ``packed_features``.

    Without both kinds of label the machine gives their smoothed share.
    """
    share = (good.sum() + 1) / (len(good) + 2)
    rng = np.random.default_rng(7)
    n = BUCKETS + STATISTICS
    params = np.concatenate([np.zeros((n, 1)), rng.normal(0, 0.05, (n, FACTORS))], axis=1)
    bias = np.log(share / (1 - share))
    if len(good) == 0 or good.min() == good.max():
        return FactorisationMachine(bias, np.zeros(n), np.zeros((n, FACTORS)), np.zeros(STATISTICS), np.ones(STATISTICS))
    rows = np.zeros((len(features), n), np.float32)
    for row, own in zip(rows, features):
        row[np.frombuffer(own.buckets, "<i4")] = np.frombuffer(own.shares, "<f4")
    stats = np.stack([np.frombuffer(own.stats, "<f8") for own in features])
    mean, spread = stats.mean(axis=0), stats.std(axis=0) + 1e-3
    rows[:, BUCKETS:] = np.clip((stats - mean) / spread, -5, 5)
    squares, y = rows**2, good.astype(np.float32)
    params = np.vstack([params, np.zeros((1, 1 + FACTORS))]).astype(np.float32)
    params[-1, 0] = bias
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, v = params[:-1, 0], params[:-1, 1:]
        sums = rows @ v
        logit = params[-1, 0] + rows @ w + 0.5 * (sums**2 - squares @ v**2).sum(axis=1)
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) / len(y)
        slope = np.zeros_like(params)
        slope[-1, 0] = error.sum()
        slope[:-1, 0] = error @ rows + 1e-5 * w
        slope[:-1, 1:] = rows.T @ (error[:, None] * sums) - (error @ squares)[:, None] * v + 1e-5 * v
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        params -= 0.02 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return FactorisationMachine(float(params[-1, 0]), params[:-1, 0], params[:-1, 1:], mean, spread)


def score_quality(docs: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score ``text`` of every row of ``docs``: ``doc_id`` and ``score``, the probability of a good document.

    ``labelled`` has ``doc_id`` and ``quality`` (1 good, 0 poor); at most ``sample_rows`` of its rows are learned
    from, picked by a hash of their ids.  A null text counts as an empty one.
    """
    sample = labelled.where("quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = packed_features(chosen).join(F.broadcast(sample), "doc_id").orderBy("doc_id").collect()
    machine = fit_machine(rows, np.array([r.quality for r in rows], np.int64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [machine.score(texts) for _, texts in pieces(batch["text"].to_pylist())]
            if found:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(found))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents, chosen by id, is held out from learning."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").where(_fold(5) != 0)
    scored = score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
