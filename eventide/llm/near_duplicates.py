"""Near-duplicate documents: ProbMinHash signatures, banding, exact verification, connected groups.

Each distinct five-word shingle, weighted by its count, sends arrivals of a Poisson process to the registers of
a signature; a register keeps the shingle that came first.  Two signatures agree in a register with the
probability Jaccard similarity of their texts, which goes by the share that each shingle has of its text.  A shingle stops once it can no longer be first anywhere, so long
texts cost little more than one draw per shingle.

Exact copies are put aside first and take the class of the text they copy.  Documents that agree in a band
share a bucket.  In a bucket, each document is compared with the bucket's first document only; those unlike it
are compared with the first of the remaining ones, and so on.  A thousand near copies thus yield a thousand
pairs, not a million.  Large buckets are split, and only their leaders meet again.

That joins most groups, but not two documents that are like each other and unlike the ones they were compared
with.  So the documents of a bucket that are still in different classes are then compared all with all, and
classes with a link between them are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from eventide.llm.hashing import BYTE_CODES, WORD_BASE, mix, pieces, stretch_sums, words_in
from eventide.session import scratch_path
from eventide.sources.tables import read_table

SHINGLE = 5
SIMILAR_FROM = 0.8
BANDS, BAND_ROWS = 25, 5
REGISTERS = BANDS * BAND_ROWS
#: Signatures this alike are compared exactly; five standard errors below SIMILAR_FROM.
LIKELY_FROM = 0.62
#: Documents of one bucket that meet in one task; a fuller bucket is split.
BUCKET_PART = 4000
#: Documents in each of the two parts of a bucket that are compared all with all in one task.
COMPARED_PART = 1000
#: So many ids go to every task, to pick their shingles where they lie; for more, all shingles are shuffled.
PICKED_BY_ID = 100_000

# Letters count whatever their case.
CODES = BYTE_CODES.copy()
CODES[65:91] = BYTE_CODES[97:123]


def signatures(owner: np.ndarray, shingles: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """ProbMinHash signatures, one row of 16-bit values per text, from its distinct weighted shingles."""
    first = np.full(texts * REGISTERS, np.inf)
    values = np.zeros(texts * REGISTERS, np.uint16)
    time, last, turn = np.zeros(len(shingles)), np.full(texts, np.inf), 0
    live = np.arange(len(shingles))
    while len(live):
        turn += 1
        draw = mix(shingles[live] + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        time[live] -= np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weights[live]
        early = time[live] < last[owner[live]]
        live, draw = live[early], mix(draw[early])
        place = owner[live] * REGISTERS + (draw % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, place, time[live])
        won = first[place] == time[live]
        values[place[won]] = (draw[won] >> np.uint64(40)).astype(np.uint16)
        last = first.reshape(texts, REGISTERS).max(axis=1)
    return values.reshape(texts, REGISTERS)


def _unpacked_set(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct shingles in order, and how often it has each, from all its shingles in order."""
    held = np.frombuffer(data, "<u4")
    heads = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
    return held[heads], np.diff(heads, append=len(held))


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The chance that equal signature registers of two texts agree, from their shingles and counts.

    Of the shingles x that both have, with counts a(x) and b(x), it sums 1 / sum over all y of
    max(a(y) / a(x), b(y) / b(x)).  If no text repeats a shingle, that is the share of common ones among all.
    """
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    in_a, in_b = a[1][at_a].astype(float), b[1][at_b].astype(float)
    order = np.argsort(in_a / in_b, kind="stable")
    in_a, in_b = in_a[order], in_b[order]
    ratio = in_a / in_b
    # In order of the ratio a(y) / b(y), the first term is the greater one from x on.
    from_x = a[1].sum() - np.cumsum(in_a) + in_a
    before_x = b[1].sum() - in_b.sum() + np.cumsum(in_b) - in_b
    return float((in_a / (from_x + ratio * before_x)).sum())


def sketch(docs: DataFrame) -> DataFrame:
    """Per document with a word: ``copy_key`` (equal for equal words), ``signature``, ``bands`` and ``shingles``.

    A text of fewer than five words is one shingle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in pieces(batch["text"].to_pylist()):
                words = words_in(texts, CODES)
                counts = np.diff(words.first)
                whole = stretch_sums(words.hashes, words.first[:-1], words.first[1:], WORD_BASE)
                shingles, owner, _ = words.windows(SHINGLE)
                short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
                shingles, owner = np.concatenate([shingles, whole[short]]), np.concatenate([owner, short])
                order = np.lexsort((shingles, owner))
                shingles, owner = shingles[order], owner[order]
                heads = np.flatnonzero(np.append(True, (np.diff(shingles) != 0) | (np.diff(owner) != 0))[: len(owner)])
                weights = np.diff(heads, append=len(owner))
                shingles, owner = shingles[heads], owner[heads]
                rows = signatures(owner, shingles, weights, len(texts))
                bands = np.zeros((len(texts), BANDS), np.uint64)
                for r in range(BAND_ROWS):
                    bands = mix(bands + np.uint64(1) + rows[:, r::BAND_ROWS])
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                some = np.flatnonzero(counts)
                # In order of their upper halves, as they were in order before.
                small = (shingles >> np.uint64(32)).astype("<u4")
                sets = [np.repeat(small[a:b], weights[a:b]).tobytes() for a, b in zip(bounds[some], bounds[some + 1])]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(begin).take(pa.array(some)),
                    pa.array(whole[some].view(np.int64)),
                    pa.array([rows[i].tobytes() for i in some], pa.binary()),
                    pa.array(list(bands[some].view(np.int64)), pa.list_(pa.int64())),
                    pa.array(sets, pa.binary())],
                    names=["doc_id", "copy_key", "signature", "bands", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, copy_key long, signature binary, bands array<long>, shingles binary")


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by bucket and part, some whole parts at a time, with the places where parts begin."""
    held = None
    for batch in _with_end(batches):
        table = pa.Table.from_batches([b for b in (held, batch) if b is not None]).combine_chunks()
        if not len(table):
            continue
        bucket, part = table["bucket"].to_numpy(), table["part"].to_numpy()
        heads = np.flatnonzero(np.append(True, (np.diff(bucket) != 0) | (np.diff(part) != 0)))
        cut = len(table) if batch is None else int(heads[-1])
        held = table.slice(cut).to_batches()[0] if cut < len(table) else None
        if cut:
            yield table.slice(0, cut), heads[heads < cut]


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _signature_rows(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(table), REGISTERS)


def _leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (doc_id, leader) of likely duplicates, from rows sorted by bucket, part and document.

    A bucket's leaders are put out as pairs with themselves, so that those of split buckets can meet.
    """
    for table, begins in _whole_groups(batches):
        group = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(table)))
        bucket, ids, rows = table["bucket"].to_numpy(), table["doc_id"].to_numpy(), _signature_rows(table)
        left, out = np.arange(len(table)), []
        while len(left):
            heads = np.flatnonzero(np.diff(group[left], prepend=-1))
            lead = np.repeat(left[heads], np.diff(heads, append=len(left)))
            like = (rows[left] == rows[lead]).mean(axis=1) >= LIKELY_FROM
            out.append((left[like], lead[like]))
            left = left[~like]
        member, lead = (np.concatenate(x) for x in zip(*out))
        yield pa.RecordBatch.from_arrays([pa.array(bucket[member]), pa.array(ids[member]), pa.array(ids[lead])],
                                         names=["bucket", "doc_id", "leader"])


def _unsettled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents with a likely duplicate of another class in their part of a bucket."""
    for table, begins in _whole_groups(batches):
        sizes = np.diff(begins, append=len(table))
        ends = np.repeat(begins + sizes, sizes)
        classes, rows = table["class_id"].to_numpy(), _signature_rows(table)
        found, left = np.zeros(len(table), bool), np.arange(len(table))
        for step in range(1, sizes.max()):
            left = left[left + step < ends[left]]
            one = left[classes[left] != classes[left + step]]
            one = one[(rows[one] == rows[one + step]).mean(axis=1) >= LIKELY_FROM]
            found[one] = found[one + step] = True
        yield from table.drop_columns("signature").filter(pa.array(found)).to_batches()


def _joined_classes(batches: Iterator[pa.RecordBatch], similar_from: float) -> Iterator[pa.RecordBatch]:
    """Pairs of classes, enough to join all those with similar documents in one part of a bucket."""
    for table, begins in _whole_groups(batches):
        out = []
        for begin, end in zip(begins, np.append(begins[1:], len(table))):
            classes = table["class_id"].to_numpy()[begin:end].copy()
            sets = [_unpacked_set(x) for x in table["shingles"].slice(begin, end - begin).to_pylist()]
            bounds = np.concatenate([[0], np.cumsum([len(x[0]) for x in sets])])
            kinds, places = np.unique(np.concatenate([x[0] for x in sets]), return_inverse=True)
            shares = np.concatenate([x[1] / x[1].sum() for x in sets])
            for i in range(len(sets) - 1):
                if (classes[i + 1 :] == classes[i]).all():
                    continue
                has = np.zeros(len(kinds))
                has[places[bounds[i] : bounds[i + 1]]] = shares[bounds[i] : bounds[i + 1]]
                # Two texts are never more similar than their shares overlap.
                both = np.minimum(has[places[bounds[i + 1] :]], shares[bounds[i + 1] :])
                overlap = np.add.reduceat(both, bounds[i + 1 : -1] - bounds[i + 1])
                for j in i + 1 + np.flatnonzero(overlap >= similar_from - 1e-9):
                    if classes[j] != classes[i] and probability_jaccard(sets[i], sets[j]) >= similar_from - 1e-9:
                        out.append((classes[j], classes[i]))
                        classes[classes == classes[j]] = classes[i]
        pairs = np.array(out, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["doc_id", "leader"])


@F.pandas_udf(DoubleType())
def _similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Probability Jaccard similarity of packed sets of shingles."""
    return pd.Series([probability_jaccard(_unpacked_set(x), _unpacked_set(y)) for x, y in zip(a, b)], dtype="float64")


def likely_pairs(sketches: DataFrame) -> DataFrame:
    """Distinct pairs of documents that share a band and have similar signatures, enough to link every group."""
    entries = sketches.select("doc_id", F.explode("bands").alias("bucket"))
    full = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    met = entries.join(full, "bucket").join(sketches.select("doc_id", "signature"), "doc_id")
    parts = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / BUCKET_PART)).cast("long")
    pair = "bucket long, doc_id long, leader long"

    def meet(rows: DataFrame) -> DataFrame:
        return (rows.select("bucket", "part", "doc_id", "signature").repartition("bucket", "part")
                .sortWithinPartitions("bucket", "part", "doc_id").mapInArrow(_leaders, pair))

    found = meet(met.withColumn("part", parts)).checkpoint()
    split = full.where(F.col("n") > BUCKET_PART).select("bucket")
    again = (found.where("doc_id = leader").join(split, "bucket").select("bucket", "doc_id")
             .join(sketches.select("doc_id", "signature"), "doc_id").withColumn("part", F.lit(0).cast("long")))
    return found.union(meet(again)).where("doc_id <> leader").select("doc_id", "leader").distinct()


def class_links(sketches: DataFrame, classes: DataFrame, similar_from: float) -> DataFrame:
    """Pairs (doc_id, leader) of classes, each named by its smallest id, that have similar documents in a shared bucket.

    ``classes`` has the ``class_id`` of documents that are not alone in theirs.
    """
    entries = (
        sketches.select("doc_id", F.explode("bands").alias("bucket")).join(classes, "doc_id", "left")
        .withColumn("class_id", F.coalesce("class_id", "doc_id"))
    )
    mixed = (
        entries.groupBy("bucket").agg(F.count("*").alias("n"), F.min("class_id").alias("a"), F.max("class_id").alias("b"))
        .where("a <> b").select("bucket", F.ceil(F.col("n") / COMPARED_PART).alias("parts"))
    )
    own = F.pmod(F.xxhash64("doc_id"), "parts")
    # Every two parts of a bucket meet; a bucket with one part only meets itself.
    met = (
        entries.join(mixed, "bucket").withColumn("own", own)
        .withColumn("other", F.explode(F.expr("filter(sequence(0L, parts - 1), p -> p <> own or parts = 1)")))
        .select("bucket", (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("part"), "doc_id", "class_id")
    )

    def together(rows: DataFrame) -> DataFrame:
        return (rows.select("bucket", "part", "doc_id", "class_id", rows.columns[-1]).repartition("bucket", "part")
                .sortWithinPartitions("bucket", "part", "doc_id"))

    unsettled = together(met.join(sketches.select("doc_id", "signature"), "doc_id")).mapInArrow(
        _unsettled, "bucket long, part long, doc_id long, class_id long").checkpoint()
    shingles, ids = sketches.select("doc_id", "shingles"), unsettled.select("doc_id").distinct()
    if ids.count() <= PICKED_BY_ID:
        shingles = shingles.join(F.broadcast(ids), "doc_id", "left_semi")
    return together(unsettled.join(shingles, "doc_id")).mapInArrow(
        lambda batches: _joined_classes(batches, similar_from), "doc_id long, leader long").distinct()


def connected(pairs: DataFrame) -> DataFrame:
    """The smallest id, ``class_id``, that each ``doc_id`` in some pair (doc_id, leader) is linked to."""
    both = pairs.union(pairs.select("leader", "doc_id")).checkpoint()
    labels = both.groupBy("doc_id").agg(F.least("doc_id", F.min("leader")).alias("class_id")).checkpoint()
    while True:
        near = both.join(labels.withColumnsRenamed({"doc_id": "leader"}), "leader").groupBy("doc_id").agg(
            F.min("class_id").alias("near"))
        closer = labels.join(near, "doc_id").select("doc_id", F.least("class_id", "near").alias("to"), "class_id")
        jump = labels.select(F.col("doc_id").alias("to"), F.col("class_id").alias("beyond"))
        new = closer.join(jump, "to", "left").select(
            "doc_id", F.coalesce("beyond", "to").alias("class_id"), F.col("class_id").alias("was")).checkpoint()
        labels = new.drop("was")
        if new.where("class_id <> was").isEmpty():
            return labels


def duplicate_classes(docs: DataFrame, similar_from: float = SIMILAR_FROM) -> DataFrame:
    """Every ``doc_id`` with its ``class_id``: the smallest id in its group of exact and near copies.

    Documents are linked if the probability Jaccard similarity of their five-word shingles, weighted by how often a
    text has them and whatever their case, reaches ``similar_from``; classes are connected groups.  A document like
    no other, or without words (null, empty), is a class of its own.  Each row of ``docs`` gives one row, and rows
    that share a ``doc_id`` share a class.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "sketches")
    sketch(docs).write.parquet(folder)
    sketches = spark.read.parquet(folder)
    copies = sketches.groupBy("copy_key").agg(F.min("doc_id").alias("first")).checkpoint()
    of_copy = (sketches.select("doc_id", "copy_key").join(copies, "copy_key").groupBy("doc_id").agg(F.min("first").alias("first"))
               .checkpoint())
    firsts = of_copy.where("doc_id = first").select("doc_id")
    distinct = sketches.join(firsts, "doc_id")
    pairs = likely_pairs(distinct).checkpoint()
    met = pairs.select("doc_id").union(pairs.select("leader")).distinct()
    shingles = sketches.select("doc_id", "shingles").join(met, "doc_id").checkpoint()
    near = (
        pairs.join(shingles, "doc_id")
        .join(shingles.withColumnsRenamed({"doc_id": "leader", "shingles": "others"}), "leader")
        .where(_similarity("shingles", "others") >= similar_from - 1e-9).select("doc_id", "leader")
    )
    classes = connected(near)
    joined = connected(class_links(distinct, classes, similar_from)).withColumnsRenamed({"doc_id": "part_id", "class_id": "whole_id"})
    classes = (
        firsts.join(classes, "doc_id", "left").withColumn("part_id", F.coalesce("class_id", "doc_id")).join(joined, "part_id", "left")
        .select(F.col("doc_id").alias("first"), F.coalesce("whole_id", "part_id").alias("class_id"))
    )
    return (
        docs.select("doc_id").join(of_copy, "doc_id", "left").join(classes, "first", "left")
        .select("doc_id", F.coalesce("class_id", "first", "doc_id").alias("class_id"))
    )


def document_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of exact and near copies it belongs to, named by its smallest id."""
    return duplicate_classes(read_table(spark, data_dir, "documents"))
