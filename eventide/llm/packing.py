"""Tokenised documents packed into as few fixed-size training sequences as possible (best-two-fit).

The packing is planned on the histogram of piece lengths, which has at most ``capacity`` rows however large
the corpus is.  The plan is exact for all pieces at once, so no partition leaves its own half-filled sequences.
Each piece then finds its place by its rank among pieces of equal length; the ranks come from per-task counters
and small prefix sums, so no length, however common, gathers in one task.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.encoding import encoder, tokenizer_file
from eventide.session import scratch_path
from eventide.sources.tables import read_table

CAPACITY = 2048
END_ID = 0


def _fullest_pair(have: np.ndarray, room: int) -> tuple[int, int]:
    """The two available lengths with the greatest sum that fits ``room``; (0, 0) if no two fit."""
    if room < 2:
        return 0, 0
    lengths = np.flatnonzero(have[:room])
    lengths = lengths[lengths > 0]
    if not len(lengths):
        return 0, 0
    at = np.searchsorted(lengths, room - lengths, side="right") - 1
    # A length that would pair with itself needs two pieces, else the next shorter one.
    at = np.where((at >= 0) & (lengths[at] == lengths) & (have[lengths] < 2), at - 1, at)
    total = np.where(at >= 0, lengths + lengths[at], 0)
    best = int(total.argmax())
    return (int(lengths[best]), int(lengths[at[best]])) if total[best] else (0, 0)


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """Pack pieces given as length -> count; returns (number of sequences, the lengths in each of them).

    A sequence takes the longest piece left, then again and again the longest that still fits.  If a gap
    remains, its smallest piece goes back when two others fill the widened gap more tightly.  What holds for
    one sequence holds for the next ones too, until a length runs out, so they are planned together.
    """
    have = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        have[length] = count
    plan = []
    while (left := np.flatnonzero(have)).size:
        held, room = [], capacity
        while (fits := left[: np.searchsorted(left, room, side="right")]).size:
            fits = fits[have[fits] > 0]
            if not fits.size:
                break
            held.append(int(fits[-1]))
            have[held[-1]] -= 1
            room -= held[-1]
        while room and len(held) > 1:
            small = held[-1]
            pair = _fullest_pair(have, room + small)
            if sum(pair) <= small:
                break
            have[small] += 1
            held[-1:] = pair
            have[list(pair)] -= 1 if pair[0] != pair[1] else 2
            room += small - sum(pair)
            held.sort(reverse=True)
        need = Counter(held)
        more = min(int(have[length]) // n for length, n in need.items())
        for length, n in need.items():
            have[length] -= more * n
        plan.append((1 + more, held))
    return plan


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
               with_ids: bool = False, release: bool = False) -> DataFrame:
    """Tokenise ``text`` and cut what is longer than ``capacity``; the first piece takes the odd rest.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, and with ``with_ids`` the ids as little-endian unsigned 32-bit integers.  ``task`` and
    ``nth`` number the pieces of each length within the task.  A null or empty text is its end id alone.
    With ``release``, workers give back the memory of known words after each task, for stages that follow.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary, task int, nth long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode_texts, end = encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some, rows = batch.slice(at, 1000), []
                for doc_id, ids in zip(some["doc_id"].to_pylist(), encode_texts.ids(some["text"].to_pylist())):
                    ids += end
                    start, total = 0, len(ids) // 4
                    for piece in range(-(-total // capacity)):
                        length = capacity if piece else (total - 1) % capacity + 1
                        own = ids[4 * start : 4 * (start + length)]
                        rows.append((doc_id, piece, start, length, zlib.crc32(own), own if with_ids else None, task,
                                     seen[length]))
                        seen[length] += 1
                        start += length
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=[f.split()[0] for f in schema.split(", ")])
        if release:
            encode_texts.known.clear()

    pieces = docs.select("doc_id", "text").mapInArrow(cut, schema)
    return pieces if with_ids else pieces.drop("ids")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` in that sequence.

    ``pieces`` must be stored (written or checkpointed), as it is read several times; it needs the columns
    ``length``, ``task`` and ``nth`` of ``cut_pieces``.  Sequences have no gaps.  An empty table stays empty.
    """
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    histogram = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}

    # Runs of ranks: pieces `first` and on of a length go to `sequence` and on, all at the same offset.
    runs, sequence, used = [], 0, Counter()
    for times, held in plan_sequences(histogram, capacity):
        offset = 0
        for length in held:
            runs.append((length << 44 | used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    key, first, place = np.array(sorted(runs), np.int64).reshape(-1, 3).T

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wanted = (length.to_numpy(np.int64) << 44) | rank.to_numpy(np.int64)
        run = np.searchsorted(key, wanted, side="right") - 1
        return pd.DataFrame({"sequence_id": first[run] + wanted - key[run], "offset": place[run]})

    return (
        pieces.join(offsets, ["task", "length"])
        .withColumn("at", find("length", F.col("before") + F.col("nth")))
        .select(*[c for c in pieces.columns if c not in ("task", "nth")], "at.sequence_id", "at.offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = True,
                   release: bool = False) -> DataFrame:
    """Tokenise, cut and pack all documents; returns their pieces, by default with their token ids."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "pieces")
    cut_pieces(docs, tokenizer, capacity, with_ids=with_ids, release=release).write.parquet(folder)
    return pack_pieces(spark.read.parquet(folder), capacity)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequence and offset of every document piece, with the checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=False)
