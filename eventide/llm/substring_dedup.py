"""Removal of passages that an earlier document already has, found by hashes of word windows.

Every run of ``window`` words is labelled by a 64-bit hash.  Labels are dealt to groups by a hash of the window's
first words, as many as it takes to fill ``PREFIX_BYTES``.  Each group sorts its labels; equal neighbours are a
passage that repeats, and it stays only in the document with the smallest id.  Longer repeats are runs of such
windows.

Documents are dealt into blocks by ascending id.  A block sends each distinct label once and hears back which of
them an earlier block has too; repeats inside a block are found there.  So a passage that a third of the documents
share costs one label per block, and no task sees more than its share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.hashing import WORD_BASE, Words, pieces, stretch_sums, words_in
from eventide.llm.words import words_of
from eventide.sources.tables import read_table

WINDOW = 13
PREFIX_BYTES = 16
#: Bytes of text in one block, on average; a block is held in a task's memory.
BLOCK_BYTES = 12_000_000


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each run of ``window`` words: label, hash of its first words, text and first word."""
    labels, texts, at = words.windows(window)
    far = np.searchsorted(words.ends, words.begins[at] + PREFIX_BYTES) + 1
    return labels, stretch_sums(words.hashes, at, np.minimum(far, at + window), WORD_BASE), texts, at


def _packed(labels: np.ndarray) -> bytes:
    """Ascending labels as compressed differences."""
    gaps = np.diff(labels, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return len(labels).to_bytes(8, "little") + pa.compress(gaps.T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    gaps = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(gaps.T).view(np.uint64).ravel(), dtype=np.uint64)


def _seen_earlier(labels: np.ndarray, owner: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which labels an owner with a smaller id has too; ``owner`` has places in ``ids``, both ascending.

    A sixteenth of the labels is sorted at a time, as sorting takes several times their memory.
    """
    again, share = np.zeros(len(labels), bool), labels.view(np.uint8)[7::8] >> 4
    for i in range(16):
        at = np.flatnonzero(share == i)
        # A stable sort keeps equal labels in the order of their owners, the earliest first.
        at = at[np.argsort(labels[at], kind="stable")]
        ranked, held_by = labels[at], ids[owner[at]]
        heads = np.flatnonzero(np.diff(ranked, prepend=ranked[:1] + np.uint64(1)))
        again[at] = np.repeat(held_by[heads], np.diff(heads, append=len(at))) < held_by
    return again


def _repeats_within(texts: pa.ChunkedArray, ids: np.ndarray, window: int) -> np.ndarray:
    """Of each run of ``window`` words in texts sorted by id: whether a text with a smaller id has it too."""
    labels, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    for begin, some in pieces(x.as_py() for x in texts):
        found, of_text, _ = words_in(some).windows(window)
        labels.append(found)
        owner.append((of_text + begin).astype(np.int32))
    return _seen_earlier(np.concatenate(labels), np.concatenate(owner), ids)


def _without(raw: bytes, words: Words, begin: int, end: int, covered: np.ndarray) -> str:
    """A text without its covered words; what is left keeps its own white space."""
    edges = np.flatnonzero(np.diff(covered[begin:end].astype(np.int8), prepend=0, append=0)) + begin
    offset = words.begins[begin] - (len(raw) - len(raw.lstrip()))
    out, at = [], 0
    for a, b in zip(edges[::2], edges[1::2]):
        out.append(raw[at : words.begins[a] - offset])
        at = words.begins[b] - offset if b < end else len(raw)
    return b"".join([*out, raw[at:]]).decode()


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from ``text`` each word in a run of ``window`` words that starts in a document with a smaller id.

    Keeps all rows and columns and adds ``n_words`` and ``n_removed``.  Runs are judged on the texts as given,
    not on what is left of them.  Texts under ``window`` words, empty and null ones stay as they are; rows that
    share a ``doc_id`` are not earlier than each other.
    """
    size, rows = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    n = 1 + (size or 0) // BLOCK_BYTES
    # A long text counts as several, so that no block has more than about twice its share of bytes or of rows.
    counts_as = F.lit(1) + F.coalesce(F.octet_length("text") * F.lit(rows / (size or 1)), F.lit(0))
    dealt = docs.select("doc_id", F.explode(F.array_repeat(F.lit(0), counts_as.cast("int"))))
    bounds = dealt.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n) if n > 1 and rows else []
    docs = docs.drop("n_words", "n_removed")
    edges = np.unique(np.array(bounds, np.int64)).tolist()
    block = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e < F.col("doc_id"))) if edges else F.lit(0)
    blocks = docs.withColumn("_block", block.cast("int")).repartition(n, "_block")

    def send(table: pa.Table) -> pa.Table:
        labels, groups = [], []
        for _, texts in pieces(x.as_py() for x in table["text"]):
            found = _windows(words_in(texts), window)
            labels.append(found[0])
            groups.append((found[1] % np.uint64(n)).astype(np.int32))
        labels, groups = np.concatenate(labels), np.concatenate(groups)
        order, bounds = np.argsort(groups, kind="stable"), np.cumsum([0, *np.bincount(groups)])
        filled = np.flatnonzero(np.diff(bounds))
        parts = [_packed(np.unique(labels[order[bounds[g] : bounds[g + 1]]])) for g in filled]
        return pa.table({"_group": pa.array(filled, pa.int32()),
                         "_block": pa.array([table["_block"][0].as_py()] * len(parts), pa.int32()),
                         "labels": pa.array(parts, pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("_block")
        held = [_unpacked(x.as_py()) for x in table["labels"]]
        sizes = [len(x) for x in held]
        labels, owner = np.concatenate(held), np.repeat(np.arange(len(held), dtype=np.int32), sizes)
        del held
        again = _seen_earlier(labels, owner, table["_block"].to_numpy())
        bounds = np.cumsum([0, *sizes])
        parts = [_packed(labels[a:b][again[a:b]]) for a, b in zip(bounds, bounds[1:])]
        return pa.table({"_block": table["_block"], "labels": pa.array(parts, pa.binary())})

    out_schema = blocks.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema

    def clean(own: pa.Table, earlier: pa.Table) -> pa.Table:
        own = own.sort_by("doc_id")
        known = np.concatenate([np.zeros(0, np.uint64), *(_unpacked(x.as_py()) for x in earlier["labels"])])
        known.sort()
        texts = own["text"]
        again = _repeats_within(texts, own["doc_id"].to_numpy(), window)
        out, n_words, n_removed, done = [], [], [], 0
        for begin, some in pieces(x.as_py() for x in texts):
            words = words_in(some)
            labels, _, at = words.windows(window)
            hit = again[done : done + len(at)]
            if len(known):
                hit = hit | (known[np.minimum(np.searchsorted(known, labels), len(known) - 1)] == labels)
            hit = at[hit]
            done += len(at)
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, hit, 1)
            np.add.at(change, hit + window, -1)
            covered = np.cumsum(change)[:-1] > 0
            sums = np.concatenate([[0], np.cumsum(covered)])
            removed = sums[words.first[1:]] - sums[words.first[:-1]]
            n_words.append(np.diff(words.first))
            n_removed.append(removed)
            out.append(pa.array([
                _without(raw, words, words.first[i], words.first[i + 1], covered) if removed[i] else texts[begin + i].as_py()
                for i, raw in enumerate(some)], texts.type))
        cleaned = own.set_column(own.column_names.index("text"), "text", pa.chunked_array(out, texts.type))
        return cleaned.append_column("n_words", pa.array(np.concatenate(n_words))).append_column(
            "n_removed", pa.array(np.concatenate(n_removed)))

    shared = (
        blocks.groupBy("_block").applyInArrow(send, "_group int, _block int, labels binary")
        .groupBy("_group").applyInArrow(compare, "_block int, labels binary")
    )
    return blocks.groupBy("_block").cogroup(shared.groupBy("_block")).applyInArrow(clean, out_schema).drop("_block")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, and a digest of the words it keeps."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.array_join(words_of(F.col("text")), " ")
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
