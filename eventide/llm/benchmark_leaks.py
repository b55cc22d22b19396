"""Documents that contain benchmark questions, also with other numbers, names or units put in.

Both sides are reduced to templates: numbers, names and units become typed placeholders, case and punctuation
go.  Texts are also read without placeholders, and with the questions' names as names in any case, so that copies
in other case are found.  Windows of words are joined by hash.  Where they agree, the names behind the placeholders must
correspond one to one between question and document, or the match is a coincidence of form.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.hashing import BYTE_CODES, Words, pieces, words_in
from eventide.sources.tables import read_table

WINDOW = 8
#: Placeholders that a window may have; more would fit almost anything.
MOST_SLOTS = 4
#: Share of a question's windows that a document must have.
LEAK_FROM = 0.4
#: Size of the filter that tells tasks which windows the questions have; it never grows.  A power of two.
FILTER_BITS = 1 << 23

UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg ounce ounces pound pounds ton tons ml l "
         "litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
         "month months year years cent cents dollar dollars euro euros percent degree degrees mph kmh")

#: Capitalised words that are no names.  One that is missing here becomes a placeholder on both sides.
OPENERS = ("a an the this that these those i he she it we you they his her its our your their my there here if when "
           "while as after before because since although once what which who whose why how where is are was were do "
           "does did has have had can could would should in on at by for from of to with without into and or but so "
           "then thus no not each every all some any both one two three find give show let suppose calculate")

# Letters count whatever their case; punctuation does not count.
LETTER_CODES = BYTE_CODES.copy()
LETTER_CODES[65:91] = BYTE_CODES[97:123]
LETTER_CODES[[b for b in range(33, 127) if not chr(b).isalnum()]] = 0
#: Ways to read a text: as it is, with placeholders, and with placeholders for known names in any case too.
READINGS = 3
NUMBER, NAME, UNIT = (np.uint64(i) for i in (1, 2, 3))


@cache
def _hashes_of(listed: str) -> np.ndarray:
    return np.unique(words_in([listed.encode()], LETTER_CODES).hashes)


def _has_bit(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes % np.uint64(FILTER_BITS)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _bits_of(table: DataFrame, column: str) -> np.ndarray:
    """A bit set of the hashes in a column, put together by Spark, 64 bits to a row."""
    bit = F.col(column).bitwiseAND(FILTER_BITS - 1)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))
    rows = table.groupBy(F.shiftright(bit, 6).alias("place")).agg(F.bit_or(one).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 64, "<i8")
    bits[[r.place for r in rows]] = [r.bits for r in rows]
    return bits.view(np.uint8)


def _names(words: Words) -> np.ndarray:
    """Which words are names: the capitalised ones, wherever they stand, but for those that often open sentences."""
    capital = (words.data[words.begins] >= 65) & (words.data[words.begins] <= 90)
    return capital & ~np.isin(words.hashes, _hashes_of(OPENERS))


def name_hashes(table: DataFrame) -> DataFrame:
    """The hash of every name in ``text``, as ``name``."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in pieces(batch["text"].to_pylist()):
                words = words_in(texts, LETTER_CODES)
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(words.hashes[_names(words)]).view(np.int64))], names=["name"])

    return table.select("text").mapInArrow(find, "name long")


def readings(texts: list[bytes], names: np.ndarray) -> list[Words]:
    """The words of some texts as they are, with placeholders, and with placeholders for ``names`` in any case too.

    A word with a digit is a number.  ``names`` is a bit set of hashes.
    """
    words = words_in(texts, LETTER_CODES)
    digits = np.concatenate([[0], np.cumsum((words.data >= 48) & (words.data <= 57))])
    number = digits[words.ends] > digits[words.begins]
    units = np.where(np.isin(words.hashes, _hashes_of(UNITS)), UNIT, words.hashes)
    capital = _names(words)
    return [words] + [dataclasses.replace(words, hashes=np.where(number, NUMBER, np.where(named, NAME, units)))
                      for named in (capital, capital | _has_bit(names, words.hashes))]


def template_windows(table: DataFrame, key: str, window: int, names: np.ndarray, short: Sequence[int],
                     wanted: np.ndarray | None = None) -> DataFrame:
    """Windows of each ``reading`` of ``text`` as ``label``, with their place ``at``, their placeholders' values and the count.

    Each size in ``short`` is a reading of its own: plain windows of that size.  ``wanted`` is a bit set; windows
    whose bit is not set are left out.  Without it, texts are questions, and only whole ones count as short.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in pieces(batch["text"].to_pylist()):
                read = readings(texts, names)
                sized = [(i, words, window) for i, words in enumerate(read)] + [(READINGS + n, read[0], n) for n in short]
                for reading, words, size in sized:
                    slots = (words.hashes > 0) & (words.hashes <= UNIT)
                    labels, owner, at = words.windows(size)
                    labels = labels + np.uint64(reading)
                    sums = np.concatenate([[0], np.cumsum(slots)])
                    good = sums[at + size] - sums[at] <= MOST_SLOTS
                    if size < window and wanted is None:
                        good &= np.diff(words.first)[owner] == size
                    total = np.bincount(owner[good], minlength=len(texts))
                    if wanted is not None:
                        good &= _has_bit(wanted, labels)
                    labels, owner, at = labels[good], owner[good], at[good]
                    values = [[words.data[words.begins[i] : words.ends[i]].tobytes().decode().strip(".,;:!?()\"'").lower()
                               for i in range(a, a + size) if slots[i]] for a in at.tolist()]
                    named = [(words.hashes[a : a + size] == NAME)[slots[a : a + size]] for a in at.tolist()]
                    yield pa.RecordBatch.from_arrays(
                        [batch[key].slice(begin).take(pa.array(owner)), pa.array(np.full(len(at), reading)),
                         pa.array(labels.view(np.int64)), pa.array(at - words.first[owner]),
                         pa.array(values, pa.list_(pa.string())),
                         pa.array(named, pa.list_(pa.bool_())), pa.array(total[owner])],
                        names=[key, "reading", "label", "at", "slots", "named", "windows"])

    return table.select(key, "text").mapInArrow(
        cut, f"{key} long, reading long, label long, at long, slots array<string>, named array<boolean>, windows long")


def find_leaks(docs: DataFrame, questions: DataFrame, window: int = WINDOW, leak_from: float = LEAK_FROM) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where the document has the question, or a variant of it.

    ``share`` is the part of the question's windows found with consistent values, less those found only with
    clashing ones, in the reading where it is greatest; ``same_values`` whether
    they are the question's own.  A question under ``window`` words must be there
    as a whole, with its own values.  Texts without words and empty tables match nothing.
    """
    names = _bits_of(name_hashes(questions), "name")
    asked = template_windows(questions, "item_id", window, names, range(1, window))
    present = [r.reading for r in asked.select("reading").distinct().collect()]
    short = [i - READINGS for i in present if i > READINGS]
    wanted = _bits_of(asked, "label")
    found = template_windows(docs, "doc_id", window, names, short, wanted).drop("windows", "reading", "named")
    asked = asked.withColumnsRenamed({"at": "item_at", "slots": "item_slots"})
    pairs = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc"), "named")
    places = (
        found.join(asked, "label").groupBy("doc_id", "item_id", "reading", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_list(F.struct("item_at", pairs.alias("pairs"))).alias("met"), F.max("windows").alias("windows"))
        .withColumn("pairs", F.array_distinct(F.flatten("met.pairs")))
        .withColumn("clashing", F.filter("pairs", lambda p: F.exists("pairs", lambda q: _clash(p, q))))
        .withColumn("good", F.filter("met", lambda w: ~F.arrays_overlap(w["pairs"], "clashing")))
        .withColumn("bad", F.filter("met", lambda w: F.arrays_overlap(w["pairs"], "clashing")))
    )
    by_reading = places.groupBy("doc_id", "item_id", "reading").agg(
        F.array_distinct(F.flatten(F.collect_list("good.item_at"))).alias("good"),
        F.array_distinct(F.flatten(F.collect_list("bad.item_at"))).alias("bad"), F.max("windows").alias("windows"),
        F.bool_and(F.forall(F.flatten("good.pairs"), lambda p: p["item"] == p["doc"])).alias("same_values"))
    # A window found with clashing values only speaks against the question, in every reading.
    against = F.size(F.array_except(F.array_distinct(F.flatten(F.collect_list("bad"))), F.flatten(F.collect_list("good"))))
    shares = F.collect_list(F.struct(F.size("good").alias("good"), "windows"))
    return (
        by_reading.groupBy("doc_id", "item_id")
        .agg(against.alias("against"), shares.alias("shares"), F.bool_and("same_values").alias("same_values"))
        .select("doc_id", "item_id", F.array_max(F.transform(
            "shares", lambda s: (s["good"] - F.col("against")) / s["windows"])).alias("share"), "same_values")
        .where(F.col("share") >= leak_from)
    )


def _clash(p: Column, q: Column) -> Column:
    """Whether two pairs of names give one name two counterparts; numbers and units may coincide."""
    return p["named"] & q["named"] & ((p["item"] == q["item"]) != (p["doc"] == q["doc"]))


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark question or a variant of it, with the question."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
