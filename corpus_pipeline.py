"""The corpus pipeline: from raw documents to packed training sequences, in five stages.

    run(spark, data_dir)

applies the stages to the ``documents`` table.  Each stage takes (spark, docs, data_dir), returns a DataFrame,
and is written to the shared checkpoint folder before the next one reads it, so a lost executor costs tasks of
one stage only.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.benchmark_leaks import find_leaks
from eventide.llm.encoding import tokenizer_file
from eventide.llm.near_duplicates import duplicate_classes
from eventide.llm.packing import pack_documents
from eventide.llm.quality_votes import judged_documents
from eventide.llm.substring_dedup import drop_repeated_passages
from eventide.session import scratch_path
from eventide.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the weighted votes of the quality rules keep."""
    kept = judged_documents(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of exact and near copies."""
    kept = duplicate_classes(docs).where("doc_id = class_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has; a document with nothing left goes."""
    cut = drop_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark questions or variants of them."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents, each piece with its training sequence and offset."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), release=True)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("sequence packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        folder = scratch_path(spark, stage.__name__)
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
