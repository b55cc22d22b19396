"""A collection of books that can be searched by text, fed load by load.

Descriptions and search texts are turned into vectors by the same hashed bag of words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.inference import hashed_embedding
from eventide.operators.vectors import CONTENT, content_id, group_top_k, l2_norm
from eventide.streaming import sinks

DIM = 512


def _with_vectors(texts: DataFrame, text: str) -> DataFrame:
    embedded = hashed_embedding(texts, F.col(text), DIM, "vector")
    # A text without words is as unlike as can be to all others, not an error.
    return embedded.withColumn("norm", F.greatest(l2_norm(F.col("vector")), F.lit(1e-9)))


def add_books(docs: DataFrame, collection: str, vectors_topic: str, load: int) -> None:
    """Embed the books of a load that the collection lacks, store them whole with their vectors, and publish them.

    A load that is handed in again changes nothing.
    """
    spark = docs.sparkSession
    books = docs.select(*CONTENT).distinct().withColumn("id", content_id(CONTENT))
    if earlier := [folder for n, folder in sinks.committed(spark, collection).items() if n != load]:
        books = books.join(spark.read.parquet(*earlier).select("id"), "id", "left_anti")
    sinks.append_batch(_with_vectors(books, "doc_descr"), collection, load)
    stored = spark.read.parquet(sinks.committed(spark, collection)[load])
    sinks.append_batch(sinks.topic_frame(stored, "id", [*CONTENT, "vector"]), vectors_topic, load)


def search_texts(spark: SparkSession, collection: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best books for every row of ``queries`` (``id`` and ``query``), by cosine similarity.

    Equal descriptions are compared once, so they score equally; ties go by the books' columns.
    """
    books = sinks.read_batches(spark, collection)
    one = F.lit(0).alias("all")
    texts = books.groupBy("doc_descr").agg(F.any_value("vector").alias("vector"), F.any_value("norm").alias("norm"))
    asked = _with_vectors(queries, "query").select(one, F.concat(F.lit("query "), F.col("id").cast("string")).alias("id"), "vector", "norm")
    found = group_top_k(texts.select(one, F.col("doc_descr").alias("id"), "vector", "norm"), ["all"], k, queries=asked)
    best = Window.partitionBy("q_id").orderBy(F.desc("score"), *[F.col(c).asc_nulls_first() for c in CONTENT])
    ranked = found.withColumnRenamed("n_id", "doc_descr").join(books.select(*CONTENT), "doc_descr").withColumn("rank", F.row_number().over(best))
    return queries.withColumn("q_id", F.concat(F.lit("query "), F.col("id").cast("string"))).join(ranked.where(F.col("rank") <= k), "q_id").select(
        "id", "query", "rank", *CONTENT, "score")
