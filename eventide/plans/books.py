"""Book documents: vector collection ingest, incremental loads, search and export.

``book_docs`` holds embedded book records sent in two loads.  A document's
identity is its content (name, description, author, year, null equal to
null); ``doc_id`` restarts per load and ``doc_uuid`` is random per send, so
neither is identity.  Ingest is therefore an idempotent upsert by a
content hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.jsonx import doc_key
from eventide.functions.times import NS_PER_MINUTE
from eventide.operators.ordered import sequence_numbers, time_chunk
from eventide.operators.vectors import (CONTENT, approximate_neighbours, content_id, dot, exact_neighbours,
                                        l2_norm, valid_vector)
from eventide.sources.tables import read_table

DIM = 48
TOP_K = 10


def book_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedded book records of both loads."""
    return read_table(spark, data_dir, "book_docs")


def quarantine_vectors(docs: DataFrame, dim: int = DIM) -> DataFrame:
    """Rows whose embedding is missing, of the wrong length or all zero."""
    return docs.where(~F.coalesce(valid_vector(F.col("embeddings"), dim), F.lit(False)))


def collection(docs: DataFrame, dim: int = DIM) -> DataFrame:
    """One entry per content identity with a valid vector: the latest valid row's vector.

    Latest means greatest ``Timestamp``, ties by greatest ``doc_uuid``.  The
    reduction is a partial ``max_by`` aggregate, so re-loading the same
    rows, or resends with a new uuid, leave the collection unchanged.
    """
    valid = docs.where(F.coalesce(valid_vector(F.col("embeddings"), dim), F.lit(False)))
    latest = valid.groupBy(*CONTENT).agg(
        F.max_by(F.col("embeddings"), F.struct("Timestamp", "doc_uuid")).alias("vector"))
    return latest.select(content_id(CONTENT).alias("id"), *CONTENT, "vector", l2_norm(F.col("vector")).alias("norm"))


def collection_entries(docs: DataFrame, dim: int = DIM) -> DataFrame:
    """Collection entries with the whole source row as payload: one per content id, latest valid row."""
    from eventide.operators.records import latest_per_key

    valid = docs.where(F.coalesce(valid_vector(F.col("embeddings"), dim), F.lit(False)))
    keyed = valid.withColumn("id", content_id(CONTENT))
    latest = latest_per_key(keyed, ["id"], ["Timestamp", "doc_uuid"])
    return latest.withColumn("vector", F.col("embeddings")).withColumn("norm", l2_norm(F.col("vector")))


def vector_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vector collection: one entry per content identity, with its latest valid vector, norm and content id."""
    return collection(book_docs(spark, data_dir))


def added_by_second_load(docs: DataFrame, dim: int = DIM) -> DataFrame:
    """Identities with a valid load-2 row and no valid load-1 row: what load 2 embeds and adds."""
    first = collection(docs.where(F.col("load_no") == 1), dim)
    second = collection(docs.where(F.col("load_no") == 2), dim)
    return second.join(first.select("id"), "id", "left_anti").select(*CONTENT)


def vector_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents a second load adds to a collection that already holds the first load."""
    return added_by_second_load(book_docs(spark, data_dir))


def search(coll: DataFrame, query: list[float], k: int = TOP_K) -> DataFrame:
    """The ``k`` documents most cosine-similar to ``query``; ties by content ascending, nulls first.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of those few rows, so nothing is sorted globally.
    """
    q = F.array(*[F.lit(float(x)) for x in query])
    q_norm = sum(float(x) * float(x) for x in query) ** 0.5
    scored = coll.select(*CONTENT, (dot(F.col("vector"), q) / (F.col("norm") * F.lit(q_norm))).alias("score"))
    top = scored.orderBy(F.desc("score"), *[F.col(c).asc_nulls_first() for c in CONTENT]).limit(k)
    w = Window.orderBy(F.desc("score"), *[F.col(c).asc_nulls_first() for c in CONTENT])
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *CONTENT, "score")


def search_text(coll: DataFrame, query: str, k: int = TOP_K, dim: int = DIM) -> DataFrame:
    """Search a collection embedded with ``hashed_embedding`` by a query text embedded the same way."""
    from eventide.operators.inference import hashed_embedding

    spark = coll.sparkSession
    q = hashed_embedding(spark.createDataFrame([(query,)], "q string"), F.col("q"), dim, "v").first().v
    return search(coll, [float(x) for x in q], k)


def semantic_search_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten collection documents most cosine-similar to the all-ones query vector."""
    return search(vector_ingest_job(spark, data_dir), [1.0] * DIM)


def book_neighbors_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ten nearest neighbours by cosine for every document of the collection."""
    return exact_neighbours(vector_ingest_job(spark, data_dir), TOP_K)


def semantic_search_ann(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten nearest neighbours for every document (among those around the same centre), exact scores."""
    return approximate_neighbours(vector_ingest_job(spark, data_dir), TOP_K)


def envelopes(docs: DataFrame) -> DataFrame:
    """Message key ``A`` + zero-padded id, the row as JSON value and a ``uuid`` header."""
    value = F.to_json(F.struct(*[F.col(c) for c in docs.columns]), {"ignoreNullFields": "false"})
    headers = F.array(F.struct(F.lit("uuid").alias("key"), F.encode(F.col("doc_uuid"), "UTF-8").alias("value")))
    return docs.select("doc_uuid", "load_no", "doc_id", doc_key(F.col("doc_id")).alias("key"),
                       F.encode(value, "UTF-8").alias("value"), headers.alias("headers"))


def book_doc_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book record's message key (A + zero-padded id) for publishing, with its uuid."""
    return envelopes(book_docs(spark, data_dir)).select("doc_uuid", "load_no", "doc_id", "key")


def catalog_rows(docs: DataFrame) -> DataFrame:
    """The catalogue in (Timestamp, doc_uuid) order with an index from 0."""
    n = sequence_numbers(docs, ["Timestamp", "doc_uuid"], time_chunk("Timestamp", NS_PER_MINUTE), out="index")
    return n.select("index", "doc_name", "doc_descr", "doc_author", "doc_year", "load_no")


def book_catalog_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book catalogue rows to export as CSV, indexed from 0 in (Timestamp, doc_uuid) order."""
    return catalog_rows(book_docs(spark, data_dir))


# Reference SQL (DuckDB) over views named after the tables.

_COLLECTION_SQL = """
WITH v AS (SELECT * FROM book_docs
           WHERE embeddings IS NOT NULL AND len(embeddings) = 48 AND list_bool_or(list_transform(embeddings, lambda x: x <> 0))),
coll AS (SELECT doc_name, doc_descr, doc_author, doc_year, arg_max(embeddings, (Timestamp, doc_uuid)) AS vector
         FROM v GROUP BY doc_name, doc_descr, doc_author, doc_year),
c AS (SELECT *, sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x::DOUBLE))) AS norm FROM coll)
"""

SEARCH_TOP10_SQL = _COLLECTION_SQL + """,
s AS (SELECT doc_name, doc_descr, doc_author, doc_year,
             list_sum(list_transform(vector, lambda x: x::DOUBLE)) / (norm * sqrt(48.0)) AS score FROM c)
SELECT CAST(row_number() OVER (ORDER BY score DESC, doc_name NULLS FIRST, doc_descr NULLS FIRST,
                                        doc_author NULLS FIRST, doc_year NULLS FIRST) AS INTEGER) AS rank,
       doc_name, doc_descr, doc_author, doc_year, score
FROM s ORDER BY rank LIMIT 10
"""

NEIGHBOURS_TOP10_SQL = _COLLECTION_SQL + """,
ci AS (SELECT row_number() OVER () AS i, * FROM c),
p AS (SELECT q.doc_name AS q_name, q.doc_descr AS q_descr, q.doc_author AS q_author, q.doc_year AS q_year, q.i AS qi,
             n.doc_name AS n_name, n.doc_descr AS n_descr, n.doc_author AS n_author, n.doc_year AS n_year,
             list_dot_product(q.vector::DOUBLE[], n.vector::DOUBLE[]) / (q.norm * n.norm) AS score
      FROM ci q JOIN ci n ON q.i <> n.i)
SELECT q_name, q_descr, q_author, q_year, rank, n_name, n_descr, n_author, n_year, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY qi ORDER BY score DESC, n_name NULLS FIRST, n_descr NULLS FIRST,
                                    n_author NULLS FIRST, n_year NULLS FIRST) AS INTEGER) AS rank FROM p)
WHERE rank <= 10
"""

INCREMENTAL_INGEST_SQL = """
WITH v AS (SELECT * FROM book_docs
           WHERE embeddings IS NOT NULL AND len(embeddings) = 48 AND list_bool_or(list_transform(embeddings, lambda x: x <> 0))),
one AS (SELECT DISTINCT doc_name, doc_descr, doc_author, doc_year FROM v WHERE load_no = 1),
two AS (SELECT DISTINCT doc_name, doc_descr, doc_author, doc_year FROM v WHERE load_no = 2)
SELECT * FROM two EXCEPT SELECT * FROM one
"""

ENVELOPE_SQL = """
SELECT doc_uuid, load_no, doc_id, printf('A%010d', doc_id) AS key FROM book_docs
"""

CATALOG_SQL = """
SELECT row_number() OVER (ORDER BY Timestamp, doc_uuid) - 1 AS index, doc_name, doc_descr, doc_author, doc_year, load_no
FROM book_docs
"""
