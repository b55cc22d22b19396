"""The language of web pages from text, markup and address, weighed together by Bayes' rule.

The text's likelihood comes from letter triples counted in documents of known language.  The declared markup
language counts as much as it has proved right, and the host's prior is smoothed through its domain and its
address suffix, so a host with few pages leans on what surrounds it.  Both are grouped sums over all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.hashing import PIECE
from eventide.session import checkpoint_root
from eventide.sources.tables import read_table

#: Hashed letter triples that a language is described by.
TRIPLES = 1 << 14
#: Neighbouring triples overlap; this share of their evidence is taken as independent.
INDEPENDENT = 0.2
#: Pages that a level's parent counts for, when its prior is smoothed.
PARENT_PAGES = 5.0
#: Parts of a page that are not its own text, and all other tags.
NOT_TEXT = r"(?is)<(script|style|nav|footer|head)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;"

_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32
_LOWER[[b for b in range(128) if not chr(b).isalpha()]] = 32


def _triples(raw: bytes) -> np.ndarray:
    x = _LOWER[np.frombuffer(b" " + raw + b" ", np.uint8)]
    return (x[:-2] * 7919 + x[1:-1] * 263 + x[2:] * 31) % TRIPLES


def triple_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``triple`` and ``n``: the letter triples of all texts of each known language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                raw = text.encode()
                own = sums.setdefault(lang, np.zeros(TRIPLES, np.int64))
                for at in range(0, len(raw), PIECE):
                    own += np.bincount(_triples(raw[at : at + PIECE]), minlength=TRIPLES)
        for lang, own in sums.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen)), "triple": pa.array(seen),
                                              "n": pa.array(own[seen])})

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    return known.mapInArrow(count, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n"))


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``lang``, its probability, ``text_lang`` (by text alone) and ``declared`` to every page.

    Pages need ``url`` and ``html``; either may be null and is then no evidence.  Without any document of known
    language all added columns but ``declared`` are null.
    """
    checkpoint_root(pages.sparkSession)
    counted = triple_counts(docs).collect()  # at most TRIPLES rows for each language
    langs = sorted({r.lang for r in counted})
    place = {lang: i for i, lang in enumerate(langs)}
    table = np.full((len(langs), TRIPLES), 0.5)
    for r in counted:
        table[place[r.lang], r.triple] += r.n
    table = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)

    @F.pandas_udf("array<double>")
    def likelihood(texts):
        return texts.map(lambda t: (table[:, _triples(t.encode())].sum(axis=1, dtype=np.float64) * INDEPENDENT).tolist())

    pages = pages.drop("lang", "probability", "text_lang", "declared")
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1))
    pages = pages.withColumn("declared", F.nullif(declared, F.lit("")))
    if not langs:
        return pages.withColumns({"lang": F.lit(None).cast("string"), "probability": F.lit(None).cast("double"),
                                  "text_lang": F.lit(None).cast("string")})
    each = range(len(langs))

    def normalised(logs: Column) -> Column:
        odds = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
        return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"://([^/?#:]*)", 1))
    seen = (
        pages.withColumns({"_host": host, "_text": likelihood(F.regexp_replace(F.coalesce("html", F.lit("")), NOT_TEXT, " "))})
        .withColumns({"_suffix": F.substring_index("_host", ".", -1), "_domain": F.substring_index("_host", ".", -2)})
    )
    key = ["_suffix", "_domain", "_host"]
    evidence = seen.select(*key, "declared", "_text").withColumn("p", normalised(F.col("_text")))
    sums = evidence.groupBy(*key, "declared").agg(*[F.sum(F.col("p")[i]).alias(f"s{i}") for i in each]).checkpoint()

    def level(by: list[str], parent: DataFrame | None) -> DataFrame:
        """Language shares at one level of the address, leaning on the level above."""
        own = sums.groupBy(*by).agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in each])
        if parent is not None:
            own = own.join(parent, by[:-1])
        above = [F.col(f"prior{i}") if parent is not None else F.lit(1 / len(langs)) for i in each]
        total = sum((F.col(f"s{i}") for i in each), F.lit(PARENT_PAGES))
        return own.select(*by, *[((F.col(f"s{i}") + PARENT_PAGES * above[i]) / total).alias(f"prior{i}") for i in each])

    hosts = level(key, level(key[:2], level(key[:1], None)))
    hosts = hosts.select("_host", F.array(*[F.log(f"prior{i}") for i in each]).alias("_prior"))
    said = sums.where("declared is not null").groupBy("declared").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in each])
    of_lang = said.agg(*[F.sum(f"s{i}") for i in each]).first()
    said = said.select("declared", F.array(*[F.log((F.col(f"s{i}") + 0.5) / ((of_lang[i] or 0) + 1)) for i in each]).alias("_said"))
    nothing = F.array(*[F.lit(0.0)] * len(langs))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    name = lambda p: F.get(F.array(*map(F.lit, langs)), (F.array_position(p, F.array_max(p)) - 1).cast("int"))
    return (
        seen.join(hosts, "_host", "left").join(said, "declared", "left")
        .withColumn("_all", normalised(add(add(F.col("_text"), F.coalesce("_said", nothing)), F.coalesce("_prior", nothing))))
        .withColumns({"lang": name(F.col("_all")), "probability": F.array_max("_all"), "text_lang": name(F.col("_text"))})
        .select(*pages.columns, "lang", "probability", "text_lang")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's language with its probability, and what its text alone and its markup say."""
    pages = read_table(spark, data_dir, "pages")
    found = identify_languages(pages, read_table(spark, data_dir, "documents"))
    return found.select("page_id", "lang", "probability", "text_lang", "declared")
