"""Document quality by weak supervision: rules vote or abstain, and their accuracies are estimated from the votes.

No rule has to be right.  Expectation-maximisation over all documents finds how often each rule votes either
way on good and on poor documents, without a label, and a document's posterior probability of being good
decides.  Counting, voting and judging are DataFrame expressions.  The estimation needs only how often each
vote pattern occurs: at most three to the power of the number of rules, however many documents there are.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import BLANKS, words_of
from eventide.session import checkpoint_root
from eventide.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
#: A document is kept if it is good with at least this probability.
KEEP_FROM = 0.5
ROUNDS = 20
#: Votes as counted here: poor, abstaining, good.
VOTES = (-1, 0, 1)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules look at.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``; ``n_dup_lines``, lines with a word
    that equal an earlier line; ``n_repeat_words``, words in three-word windows that the text has twice or
    more; ``n_upper``, capital letters; ``n_shouts``, exclamation marks.  All are 0 for a
    null or empty text.  Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    size = lambda c: F.size(c).cast("long")
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    out = docs.withColumns({"_words": words_of(F.col(text)), "_lines": lines})
    out = out.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    n = F.size("_words")

    def count_of(mark: str) -> Column:
        return F.length(whole) - F.length(F.replace(whole, F.lit(mark), F.lit("")))

    # Windows as hashes of three words, sorted with their places: equal ones become neighbours.
    triples = F.arrays_zip(F.col("_hashes").alias("a"), F.slice("_hashes", 2, F.greatest(n, F.lit(1))).alias("b"),
                           F.slice("_hashes", 3, F.greatest(n, F.lit(1))).alias("c"))
    hashes = F.transform(F.slice(triples, 1, F.greatest(n - 2, F.lit(0))),
                         lambda w, i: F.struct(F.xxhash64(w["a"], w["b"], w["c"]).alias("h"), i.alias("i")))
    out = out.withColumn("_sorted", F.sort_array(hashes))
    pairs = F.arrays_zip(F.col("_sorted").alias("x"), F.slice("_sorted", 2, F.greatest(n, F.lit(1))).alias("y"))
    twice = F.filter(pairs, lambda p: p["x"]["h"] == p["y"]["h"])
    places = F.sort_array(F.array_distinct(F.flatten(F.transform(twice, lambda p: F.array(p["x"]["i"], p["y"]["i"])))))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, i: F.struct((i + 3).alias("end"), (acc["n"] + F.least(F.lit(3), i + 3 - acc["end"])).alias("n")),
        lambda acc: acc["n"].cast("long"))
    return out.withColumns({
        "n_words": size("_words"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": reduce(operator.add, map(count_of, SYMBOLS)).cast("long"),
        "n_dup_lines": size("_lines") - size(F.array_distinct("_lines")),
        "n_repeat_words": covered,
        "n_upper": F.regexp_count(whole, F.lit("[A-Z]")).cast("long"),
        "n_shouts": count_of("!").cast("long"),
    }).drop("_words", "_lines", "_hashes", "_sorted")


def rule_votes() -> dict[str, Column]:
    """Each rule's vote by the columns of ``text_counts``: -1 poor, 1 good, 0 abstains."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))

    def vote(poor: Column, good: Column) -> Column:
        return F.when(poor, -1).when(good, 1).otherwise(0)

    long_enough = F.col("n_words") >= 20
    return {
        "symbols": vote(F.col("n_symbols") > 0.2 * n, long_enough & (F.col("n_symbols") < 0.02 * n)),
        "symbol_share": vote(F.col("n_symbols") > 0.05 * chars, long_enough & (F.col("n_symbols") == 0)),
        "repeats": vote(F.col("n_repeat_words") > 0.3 * n, long_enough & (F.col("n_repeat_words") < 0.1 * n)),
        "repeated_lines": vote(F.col("n_dup_lines") > 5 + 0.02 * n, F.lit(False)),
        "capitals": vote(F.col("n_upper") > 0.3 * chars, long_enough & (F.col("n_upper") < 0.1 * chars)),
        "shouting": vote(F.col("n_shouts") > 0.1 * n, long_enough & (F.col("n_shouts") < 0.02 * n)),
        "word_length": vote((chars > 25 * n) | (chars < 2 * n), F.lit(False)),
    }


def estimate_rules(patterns: dict[tuple[int, ...], int], rounds: int = ROUNDS) -> tuple[float, list[dict[int, float]]]:
    """Expectation-maximisation on the vote patterns: log odds of a good document, and of each rule's votes.

    It starts from the belief that a document with a vote against it is poor.  Rates are smoothed by one
    document, so a rule that never votes, or an empty table, gives no infinite odds.
    """
    good = {p: 0.05 if -1 in p else 0.95 for p in patterns}
    n_rules = len(next(iter(patterns), ()))
    prior, votes = 0.0, [dict.fromkeys(VOTES, 0.0) for _ in range(n_rules)]
    for _ in range(rounds):
        total = [sum(n * g for n, g in zip(patterns.values(), side)) + 1
                 for side in (good.values(), [1 - g for g in good.values()])]
        prior = math.log(total[0] / total[1])
        for rule, odds in enumerate(votes):
            for vote in VOTES:
                fitting = [(n, good[p]) for p, n in patterns.items() if p[rule] == vote]
                for_good = (sum(n * g for n, g in fitting) + 1 / 3) / total[0]
                for_poor = (sum(n * (1 - g) for n, g in fitting) + 1 / 3) / total[1]
                odds[vote] = math.log(for_good / for_poor)
        good = {p: 1 / (1 + math.exp(-max(-50.0, prior + sum(odds[v] for odds, v in zip(votes, p))))) for p in patterns}
    return prior, votes


def judge_quality(counted: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """Add ``base_failed``, the probability ``good`` and the verdict ``kept`` to rows with ``text_counts``.

    ``base_failed`` marks texts under 50 words and those of which over half the words lie in repeated windows;
    they are never kept.
    """
    rules = rule_votes()
    counted = counted.withColumns(rules)
    patterns = {tuple(row[:-1]): row[-1] for row in counted.groupBy(*rules).agg(F.count("*")).collect()}
    prior, votes = estimate_rules(patterns)
    odds = F.lit(prior)
    for rule, found in zip(rules, votes):
        odds = odds + F.when(F.col(rule) == -1, found[-1]).when(F.col(rule) == 1, found[1]).otherwise(found[0])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        counted.withColumns({"base_failed": failed, "good": 1 / (1 + F.exp(-odds))})
        .withColumn("kept", ~F.col("base_failed") & (F.col("good") >= keep_from))
        .drop(*rules)
    )


def judged_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and all that ``text_counts`` and ``judge_quality`` find; each text is read once."""
    checkpoint_root(docs.sparkSession)
    counted = text_counts(docs.select("doc_id", "text")).drop("text").checkpoint()  # a few numbers per document
    return judge_quality(counted)


def document_quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and whether the rules' weighted votes keep it."""
    return judged_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good")
