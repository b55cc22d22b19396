"""Spam scoring of emails and applying the returned flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.scores import probability_flag
from eventide.operators.inference import fit_text_model, positive_probability
from eventide.sources.tables import read_table


def emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """The emails to score, with the spam label where known."""
    return read_table(spark, data_dir, "emails")


def distinct_emails(df: DataFrame) -> DataFrame:
    """Rows equal in ID are copies: keep one per ID."""
    return df.dropDuplicates(["ID"])


def flag_spam(df: DataFrame, model=None) -> DataFrame:
    """Each distinct email with a 0/1 ``Spamflag`` (probability strictly above 0.5).

    Without a model, one is fitted on the labelled emails.
    """
    mails = distinct_emails(df)
    if model is None:
        labelled = mails.where(F.col("is_spam").isNotNull())
        model = fit_text_model(labelled, F.col("Message"), F.col("is_spam"))
    scored = positive_probability(model, mails.select("ID", "Message", "is_spam"), F.col("Message"))
    return scored.withColumn("Spamflag", probability_flag(F.col("p_positive"))).drop("p_positive")


def score_spam(df: DataFrame, model=None) -> DataFrame:
    """ID, spam flag and inference time in epoch ms of each distinct email, without its text."""
    return flag_spam(df, model).select("ID", "Spamflag",
                                       F.unix_millis(F.current_timestamp()).alias("TimestampInference"))


def spam_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 0/1 spam flag and the inference time for every distinct email."""
    return score_spam(emails(spark, data_dir))


def apply_flags(mails: DataFrame, flags: DataFrame) -> DataFrame:
    """Each distinct email with its label as read and the flag published for it elsewhere."""
    return (distinct_emails(mails).join(flags.select("ID", F.col("Spamflag").alias("flag")), "ID", "inner")
            .select("ID", "Message", "is_spam", "flag"))


def emails_with_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct email with its label as read and the flag returned for it."""
    return flag_spam(emails(spark, data_dir)).withColumnRenamed("Spamflag", "flag")
