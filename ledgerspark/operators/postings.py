"""Postings: deduplication, double-entry legs and feed control totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import MONEY, to_money

POSTING_COLUMNS = ("oper_date", "credit_account_rk", "debet_account_rk",
                   "credit_amount", "debet_amount", "feed_file")

DEBIT = "debit"
CREDIT = "credit"


def distinct_postings(postings: DataFrame) -> DataFrame:
    """One row per distinct posting over all six columns.

    Spark groups NULL with NULL and NaN with NaN, so re-delivered rows merge
    whatever their missing values. The aggregation is partial on the map
    side, so a row repeated millions of times is merged before the shuffle.
    """
    return postings.select(*POSTING_COLUMNS).dropDuplicates()


def in_range(postings: DataFrame, start=None, end=None) -> DataFrame:
    if start is not None:
        postings = postings.filter(F.col("oper_date") >= F.lit(start))
    if end is not None:
        postings = postings.filter(F.col("oper_date") <= F.lit(end))
    return postings


def explode_legs(postings: DataFrame) -> DataFrame:
    """Each posting as its debit and credit legs: (oper_date, account_rk, side, amount).

    Amounts become exact decimals; NaN and NULL stay NULL. A posting that names
    one account on both sides gives two legs of that account.
    """
    legs = F.array(
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.lit(DEBIT).alias("side"),
                 to_money("debet_amount").alias("amount")),
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.lit(CREDIT).alias("side"),
                 to_money("credit_amount").alias("amount")),
    )
    return postings.select("oper_date", F.inline(legs))


def daily_account_sums(legs: DataFrame) -> DataFrame:
    """Credit and debit sums per (oper_date, account_rk); missing amounts count 0.

    Partial aggregation runs before the shuffle, so an account that is on one
    side of a large share of all postings sends one row per task, not one per leg.
    """
    amount = F.coalesce(F.col("amount"), F.lit(0).cast(MONEY))
    return legs.groupBy("oper_date", "account_rk").agg(
        F.sum(F.when(F.col("side") == CREDIT, amount).otherwise(F.lit(0))).cast(MONEY).alias("credit_amount"),
        F.sum(F.when(F.col("side") == DEBIT, amount).otherwise(F.lit(0))).cast(MONEY).alias("debet_amount"),
    )


def daily_posting_totals(postings: DataFrame) -> DataFrame:
    """Control totals per business day of the distinct postings."""
    p = distinct_postings(postings)
    debit = F.coalesce(to_money("debet_amount"), F.lit(0).cast(MONEY))
    credit = F.coalesce(to_money("credit_amount"), F.lit(0).cast(MONEY))
    return (
        p.groupBy("oper_date")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.sum(debit).cast(MONEY).alias("debet_total"),
            F.sum(credit).cast(MONEY).alias("credit_total"),
            F.count(F.when(debit != credit, F.lit(1))).alias("unequal"),
        )
    )


def duplicate_posting_groups(postings: DataFrame) -> DataFrame:
    """Groups of identical posting rows that occur at least twice, with their count."""
    return (
        postings.groupBy(*POSTING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


FEED_FILE_PATTERN = r"^ft_posting_f_([0-9]{8})\.csv$"


def feed_file_date(feed_file) -> "F.Column":
    """Delivery date in a posting file name ``ft_posting_f_YYYYMMDD.csv``, else NULL."""
    c = F.col(feed_file) if isinstance(feed_file, str) else feed_file
    return F.try_to_date(
        F.when(c.rlike(FEED_FILE_PATTERN), F.regexp_extract(c, FEED_FILE_PATTERN, 1)), "yyyyMMdd"
    )


def late_postings(postings: DataFrame) -> DataFrame:
    """Postings delivered in a file dated after their business day, per file and day."""
    p = distinct_postings(postings).withColumn("file_date", feed_file_date("feed_file"))
    return (
        p.filter(F.col("file_date") > F.col("oper_date"))
        .groupBy("feed_file", "oper_date", "file_date")
        .agg(F.count(F.lit(1)).alias("postings"))
        .select("feed_file", "oper_date", "file_date", "postings",
                F.datediff("file_date", "oper_date").cast("int").alias("days_late"))
    )
