"""Daily debit and credit turnover per account, in account currency and roubles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.money import MONEY, convert
from ledgerspark.operators.accounts import active_version_for_rows, periods_in_range
from ledgerspark.operators.postings import daily_account_sums, distinct_postings, explode_legs, in_range
from ledgerspark.operators.rates import rate_days, with_rate

TURNOVER_COLUMNS = ("on_date", "account_rk", "credit_amount", "credit_amount_rub",
                    "debet_amount", "debet_amount_rub")


def nonzero(sums: DataFrame) -> DataFrame:
    """Keep account-days that moved on either side; a posting and its reversal cancel out."""
    return sums.filter((F.col("credit_amount") != 0) | (F.col("debet_amount") != 0))


def turnover(postings: DataFrame, clean_accounts: DataFrame, rates: DataFrame, start, end) -> DataFrame:
    """Turnover mart rows for every day in [start, end] in one plan.

    Distinct postings are split into legs and summed per account-day (partial
    aggregation first, so busy accounts shrink before the shuffle). Only then
    are the sums joined to the period in which the account was active on that day
    with one currency, and to that currency's rate (a broadcast of a
    currency-by-day table). Periods of an account never overlap, so a sum meets at most one.
    Legs of accounts that are unknown or inactive on the day drop out in the
    join.
    """
    sums = nonzero(daily_account_sums(explode_legs(distinct_postings(in_range(postings, start, end)))))
    periods = periods_in_range(clean_accounts, start, end, ("currency_rk",)).select(
        F.col("account_rk").alias("_account"), F.col("on_date").alias("_since"), F.col("hi").alias("_until"), "own.currency_rk")
    rows = sums.withColumnRenamed("oper_date", "on_date").join(
        periods, (F.col("account_rk") == F.col("_account")) & F.col("on_date").between(F.col("_since"), F.col("_until")))
    rows = with_rate(rows, rate_days(rates, start, end))
    return rows.select(
        "on_date", "account_rk",
        F.col("credit_amount").cast(MONEY).alias("credit_amount"),
        convert("credit_amount", "rate").alias("credit_amount_rub"),
        F.col("debet_amount").cast(MONEY).alias("debet_amount"),
        convert("debet_amount", "rate").alias("debet_amount_rub"),
    )


def posting_legs_on_active_accounts(postings: DataFrame, clean_accounts: DataFrame) -> DataFrame:
    """Every leg of every distinct posting whose account is active on the posting day."""
    legs = explode_legs(distinct_postings(postings))
    return active_version_for_rows(legs, clean_accounts, "oper_date", ()).select(
        "oper_date", "account_rk", "side", "amount")


def inactive_legs(postings: DataFrame, clean_accounts: DataFrame) -> DataFrame:
    """Legs that turnover drops, counted and summed per day and side."""
    # Summed per account first, so that a busy account sends few rows to the join.
    legs = explode_legs(distinct_postings(postings)).groupBy("oper_date", "account_rk", "side").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("amount").alias("amount"))
    v = clean_accounts.select(F.col("account_rk").alias("_v_account"), F.col("data_actual_date").alias("_v_start"),
                              F.col("data_actual_end_date").alias("_v_end"))
    cond = ((legs["account_rk"] == v["_v_account"]) & (legs["oper_date"] >= v["_v_start"])
            & (legs["oper_date"] <= v["_v_end"]))
    dropped = legs.join(v, cond, "left_anti")
    return dropped.groupBy("oper_date", "side").agg(
        F.sum("legs").alias("legs"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount"),
    )
