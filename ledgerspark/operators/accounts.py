"""Effective-dated account versions.

A version covers day x when ``data_actual_date <= x <= data_actual_end_date``
(both ends inclusive; a NULL end covers nothing). An account is active on x
when some version covers x, and its active version is the covering one that
starts latest. Exact repeated rows count once; an account that arrives with
two different rows for one ``data_actual_date`` is ambiguous and is left out
everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.config import MAX_DATE, MIN_DATE
from ledgerspark.functions.text import ledger_prefix

VERSION_COLUMNS = ("data_actual_date", "data_actual_end_date", "account_rk", "account_number",
                   "char_type", "currency_rk", "currency_code")
ATTRIBUTES = ("data_actual_end_date", "account_number", "char_type", "currency_rk", "currency_code")


def date_lit(day) -> "F.Column":
    """A date literal; goes through text so that any year converts."""
    return F.lit(day.isoformat()).cast("date")


def conflicting_accounts(versions: DataFrame) -> DataFrame:
    """Accounts holding two different rows for one start date."""
    return (
        versions.select(*VERSION_COLUMNS).dropDuplicates()
        .groupBy("account_rk", "data_actual_date").count()
        .filter(F.col("count") > 1)
        .select("account_rk").distinct()
    )


def clean_versions(versions: DataFrame) -> DataFrame:
    """Distinct versions of unambiguous accounts; (account_rk, data_actual_date) is then a key."""
    distinct = versions.select(*VERSION_COLUMNS).dropDuplicates()
    return distinct.join(conflicting_accounts(versions), "account_rk", "left_anti").select(*VERSION_COLUMNS)


def _covers(day) -> "F.Column":
    return (F.col("data_actual_date") <= day) & (F.col("data_actual_end_date") >= day)


def active_on_date(clean: DataFrame, day) -> DataFrame:
    """The active version of every account on one day, all seven columns as stored."""
    latest = F.max(F.struct("data_actual_date", *ATTRIBUTES)).alias("v")
    return (
        clean.filter(_covers(F.lit(day)))
        .groupBy("account_rk").agg(latest)
        .select(*[F.col(f"v.{c}").alias(c) if c != "account_rk" else F.col(c) for c in VERSION_COLUMNS])
    )


def covering_period(versions: DataFrame, start, end) -> DataFrame:
    """Distinct versions valid for the whole period; partial overlap is not enough."""
    return (
        versions.select(*VERSION_COLUMNS).dropDuplicates()
        .filter((F.col("data_actual_date") <= F.lit(start)) & (F.col("data_actual_end_date") >= F.lit(end)))
    )


def account_day_spine(clean: DataFrame, start, end, columns=("data_actual_date", "char_type", "currency_rk")) -> DataFrame:
    """Every (account, day) in [start, end] with an active version, with that version's columns.

    Each version is clipped to the range and expanded to its days; where
    versions overlap, the latest-starting one wins. The expansion produces
    exactly the output rows (plus overlap duplicates), so its size is that
    of the balance mart itself.
    """
    lo = F.greatest(F.col("data_actual_date"), F.lit(start).cast("date"))
    hi = F.least(F.col("data_actual_end_date"), F.lit(end).cast("date"))
    days = (
        clean.filter(F.col("data_actual_end_date").isNotNull() & (lo <= hi))
        .select("account_rk", "data_actual_date", *[c for c in columns if c != "data_actual_date"],
                F.explode(F.sequence(lo, hi)).alias("on_date"))
    )
    rest = [c for c in columns if c != "data_actual_date"]
    latest = F.max(F.struct("data_actual_date", *rest)).alias("v")
    return (
        days.groupBy("account_rk", "on_date").agg(latest)
        .select("on_date", "account_rk", *[F.col(f"v.{c}").alias(c) for c in columns])
    )


def active_version_for_rows(rows: DataFrame, clean: DataFrame, date_col: str = "on_date",
                            columns=("currency_rk",)) -> DataFrame:
    """Attach the active version's columns to rows keyed by (account_rk, date_col).

    Rows whose account is not active on their date are dropped. This is a
    range join on the account key. With ``columns`` the rows must be unique per
    (account_rk, date_col): the pick of the latest covering version is a window
    over the join result, which the join has already clustered by account.
    Without columns it is a semi-join and rows may repeat.
    """
    v = clean.select(F.col("account_rk").alias("_v_account"), F.col("data_actual_date").alias("_v_start"),
                     F.col("data_actual_end_date").alias("_v_end"),
                     *[F.col(c).alias(f"_v_{c}") for c in columns])
    cond = ((rows["account_rk"] == v["_v_account"])
            & (rows[date_col] >= v["_v_start"]) & (rows[date_col] <= v["_v_end"]))
    if not columns:
        return rows.join(v, cond, "left_semi")
    joined = rows.join(v, cond, "inner")
    w = Window.partitionBy("account_rk", date_col).orderBy(F.col("_v_start").desc())
    picked = joined.withColumn("_v_rank", F.row_number().over(w)).filter(F.col("_v_rank") == 1)
    out_cols = [F.col(c) for c in rows.columns] + [F.col(f"_v_{c}").alias(c) for c in columns
                                                     if c not in rows.columns]
    return picked.select(*out_cols)


def version_apply_intervals(clean: DataFrame) -> DataFrame:
    """For each version, the dates whose facts it describes, ignoring end dates.

    A fact dated x uses the version starting latest on or before x, else the
    account's earliest version. Version i therefore applies from its start (the
    earliest from the beginning of time) up to the day before the next start.
    The intervals of one account do not overlap, so a fact matches exactly one.
    """
    w = Window.partitionBy("account_rk").orderBy("data_actual_date")
    return (
        clean.withColumn("_rank", F.row_number().over(w))
        .withColumn("_next", F.lead("data_actual_date").over(w))
        .select(
            "account_rk",
            F.when(F.col("_rank") == 1, date_lit(MIN_DATE)).otherwise(F.col("data_actual_date")).alias("apply_from"),
            F.coalesce(F.date_sub(F.col("_next"), 1), date_lit(MAX_DATE)).alias("apply_to"),
            *[c for c in VERSION_COLUMNS if c != "account_rk"],
        )
    )


def distinct_ledger_accounts(versions: DataFrame, start, end) -> DataFrame:
    """Prefixes of account versions valid for the whole period; these are form 101's rows."""
    return (
        versions.filter((F.col("data_actual_date") <= F.lit(start)) & (F.col("data_actual_end_date") >= F.lit(end)))
        .select(ledger_prefix("account_number").alias("ledger_account"))
        .distinct()
    )


def active_periods(clean: DataFrame, attributes) -> DataFrame:
    """The longest runs of days on which an account is active with the same attributes, NULL equalling NULL.

    Returns account_rk, since, until and the attributes of the active version in
    ``own``. Periods of an account never overlap. The active version is looked up
    once for each stretch between two days on which some version starts or has ended, not for each day.
    """
    clean = clean.where("data_actual_date <= data_actual_end_date")
    changes = clean.select("account_rk", F.explode(F.array("data_actual_date", F.date_add("data_actual_end_date", 1))).alias("since")).distinct()
    by_day = Window.partitionBy("account_rk").orderBy("since")
    stretches = changes.withColumn("until", F.date_sub(F.lead("since").over(by_day), 1)).where("until IS NOT NULL")
    own = clean.withColumnRenamed("account_rk", "_account")
    active = stretches.join(own, F.col("account_rk").eqNullSafe(F.col("_account")) & _covers(F.col("since"))).groupBy("account_rk", "since", "until").agg(
        F.max(F.struct("data_actual_date", *attributes)).alias("latest"))
    active = active.select("account_rk", "since", "until", F.struct(*[F.col(f"latest.{c}").alias(c) for c in attributes]).alias("own"))
    goes_on = (F.lag("until").over(by_day) == F.date_sub("since", 1)) & F.lag("own").over(by_day).eqNullSafe(F.col("own"))
    runs = active.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(by_day))
    return runs.groupBy("account_rk", "run").agg(F.min("since").alias("since"), F.max("until").alias("until"), F.first("own").alias("own")).drop("run")


def periods_in_range(clean_accounts: DataFrame, start, end, attributes) -> DataFrame:
    """Periods of activity that touch [start, end], from ``on_date`` to ``hi`` within it, and the attributes in ``own``."""
    touching = clean_accounts.filter((F.col("data_actual_date") <= F.lit(end)) & (F.col("data_actual_end_date") >= F.lit(start)))
    return active_periods(touching, attributes).filter((F.col("since") <= F.lit(end)) & (F.col("until") >= F.lit(start))).select(
        "account_rk", F.greatest("since", F.lit(start)).alias("on_date"), F.least("until", F.lit(end)).alias("hi"), "own")


def repaired_history(versions: DataFrame) -> DataFrame:
    """Versions that never overlap and leave every day's active account attributes as they were.

    One row for each of the account's :func:`active_periods`. Ambiguous accounts have none.
    """
    attributes = [c for c in ATTRIBUTES if c != "data_actual_end_date"]
    return active_periods(clean_versions(versions).where("account_rk IS NOT NULL"), attributes).select(
        F.col("since").alias("data_actual_date"), F.col("until").alias("data_actual_end_date"), "account_rk", *[F.col(f"own.{c}").alias(c) for c in attributes])
