"""Exchange rates valid on a day.

A rate row covers day x when ``data_actual_date <= x <= data_actual_end_date``
(a NULL end covers nothing) and its rate is not NULL. Of several covering rows
the latest start wins, then the highest rate. A currency with no covering row
converts at 1: roubles have no rate rows, and a gap in a foreign rate is
reported by the coverage check rather than guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerspark.functions.money import RATE, to_rate
from ledgerspark.operators.sizing import bounded_broadcast


def _usable(rates: DataFrame) -> DataFrame:
    return (
        rates.select("currency_rk", "data_actual_date", "data_actual_end_date",
                     to_rate("reduced_cource").alias("rate"))
        .filter(F.col("rate").isNotNull() & F.col("data_actual_end_date").isNotNull()
                & F.col("currency_rk").isNotNull())
    )


def rates_on_date(rates: DataFrame, day) -> DataFrame:
    """(currency_rk, rate) for every currency with a covering rate on ``day``."""
    d = F.lit(day).cast("date")
    best = F.max(F.struct("data_actual_date", "rate")).alias("best")
    return (
        _usable(rates)
        .filter((F.col("data_actual_date") <= d) & (F.col("data_actual_end_date") >= d))
        .groupBy("currency_rk").agg(best)
        .select("currency_rk", F.col("best.rate").alias("rate"))
    )


def rate_days(rates: DataFrame, start, end) -> DataFrame:
    """(currency_rk, on_date, rate) for every covered currency-day in [start, end].

    Its size is bounded by currencies times days, not by the fact tables, and
    it is broadcast after that bound is checked.
    """
    lo = F.greatest(F.col("data_actual_date"), F.lit(start).cast("date"))
    hi = F.least(F.col("data_actual_end_date"), F.lit(end).cast("date"))
    best = F.max(F.struct("data_actual_date", "rate")).alias("best")
    days = (
        _usable(rates).filter(lo <= hi)
        .select("currency_rk", "data_actual_date", "rate", F.explode(F.sequence(lo, hi)).alias("on_date"))
        .groupBy("currency_rk", "on_date").agg(best)
        .select("currency_rk", "on_date", F.col("best.rate").alias("rate"))
    )
    return bounded_broadcast(days)


def carried_rates(rates: DataFrame, start, end) -> DataFrame:
    """Rate rows of one day for every currency-day in [start, end] without a rate, with the rate of the latest earlier day that has one.

    The columns are those of ``rates``. Currencies that have no earlier rate get no row.
    """
    first = rates.agg(F.least(F.min("data_actual_date"), F.lit(start).cast("date"))).first()[0] or start
    wanted = rates.where("currency_rk IS NOT NULL").select("currency_rk").distinct().select(
        "currency_rk", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("on_date"), F.lit(None).cast(RATE).alias("rate"), F.lit(True).alias("wanted"))
    known = rate_days(rates, first, end).select("currency_rk", "on_date", "rate", F.lit(False).alias("wanted"))
    days = wanted.union(known).groupBy("currency_rk", "on_date").agg(F.max("rate").alias("rate"), F.bool_or("wanted").alias("wanted"))
    # A task holds one currency's days.
    carried = F.last("rate", ignorenulls=True).over(Window.partitionBy("currency_rk").orderBy("on_date").rowsBetween(Window.unboundedPreceding, -1))
    gaps = days.withColumn("carried", carried).where("wanted AND rate IS NULL AND carried IS NOT NULL")
    filled = {"currency_rk": "currency_rk", "data_actual_date": "on_date", "data_actual_end_date": "on_date", "reduced_cource": "carried"}
    return gaps.select(*[(F.col(filled[f.name]) if f.name in filled else F.lit(None)).cast(f.dataType).alias(f.name) for f in rates.schema])


def with_rate(rows: DataFrame, day_rates: DataFrame, date_col: str = "on_date",
              currency_col: str = "currency_rk") -> DataFrame:
    """Left-join each row's rate on its own date; columns ``rate`` (1 when missing) and ``has_rate``."""
    r = day_rates.select(F.col("currency_rk").alias("_r_cur"), F.col("on_date").alias("_r_day"),
                         F.col("rate").alias("_r_rate"))
    joined = rows.join(
        r, (rows[currency_col] == r["_r_cur"]) & (rows[date_col] == r["_r_day"]), "left"
    )
    return joined.select(
        *[F.col(c) for c in rows.columns],
        F.coalesce(F.col("_r_rate"), F.lit(1).cast(RATE)).alias("rate"),
        F.col("_r_rate").isNotNull().alias("has_rate"),
    )
