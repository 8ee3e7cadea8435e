"""Opening seed and daily closing balances.

The daily rule rolls each account forward by its signed turnover::

    balance(d) = coalesce(balance(d-1), 0) + sign * (debit(d) - credit(d))

with sign +1 for assets, -1 for liabilities and 0 otherwise, for every
account active on d. An account with no active version on d-1 has no
balance there and restarts from 0. Rouble balances accumulate movements at
their own day's rates and are never revalued.

Over a range this recurrence is a running sum per account, restarted at
every gap in activity; only a run that starts on the range's first day
carries the previous day's stored balance in. That turns the day-by-day loop
into one window over a single shuffle by account. A balance changes only on days
with movements, so it is computed once for each stretch of days between them.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerspark.config import as_date
from ledgerspark.functions.ledger import side_sign
from ledgerspark.functions.money import MONEY, convert, to_money, zero
from ledgerspark.operators.accounts import periods_in_range
from ledgerspark.operators.postings import daily_account_sums, distinct_postings, explode_legs, in_range
from ledgerspark.operators.rates import rate_days, rates_on_date, with_rate
from ledgerspark.operators.sizing import bounded_broadcast

WIDE = DecimalType(30, 8)
BALANCE_COLUMNS = ("on_date", "account_rk", "balance_out", "balance_out_rub")


def opening_seed(balances: DataFrame, clean_accounts: DataFrame, rates: DataFrame, seed_day) -> DataFrame:
    """Balance mart rows for the snapshot day.

    Exact repeated snapshot rows count once; an account with two different
    rows that day is ambiguous and left out. Accounts must exist in the
    account dimension (whatever their validity dates). The rouble value uses
    the rate of the row's own currency on the snapshot day.
    """
    day = as_date(seed_day)
    snap = (
        balances.filter(F.col("on_date") == F.lit(day))
        .select("on_date", "account_rk", "currency_rk", "balance_out").dropDuplicates()
    )
    ambiguous = snap.groupBy("account_rk").count().filter(F.col("count") > 1).select("account_rk")
    known = clean_accounts.select("account_rk").distinct()
    snap = snap.join(ambiguous, "account_rk", "left_anti").join(known, "account_rk", "left_semi")
    day_rates = bounded_broadcast(rates_on_date(rates, day)).select(
        F.col("currency_rk").alias("_r_cur"), F.col("rate").alias("_r_rate"))
    snap = snap.join(day_rates, snap["currency_rk"] == day_rates["_r_cur"], "left")
    amount = to_money("balance_out")
    rate = F.coalesce(F.col("_r_rate"), F.lit(1))
    return snap.select(
        "on_date", "account_rk",
        amount.alias("balance_out"),
        convert(F.coalesce(amount, F.lit(0).cast(MONEY)), rate).alias("balance_out_rub"),
    )


def balance_periods(postings: DataFrame | None, clean_accounts: DataFrame, rates: DataFrame, start, end,
                    previous: DataFrame | None = None, sums: DataFrame | None = None) -> DataFrame:
    """Closing balances in [start, end], one row for each stretch of days on which one stays as it is.

    Returns account_rk, since, until, balance_out and balance_out_rub. Every day
    with a movement starts a new row, even if it leaves the balance unchanged.
    ``previous`` holds balances (account_rk, balance_out, balance_out_rub) of
    the day before ``start``: the seed, or stored mart rows when a range is
    resumed. ``sums`` may replace ``postings`` with per account-day credit and
    debit sums (oper_date, account_rk, credit_amount, debet_amount), e.g. the
    stored turnover mart.

    Plan: postings are deduplicated and summed per account-day with partial
    aggregation. Those sums, the periods in which accounts are active and the
    previous balances are shuffled and sorted once by account. Days without a
    movement are not rows here, so the work grows with movements, not with days.
    """
    start, end = as_date(start), as_date(end)
    if sums is None:
        sums = daily_account_sums(explode_legs(distinct_postings(in_range(postings, start, end))))
    else:
        sums = in_range(sums, start, end)
    periods = periods_in_range(clean_accounts, start, end, ("char_type", "currency_rk"))
    earlier = F.lag("hi").over(Window.partitionBy("account_rk").orderBy("on_date"))
    restarts = (F.col("on_date") > F.lit(start)) & F.coalesce(earlier < F.date_sub("on_date", 1), F.lit(True))
    parts = [
        periods.select("account_rk", "on_date", F.struct("hi", "own.char_type", "own.currency_rk", restarts.alias("restarts")).alias("period")),
        sums.select("account_rk", F.col("oper_date").alias("on_date"), F.col("debet_amount").cast(MONEY).alias("debit"), F.col("credit_amount").cast(MONEY).alias("credit")),
    ]
    if previous is not None:
        # The carried balance and its rouble value take the places of the two amounts.
        parts.append(previous.select("account_rk", F.lit(start - _dt.timedelta(days=1)).alias("on_date"),
                                     F.coalesce(F.col("balance_out").cast(MONEY), zero()).alias("debit"), F.coalesce(F.col("balance_out_rub").cast(MONEY), zero()).alias("credit")))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).repartition("account_rk")
    # On a day on which a period starts, it comes before the movement.
    rows = rows.withColumn("kind", F.when(F.col("period").isNotNull(), 0).when(F.col("on_date") >= F.lit(start), 1).otherwise(2))

    by_day = Window.partitionBy("account_rk").orderBy("on_date", "kind")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"own": F.last("period", ignorenulls=True).over(so_far), "next": F.lead("on_date").over(by_day)})
    rows = with_rate(rows.withColumn("currency_rk", F.col("own.currency_rk")), rate_days(rates, start, end))
    # Intermediates are pinned to decimal(30,8): unpinned, each sum and difference
    # widens the type until Spark must drop fraction digits to stay within 38.
    active = F.col("own.hi") >= F.col("on_date")
    sign = F.when(active & (F.col("kind") == 1), side_sign(F.col("own.char_type"))).otherwise(0)
    carried = F.col("kind") == 2
    debit_rub, credit_rub = convert(F.coalesce("debit", zero()), "rate"), convert(F.coalesce("credit", zero()), "rate")
    delta = F.when(carried, F.col("debit")).otherwise(sign * (F.coalesce("debit", zero()) - F.coalesce("credit", zero()))).cast(WIDE)
    delta_rub = F.when(carried, F.col("credit")).otherwise(sign * (debit_rub - credit_rub)).cast(WIDE)
    rows = rows.withColumns({"delta": delta, "delta_rub": delta_rub})
    rows = rows.withColumns({"total": F.sum("delta").over(so_far).cast(WIDE), "total_rub": F.sum("delta_rub").over(so_far).cast(WIDE)})
    # After a gap in activity a balance counts from what had come together before it.
    rows = rows.withColumn("before", F.last(F.when(F.col("period.restarts"), F.struct("total", "total_rub")), ignorenulls=True).over(so_far))
    until = F.least(F.col("own.hi"), F.date_sub("next", 1))
    return rows.filter(active & (until >= F.col("on_date"))).select(
        "account_rk", F.col("on_date").alias("since"), until.alias("until"),
        *[(F.col(total) - F.coalesce(F.col(f"before.{total}"), F.lit(0).cast(WIDE))).cast(MONEY).alias(name)
          for total, name in (("total", "balance_out"), ("total_rub", "balance_out_rub"))])


def balances(postings: DataFrame | None, clean_accounts: DataFrame, rates: DataFrame, start, end,
             previous: DataFrame | None = None, sums: DataFrame | None = None) -> DataFrame:
    """Balance mart rows for [start, end], rolled forward from ``previous``."""
    return each_day(balance_periods(postings, clean_accounts, rates, start, end, previous, sums)).select(*BALANCE_COLUMNS)


def each_day(periods: DataFrame) -> DataFrame:
    """A row with its ``on_date`` for every day from ``since`` to ``until``."""
    return periods.withColumn("on_date", F.explode(F.sequence("since", "until"))).drop("since", "until")


def on_days(periods: DataFrame, days) -> DataFrame:
    """A row with its ``on_date`` for each of the given days that lies between ``since`` and ``until``."""
    wanted = F.array(*[F.lit(day) for day in sorted({as_date(d) for d in days})])
    held = F.filter(wanted, lambda day: (day >= F.col("since")) & (day <= F.col("until")))
    return periods.withColumn("on_date", F.explode(held)).drop("since", "until")


def roll_forward_breaks(balance_mart: DataFrame, turnover_mart: DataFrame, clean_accounts: DataFrame,
                        start, end) -> DataFrame:
    """Stored balance days in [start, end] that do not follow from the day before.

    For each stored balance row the expected value is the stored balance of
    the previous day (0 when there is none) plus the signed turnover stored
    for the day, with the sign of the version active that day. Rows whose
    stored balance differs are returned with both values; a recomputed
    turnover day whose later balances were not restated shows up here.
    """
    start, end = as_date(start), as_date(end)
    day = F.col("on_date")
    stored = balance_mart.filter((day >= F.lit(start - _dt.timedelta(days=1))) & (day <= F.lit(end)))
    moved = turnover_mart.filter((day >= F.lit(start)) & (day <= F.lit(end)))
    periods = periods_in_range(clean_accounts, start, end, ("char_type",))
    # All rows of an account meet in one shuffle. On each day its period comes first, then its turnover, then its balance.
    parts = [
        periods.select("account_rk", "on_date", F.lit(0).alias("kind"), F.struct("hi", "own.char_type").alias("period")),
        moved.select("account_rk", "on_date", F.lit(1).alias("kind"), F.col("debet_amount").alias("a"), F.col("credit_amount").alias("b"),
                     F.col("debet_amount_rub").alias("a_rub"), F.col("credit_amount_rub").alias("b_rub")),
        stored.select("account_rk", "on_date", F.lit(2).alias("kind"), F.col("balance_out").alias("a"), F.col("balance_out_rub").alias("a_rub")),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).repartition("account_rk")
    by_day = Window.partitionBy("account_rk").orderBy("on_date", "kind")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, -1)
    latest = lambda kind: F.last(F.when(F.col("kind") == kind, F.struct("on_date", "a", "b", "a_rub", "b_rub")), ignorenulls=True).over(so_far)
    rows = rows.withColumns({"own": F.last("period", ignorenulls=True).over(so_far), "turn": latest(1), "prev": latest(2)})
    rows = rows.filter((F.col("kind") == 2) & F.col("account_rk").isNotNull() & (day >= F.lit(start)) & (F.col("own.hi") >= day))
    sign = side_sign(F.col("own.char_type"))

    def expected(suffix: str):
        of = lambda row, name, on: F.coalesce(F.when(F.col(f"{row}.on_date") == on, F.col(f"{row}.{name}{suffix}")), zero())
        return (of("prev", "a", F.date_sub(day, 1)) + sign * (of("turn", "a", day) - of("turn", "b", day))).cast(WIDE).cast(MONEY)

    return (
        rows.select("on_date", "account_rk", F.col("a").alias("balance_out"), expected("").alias("expected_out"),
                    F.col("a_rub").alias("balance_out_rub"), expected("_rub").alias("expected_rub"))
        .filter((F.coalesce("balance_out", zero()) != F.col("expected_out"))
                | (F.col("balance_out_rub") != F.col("expected_rub")))
    )
