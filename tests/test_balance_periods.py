"""Balances are computed per movement, not per day, and replace what was stored."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators import accounts as A
from ledgerspark.operators import balances as B
from ledgerspark.plans import storage
from ledgerspark.plans.marts import TURNOVER_SCHEMA
from ledgerspark.plans.workspace import new_run_dir
from tests.helpers import assert_same_rows

D = dt.date
START, END = D(2018, 1, 1), D(2018, 6, 30)
PERIODS = "account_rk bigint, since date, until date, balance_out decimal(23,8), balance_out_rub decimal(23,8)"


def _clean(spark):
    return A.clean_versions(spark.createDataFrame([
        (D(2018, 1, 1), D(2018, 3, 31), 1, "40001", "А", 700, "643"), (D(2018, 4, 1), D(2050, 12, 31), 1, "40001", "А", 700, "643"),
        (D(2018, 2, 1), D(2050, 12, 31), 2, "40002", "П", 700, "643")], ", ".join(
            f"{c} {t}" for c, t in zip(A.VERSION_COLUMNS, ("date", "date", "bigint", "string", "string", "bigint", "string")))))


def test_days_without_movement_share_a_row(spark):
    sums = spark.createDataFrame([(D(2018, 3, 5), 1, Decimal(0), Decimal(7)), (D(2018, 1, 5), 2, Decimal(9), Decimal(0)), (D(2018, 2, 1), 2, Decimal(4), Decimal(0))],
                                 "oper_date date, account_rk bigint, credit_amount decimal(23,8), debet_amount decimal(23,8)")
    rates = spark.createDataFrame([], "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource double, code_iso_num string")
    seed = spark.createDataFrame([(1, Decimal(10), Decimal(11)), (2, Decimal(5), Decimal(5))], "account_rk bigint, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    periods = B.balance_periods(None, _clean(spark), rates, START, END, seed, sums)
    assert_same_rows(periods.select("account_rk", "since", "until", "balance_out", "balance_out_rub").collect(), [
        (1, START, D(2018, 3, 4), Decimal(10), Decimal(11)), (1, D(2018, 3, 5), END, Decimal(17), Decimal(18)), (2, D(2018, 2, 1), END, Decimal(4), Decimal(4))])


def test_roll_forward_check_reads_the_balances_once(spark, tmp_path):
    days = spark.createDataFrame([(D(2018, 1, 1), 1, Decimal(3), Decimal(3)), (D(2018, 1, 2), 1, Decimal(3), Decimal(4))],
                                 "on_date date, account_rk bigint, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    days.write.parquet(f"{tmp_path}/balances")
    turnover = spark.createDataFrame([(D(2018, 1, 1), 1, Decimal(0), Decimal(0), Decimal(3), Decimal(3))], "on_date date, account_rk bigint, credit_amount decimal(23,8), "
                                     "credit_amount_rub decimal(23,8), debet_amount decimal(23,8), debet_amount_rub decimal(23,8)")
    breaks = B.roll_forward_breaks(spark.read.parquet(f"{tmp_path}/balances"), turnover, _clean(spark), START, END)
    assert [(r.on_date, r.expected_out, r.expected_rub) for r in breaks.collect()] == [(D(2018, 1, 2), Decimal(3), Decimal(3))]
    plan = breaks._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "Relation [" in line and "balance_out" in line]) == 1


def test_stored_days_without_new_rows_are_emptied(spark):
    path = f"{new_run_dir(spark, 'periods')}/t"
    for since, until in ((START, D(2018, 3, 10)), (D(2018, 1, 30), D(2018, 2, 2))):
        storage.replace_periods(spark, spark.createDataFrame([(1, since, until, Decimal(1), Decimal(1))], PERIODS), path, D(2018, 1, 2) if since > START else START, D(2018, 3, 9) if since > START else END)
    kept = {r.on_date for r in spark.read.parquet(path).select("on_date").collect()}
    assert kept == {START, D(2018, 3, 10), *(D(2018, 1, 30) + dt.timedelta(days=i) for i in range(4))}


def test_only_the_wanted_days_are_expanded(spark):
    periods = spark.createDataFrame([(1, START, D(2018, 2, 28), Decimal(1), Decimal(2)), (1, D(2018, 3, 1), END, Decimal(3), Decimal(4))], PERIODS)
    found = B.on_days(periods, [D(2018, 2, 28), D(2018, 1, 31), D(2018, 7, 1), "2018-06-30"]).select(*B.BALANCE_COLUMNS)
    assert_same_rows(found.collect(), [(D(2018, 1, 31), 1, Decimal(1), Decimal(2)), (D(2018, 2, 28), 1, Decimal(1), Decimal(2)), (END, 1, Decimal(3), Decimal(4))])


def test_many_balances_are_written_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(storage, "SHARE_BYTES", 2**20, raising=False)
    start, end = START, D(2018, 1, 2)
    amount = F.pmod(F.xxhash64("id"), F.lit(10**15)).cast("decimal(23,8)")
    periods = spark.range(0, 400_000, 1, 8).select(F.col("id").alias("account_rk"), F.lit(start).alias("since"), F.lit(end).alias("until"), amount.alias("balance_out"))
    path = f"{new_run_dir(spark, 'many')}/balances"
    storage.replace_periods(spark, periods, path, start, end)
    written = spark.read.parquet(path)
    assert [r["count"] for r in written.groupBy("on_date").count().collect()] == [400_000] * 2
    assert len(written.inputFiles()) >= 6  # a file for each task and day
