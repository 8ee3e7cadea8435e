"""The balance table stores stretches of days, and each restatement replaces exactly its own days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerspark.plans import marts as M
from ledgerspark.plans.workspace import new_run_dir

JAN, PERIODS = dt.date(2018, 1, 1), "account_rk bigint, since date, until date, balance_out decimal(23,8), balance_out_rub decimal(23,8)"


def _store(spark, paths, amount, first, last, accounts=(1, 2)):
    """Store ``amount`` as the balance of some accounts on days numbered from 1 January."""
    day = lambda n: JAN + dt.timedelta(days=n)
    rows = [(a, day(first), day(last), Decimal(amount), Decimal(amount)) for a in accounts]
    M._replace_balances(spark, spark.createDataFrame(rows, PERIODS), paths, day(first), day(last))


def _held(spark, paths):
    return {((r.on_date - JAN).days, r.account_rk): int(r.balance_out) for r in M.read_balance(spark, paths).collect()}


@pytest.mark.parametrize("later", [(10, 12), (65, 90)])
def test_other_days_keep_their_balances(spark, later):
    paths, expected = M.MartPaths(new_run_dir(spark, "stored")), {}
    for amount, (first, last), accounts in ((1, (0, 70), (1, 2)), (2, later, (1, 2)), (3, (11, 41), (2,)), (4, (12, 13), ())):
        _store(spark, paths, amount, first, last, accounts)
        expected = {k: v for k, v in expected.items() if not first <= k[0] <= last} | {(d, a): amount for d in range(first, last + 1) for a in accounts}
        assert _held(spark, paths) == expected
    assert (M.balances_filled_to(spark, paths) - JAN).days == max(70, later[1])
    some = [JAN + dt.timedelta(days=n) for n in (0, 12, 41, 42)]
    assert {((r.on_date - JAN).days, r.account_rk): int(r.balance_out) for r in M.read_balance_on(spark, paths, some).collect()} == {
        k: v for k, v in expected.items() if k[0] in (0, 12, 41, 42)}
    M.write_daily_balances(spark, paths, f"{paths.root}/daily", some[1], some[2])
    assert {((r.on_date - JAN).days, r.account_rk): int(r.balance_out) for r in spark.read.parquet(f"{paths.root}/daily").collect()} == {
        k: v for k, v in expected.items() if 12 <= k[0] <= 41}


def test_days_without_movement_take_no_room(spark):
    paths = M.MartPaths(new_run_dir(spark, "room"))
    _store(spark, paths, 1, 0, 180)
    assert spark.read.parquet(paths.balance).count() == 2 * 6  # a row for each account and month
    assert len(_held(spark, paths)) == 2 * 181
