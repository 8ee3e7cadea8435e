"""Jobs that are stopped, repeated or given more data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators.inputs import Ledger
from ledgerspark.plans import  storage
from ledgerspark.plans import marts as M
from ledgerspark.plans.workspace import new_run_dir
from ledgerspark.sources.tables import read_table
from tests.helpers import assert_same_rows, data_dir

DAY = dt.date(2018, 1, 9)


@pytest.fixture(scope="module")
def ledger(spark):
    return Ledger.from_root(spark, data_dir("sf0.001"))


def test_finished_backfill_computes_changed_postings(spark, ledger):
    paths = M.MartPaths(new_run_dir(spark, "backfill"))
    M.seed_balances(spark, ledger, paths)

    def stop(lo, hi):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        M.fill_balances_resumable(spark, ledger, paths, "2018-01-01", "2018-01-12", 5, on_chunk_written=stop)
    resumed = []
    M.fill_balances_resumable(spark, ledger, paths, "2018-01-01", "2018-01-12", 5, lambda lo, hi: resumed.append(lo.day))
    assert resumed == [6, 11]
    changed = ledger.with_postings(ledger.postings.where(F.col("oper_date") != DAY))
    M.fill_balances_resumable(spark, changed, paths, "2018-01-01", "2018-01-12", 12)
    expected = M.MartPaths(new_run_dir(spark, "expected"))
    M.seed_balances(spark, ledger, expected)
    M.fill_balances(spark, changed, expected, "2018-01-01", "2018-01-12")
    assert_same_rows(M.read_balance(spark, paths).collect(), M.read_balance(spark, expected).collect())


def test_day_without_rows_can_be_filled_twice(spark):
    path = f"{new_run_dir(spark, 'empty')}/t"
    nothing = storage.empty_frame(spark, M.TURNOVER_SCHEMA)
    for _ in range(2):
        storage.replace_days(spark, nothing, path, DAY, DAY)
    assert storage.read_or_empty(spark, path, M.TURNOVER_SCHEMA).count() == 0


def test_month_is_refused_if_tables_break_rules(spark, ledger):
    paths = M.MartPaths(new_run_dir(spark, "refused"))
    broken = ledger.with_postings(ledger.postings.withColumn("oper_date", F.lit(None).cast("date")))
    with pytest.raises(ValueError, match="ledger_postings required:oper_date"):
        M.close_month(spark, broken, paths, "2018-02-01")
    assert not storage.exists(spark, paths.balance) and not storage.exists(spark, paths.turnover)
    assert [r.log_err_code for r in spark.read.parquet(paths.audit).collect()] == ["ValueError"]
