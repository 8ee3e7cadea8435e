"""CSV folders, late rates, report comparison and jobs that go on where they stopped. All rows are made up for the tests."""

import datetime as dt
import pathlib
from decimal import Decimal

import pytest

from ledgerspark.operators import rates
from ledgerspark.operators.inputs import Ledger
from ledgerspark.plans import marts as M
from ledgerspark.plans import runs
from ledgerspark.plans.storage import exists
from ledgerspark.sources import csv_folder
from ledgerspark.sources.tables import read_table
from tests.helpers import data_dir, normalized

DAY = dt.date


def test_lines_of_files_that_are_read_in_parts(spark, tmp_path):
    contents = {"batch_00_1/big one+%.csv": [f"{k};{'x' * (k % 90)}".encode() for k in range(4000)], "batch_00_1/cp1251.csv": ["А;Б\r".encode("cp1251"), b"", b"1;2"],
                "deep/er/one.csv": [b"only"], "none.csv": [], "other.txt": [b"no"]}
    for name, lines in contents.items():
        path = pathlib.Path(tmp_path, "in", name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"".join(x + b"\n" for x in lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        found = csv_folder.receive_lines(spark, f"{tmp_path}/in", f"{tmp_path}/store").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert spark.read.parquet(f"{tmp_path}/store").select("path", "part").distinct().count() > 10
    expected = [(name, k + 1, line) for name, lines in contents.items() if name.endswith(".csv") for k, line in enumerate(lines)]
    assert sorted((r.file_name, r.line_no, bytes(r.line)) for r in found) == sorted(expected)
    sizes = {r.file_name: r.file_bytes for r in csv_folder.files(spark, f"{tmp_path}/in").collect()}
    assert sizes == {name: sum(len(x) + 1 for x in lines) for name, lines in contents.items() if name.endswith(".csv") and lines}


def test_missing_rates_are_carried_forward(spark):
    rows = [(DAY(2018, 1, 2), DAY(2018, 1, 3), 1, 2.5, "840"), (DAY(2018, 1, 6), None, 1, 9.0, None), (DAY(2018, 1, 7), DAY(2018, 1, 7), 1, 3.0, None),
            (DAY(2017, 1, 1), DAY(2017, 1, 2), 2, 7.0, None), (DAY(2018, 1, 1), DAY(2018, 1, 9), 3, None, None)]
    table = spark.createDataFrame(rows, "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource double, code_iso_num string")
    found = rates.carried_rates(table, DAY(2018, 1, 1), DAY(2018, 1, 8))
    assert found.dtypes == table.dtypes
    days = lambda *d: [DAY(2018, 1, x) for x in d]
    expected = [(d, 1, 2.5) for d in days(4, 5, 6)] + [(DAY(2018, 1, 8), 1, 3.0)] + [(d, 2, 7.0) for d in days(*range(1, 9))]
    assert sorted((r.data_actual_date, r.currency_rk, r.reduced_cource) for r in found.collect()) == sorted(expected)


def test_marts_after_late_rates_equal_new_ones(spark):
    root = data_dir("sf0.001")
    changed = runs.rate_gap_restatement(spark, root, (DAY(2018, 2, 1), DAY(2018, 4, 1), DAY(2018, 5, 1))).collect()
    ledger = Ledger.from_root(spark, root)
    late = rates.carried_rates(ledger.rates, DAY(2017, 12, 31), DAY(2018, 4, 30))
    full = ledger.with_rates(ledger.rates.unionByName(late))
    before = {(r.to_date, r.ledger_account): r for r in _report(spark, ledger)}
    after = {(r.to_date, r.ledger_account): r for r in _report(spark, full)}
    totals = lambda r: (r.balance_in_total, r.turn_deb_total, r.turn_cre_total, r.balance_out_total)
    expected = [(*k, *(x for pair in zip(totals(before[k]), totals(after[k]), strict=True) for x in pair)) for k in before if totals(before[k]) != totals(after[k])]
    assert expected and normalized(r[1:] for r in changed) == normalized(expected)


def _report(spark, ledger):
    from ledgerspark.plans.workspace import new_run_dir

    paths = M.MartPaths(new_run_dir(spark, "test"))
    M.seed_balances(spark, ledger, paths)
    M.fill_turnover(spark, ledger, paths, "2018-01-01", "2018-04-30")
    M.fill_balances(spark, ledger, paths, "2018-01-01", "2018-04-30", from_turnover_mart=True)
    M.fill_report(spark, ledger, paths, ["2018-02-01", "2018-04-01", "2018-05-01"])
    return M.read_report(spark, paths).collect()
