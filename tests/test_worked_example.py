"""Hand-computed ledger cases on small tables built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import accounts as A
from ledgerspark.operators import balances as B
from ledgerspark.operators import turnover as T
from ledgerspark.operators.rates import rate_days

D = dt.date
OPEN = D(2050, 12, 31)

ACCOUNT_SCHEMA = ("data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, "
                  "char_type string, currency_rk bigint, currency_code string")
POSTING_SCHEMA = ("oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount double, "
                  "debet_amount double, feed_file string")
RATE_SCHEMA = ("data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource double, "
               "code_iso_num string")
BALANCE_SCHEMA = "on_date date, account_rk bigint, currency_rk bigint, balance_out double"
CHART_SCHEMA = ("chapter string, chapter_name string, section_number int, section_name string, "
                "subsection_name string, ledger1_account int, ledger1_account_name string, ledger_account int, "
                "ledger_account_name string, characteristic string, start_date date, end_date date")


@pytest.fixture()
def example(spark):
    """Account 1: rouble asset; account 2: dollar liability. Dollar at 50 in December, 60 on 1-15 January."""
    accounts = spark.createDataFrame([
        (D(2018, 1, 1), D(2018, 1, 31), 1, "50001810000000000001", "А", 700, "643"),
        (D(2018, 1, 1), D(2018, 1, 31), 2, "50002840000000000002", "П", 701, "840"),
    ], ACCOUNT_SCHEMA)
    postings = spark.createDataFrame([
        (D(2018, 1, 9), 2, 1, 2.0, 120.0, "ft_posting_f_20180109.csv"),
        (D(2018, 1, 20), 1, 2, 30.0, 1.0, "ft_posting_f_20180120.csv"),
    ], POSTING_SCHEMA)
    rates = spark.createDataFrame([
        (D(2017, 12, 1), D(2017, 12, 31), 701, 50.0, "840"),
        (D(2018, 1, 1), D(2018, 1, 15), 701, 60.0, "840"),
    ], RATE_SCHEMA)
    balances = spark.createDataFrame([
        (D(2017, 12, 31), 1, 700, 100.0),
        (D(2017, 12, 31), 2, 701, 10.0),
    ], BALANCE_SCHEMA)
    chart = spark.createDataFrame([
        ("А", "x", 1, "x", "x", 500, "x", 50001, "x", "А", D(2008, 1, 1), OPEN),
        ("А", "x", 1, "x", "x", 500, "x", 50002, "x", "П", D(2008, 1, 1), OPEN),
    ], CHART_SCHEMA)
    return accounts, postings, rates, balances, chart


def _marts(accounts, postings, rates, balances):
    clean = A.clean_versions(accounts)
    seed = B.opening_seed(balances, clean, rates, D(2017, 12, 31))
    bal = B.balances(postings, clean, rates, D(2018, 1, 1), D(2018, 1, 31), seed)
    turn = T.turnover(postings, clean, rates, D(2018, 1, 1), D(2018, 1, 31))
    return clean, seed, bal, turn


def test_turnover_rows(example):
    accounts, postings, rates, balances, _ = example
    _, _, _, turn = _marts(accounts, postings, rates, balances)
    rows = {(r.on_date, r.account_rk): r for r in turn.collect()}
    assert len(rows) == 4
    a2 = rows[(D(2018, 1, 9), 2)]
    assert a2.credit_amount == Decimal("2") and a2.credit_amount_rub == Decimal("120")
    a2_late = rows[(D(2018, 1, 20), 2)]
    # No dollar rate after 15 January: converted at 1.
    assert a2_late.debet_amount == Decimal("1") and a2_late.debet_amount_rub == Decimal("1")


def test_balances_follow_the_recurrence(example):
    accounts, postings, rates, balances, _ = example
    _, seed, bal, _ = _marts(accounts, postings, rates, balances)
    assert seed.count() + bal.count() == 64
    got = {(r.on_date, r.account_rk): (r.balance_out, r.balance_out_rub) for r in bal.collect()}
    assert got[(D(2018, 1, 8), 1)] == (Decimal("100"), Decimal("100"))
    assert got[(D(2018, 1, 9), 1)] == (Decimal("220"), Decimal("220"))
    assert got[(D(2018, 1, 20), 1)] == (Decimal("190"), Decimal("190"))
    assert got[(D(2018, 1, 8), 2)] == (Decimal("10"), Decimal("500"))
    assert got[(D(2018, 1, 9), 2)] == (Decimal("12"), Decimal("620"))
    assert got[(D(2018, 1, 31), 2)] == (Decimal("11"), Decimal("619"))


def test_reversal_and_self_posting(spark):
    accounts = spark.createDataFrame([(D(2018, 1, 1), OPEN, 1, "40001", "А", 700, "643"),
                                      (D(2018, 1, 1), OPEN, 2, "40002", "П", 700, "643")], ACCOUNT_SCHEMA)
    postings = spark.createDataFrame([
        (D(2018, 1, 5), 2, 1, 50.0, 50.0, "a"),
        (D(2018, 1, 5), 2, 1, -50.0, -50.0, "a"),   # same-day reversal
        (D(2018, 1, 6), 1, 1, 7.0, 7.0, "b"),        # one account on both sides
        (D(2018, 1, 6), 1, 1, 7.0, 7.0, "b"),        # re-delivered copy, merged
        (D(2018, 1, 6), 9, 1, float("nan"), None, "b"),  # unknown credit account, missing amounts
    ], POSTING_SCHEMA)
    rates = spark.createDataFrame([], RATE_SCHEMA)
    turn = T.turnover(postings, A.clean_versions(accounts), rates, D(2018, 1, 1), D(2018, 1, 31)).collect()
    assert [(r.on_date, r.account_rk, r.credit_amount, r.debet_amount) for r in turn] == [
        (D(2018, 1, 6), 1, Decimal("7"), Decimal("7"))]


def test_gap_restarts_and_latin_side_does_not_move(spark):
    accounts = spark.createDataFrame([
        (D(2018, 1, 1), D(2018, 1, 3), 1, "40001", "А", 700, "643"),
        (D(2018, 1, 5), OPEN, 1, "40001", "А", 700, "643"),   # one-day gap on 4 January
        (D(2018, 1, 1), OPEN, 2, "40002", "A", 700, "643"),   # Latin A
        (D(2018, 1, 1), OPEN, 2, "40002", "A", 700, "643"),   # exact repeat, counted once
    ], ACCOUNT_SCHEMA)
    postings = spark.createDataFrame([(D(2018, 1, 2), 2, 1, 5.0, 5.0, "a")], POSTING_SCHEMA)
    balances = spark.createDataFrame([(D(2017, 12, 31), 1, 700, 10.0), (D(2017, 12, 31), 2, 700, None)],
                                     BALANCE_SCHEMA)
    rates = spark.createDataFrame([], RATE_SCHEMA)
    clean = A.clean_versions(accounts)
    seed = B.opening_seed(balances, clean, rates, D(2017, 12, 31))
    assert {(r.account_rk, r.balance_out, r.balance_out_rub) for r in seed.collect()} == {
        (1, Decimal("10"), Decimal("10")), (2, None, Decimal("0"))}
    bal = B.balances(postings, clean, rates, D(2018, 1, 1), D(2018, 1, 6), seed)
    got = {(r.on_date, r.account_rk): r.balance_out for r in bal.collect()}
    assert got[(D(2018, 1, 3), 1)] == Decimal("15")
    assert (D(2018, 1, 4), 1) not in got
    assert got[(D(2018, 1, 5), 1)] == Decimal("0")
    assert got[(D(2018, 1, 2), 2)] == Decimal("0")


def test_conflicting_versions_leave_the_account_out(spark):
    accounts = spark.createDataFrame([
        (D(2018, 1, 1), OPEN, 1, "40001", "А", 700, "643"),
        (D(2018, 1, 1), D(2018, 2, 1), 1, "40001", "А", 700, "643"),
        (D(2018, 1, 1), OPEN, 2, "40002", "П", 700, "643"),
    ], ACCOUNT_SCHEMA)
    active = A.active_on_date(A.clean_versions(accounts), D(2018, 1, 10)).collect()
    assert [r.account_rk for r in active] == [2]


def test_overlapping_versions_pick_latest_start(spark):
    accounts = spark.createDataFrame([
        (D(2018, 1, 1), D(2018, 1, 31), 1, "40001", "А", 700, "643"),
        (D(2018, 1, 10), D(2018, 1, 15), 1, "40001", "П", 701, "840"),
    ], ACCOUNT_SCHEMA)
    spine = A.account_day_spine(A.clean_versions(accounts), D(2018, 1, 9), D(2018, 1, 16)).collect()
    sides = {r.on_date: r.char_type for r in spine}
    assert sides[D(2018, 1, 9)] == "А" and sides[D(2018, 1, 10)] == "П"
    assert sides[D(2018, 1, 15)] == "П" and sides[D(2018, 1, 16)] == "А"


def test_rate_interval_ends_are_inclusive_and_open_end_never_covers(spark):
    rates = spark.createDataFrame([
        (D(2018, 1, 1), D(2018, 1, 2), 701, 60.0, "840"),
        (D(2018, 1, 3), None, 701, 70.0, "840"),
        (D(2018, 1, 2), D(2018, 1, 2), 702, None, "978"),
    ], RATE_SCHEMA)
    got = {(r.currency_rk, r.on_date): r.rate for r in rate_days(rates, D(2018, 1, 1), D(2018, 1, 4)).collect()}
    assert got == {(701, D(2018, 1, 1)): Decimal("60"), (701, D(2018, 1, 2)): Decimal("60")}


def test_roll_forward_check_finds_stale_days(example):
    accounts, postings, rates, balances, _ = example
    clean, seed, bal, turn = _marts(accounts, postings, rates, balances)
    mart = seed.unionByName(bal)
    assert B.roll_forward_breaks(mart, turn, clean, D(2018, 1, 1), D(2018, 1, 31)).count() == 0
    # The 20 January posting is recomputed away but later balances are not restated.
    stale_turn = turn.filter(F.col("on_date") != D(2018, 1, 20))
    breaks = B.roll_forward_breaks(mart, stale_turn, clean, D(2018, 1, 1), D(2018, 1, 31)).collect()
    assert {(r.on_date, r.account_rk) for r in breaks} == {(D(2018, 1, 20), 1), (D(2018, 1, 20), 2)}
