"""Each ledger query against an independent SQL statement of its result, at sf0.01."""

from __future__ import annotations

import datetime as _dt

import pytest

from ledgerspark.operators import sql as Q
from ledgerspark.plans import runs
from tests.helpers import assert_same_rows, data_dir, duck

D = _dt.date

CASES = {
    "daily_turnover": (runs.daily_turnover, lambda: Q.load("daily_turnover")),
    "turnover_backfill": (runs.turnover_backfill, lambda: Q.load("turnover_backfill")),
    "posting_legs": (runs.posting_legs, lambda: Q.load("posting_legs")),
    "accounts_active_on_date": (runs.accounts_active_on_date, lambda: Q.load("accounts_active_on_date")),
    "account_rates_on_date": (runs.account_rates_on_date, lambda: Q.load("account_rates_on_date")),
    "accounts_covering_period": (runs.accounts_covering_period, lambda: Q.load("accounts_covering_period")),
    "distinct_ledger_accounts": (runs.distinct_ledger_accounts, lambda: Q.load("distinct_ledger_accounts")),
    "ledger_lookup": (runs.ledger_lookup, lambda: Q.load("ledger_lookup")),
    "account_day_spine": (runs.account_day_spine, lambda: Q.load("account_day_spine")),
    "opening_balance_seed": (runs.opening_balance_seed, lambda: Q.load("opening_balance_seed")),
    "balance_backfill": (runs.balance_backfill, lambda: Q.balance_mart_between("2018-01-01", "2018-06-30")),
    "daily_balance": (runs.daily_balance, lambda: Q.balance_mart_on("2018-01-02")),
    "balance_on_date": (runs.balance_on_date, lambda: Q.balance_mart_on("2018-03-31")),
    "form_101": (runs.form_101, lambda: Q.form_101_for(D(2018, 2, 1))),
    "form_101_range": (runs.form_101_range, lambda: Q.form_101_range([D(2018, m, 1) for m in range(2, 8)])),
    "form_101_compat": (runs.form_101_compat, lambda: Q.form_101_compat(D(2018, 2, 1), D(2018, 3, 1))),
    "form_101_reconciliation": (runs.form_101_reconciliation, lambda: Q.form_101_reconciliation(D(2018, 2, 1))),
    "ledger_totals_by_chapter": (runs.ledger_totals_by_chapter,
                                 lambda: Q.totals_by_chapter([D(2018, m, 1) for m in range(2, 8)])),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", Q.QUALITY)
def test_quality_matches_oracle(spark, name, scale):
    root = data_dir(scale)
    actual = getattr(runs, name)(spark, root)
    expected = duck(root).execute(Q.quality(name)).fetchall()
    assert_same_rows(actual.collect(), expected)


ODD_CASES = ("daily_turnover", "turnover_backfill", "posting_legs", "accounts_active_on_date",
             "account_rates_on_date", "ledger_lookup", "opening_balance_seed", "balance_backfill", "form_101",
             "form_101_compat")
