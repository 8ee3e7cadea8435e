"""Independent SQL statements of what the ledger queries return.

Each file states one query's result in plain SQL over the delivered tables,
registered as views under their table names (DuckDB dialect). They serve as
test oracles for the Spark jobs; the jobs never run them.
"""

from __future__ import annotations

import datetime as _dt
from importlib import resources

from ledgerspark.config import report_period


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def on_balances(name: str) -> str:
    """A statement that reads the balance mart."""
    return load(name).replace("@BALANCE_MART@", _strip_comments(load("balance_mart")))


def balance_mart_on(day: str) -> str:
    """Balance mart rows of one day."""
    return f"SELECT * FROM ({_strip_comments(load('balance_mart'))}) WHERE on_date = DATE '{day}'"


def balance_mart_between(start: str, end: str) -> str:
    return (f"SELECT * FROM ({_strip_comments(load('balance_mart'))}) "
            f"WHERE on_date BETWEEN DATE '{start}' AND DATE '{end}'")


def form_101_for(report_day: _dt.date, compat: bool = False) -> str:
    """Form 101 of the month before ``report_day``."""
    start, end, opening = report_period(report_day)
    sql = _strip_comments(load("form_101_period"))
    return (sql.replace("@BALANCE_MART@", _strip_comments(load("balance_mart")))
               .replace("@TURNOVER_MART@", _strip_comments(load("turnover_backfill")))
               .replace("@FROM@", start.isoformat()).replace("@TO@", end.isoformat())
               .replace("@OPEN@", opening.isoformat())
               .replace("@CLOSE_VAL@", (start if compat else end).isoformat()))


def form_101_range(report_days) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({form_101_for(d)})" for d in report_days)


def form_101_compat(first: _dt.date, second: _dt.date) -> str:
    """Two compat runs into an empty table: the second omits ledger accounts the first reported."""
    a, b = form_101_for(first, compat=True), form_101_for(second, compat=True)
    return (f"WITH a AS ({a}), b AS ({b}) SELECT * FROM a UNION ALL "
            f"SELECT * FROM b WHERE ledger_account NOT IN (SELECT ledger_account FROM a)")


def form_101_reconciliation(report_day: _dt.date) -> str:
    return (
        "SELECT from_date, to_date, ledger_account, characteristic, "
        "CAST(balance_out_total - balance_in_total - (CASE characteristic WHEN 'А' THEN 1 ELSE -1 END) "
        "* (turn_deb_total - turn_cre_total) AS DECIMAL(23,8)) AS residual "
        f"FROM ({form_101_for(report_day)}) WHERE characteristic IN ('А', 'П')"
    )


def quality(name: str) -> str:
    """One statement out of ``quality_checks.sql``."""
    text = load("quality_checks")
    chunks = {}
    current = None
    for line in text.splitlines():
        if line.startswith("-- name: "):
            current = line[len("-- name: "):].strip()
            chunks[current] = []
        elif current is not None:
            chunks[current].append(line)
    return "\n".join(chunks[name])


QUALITY = ("rate_coverage_gaps", "unmatched_opening_balances", "chart_coverage_gaps", "key_conflicts",
           "version_overlaps", "pad_currency_code", "daily_posting_totals", "late_postings",
           "duplicate_posting_groups", "drop_exact_duplicates", "unknown_account_legs", "constraint_check")


def totals_by_chapter(report_days) -> str:
    """Form 101 totals per period, chapter and side."""
    return (
        "SELECT from_date, to_date, chapter, characteristic, COUNT(*) AS ledger_accounts, "
        "CAST(SUM(balance_in_total) AS DECIMAL(23,8)) AS balance_in_total, "
        "CAST(SUM(turn_deb_total) AS DECIMAL(23,8)) AS turn_deb_total, "
        "CAST(SUM(turn_cre_total) AS DECIMAL(23,8)) AS turn_cre_total, "
        "CAST(SUM(balance_out_total) AS DECIMAL(23,8)) AS balance_out_total "
        f"FROM ({form_101_range(report_days)}) GROUP BY ALL"
    )
