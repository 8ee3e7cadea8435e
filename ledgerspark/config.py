"""Business defaults shared by the jobs.

Every job takes these as parameters; the values here are the ones the ledger
uses when a caller gives none.
"""

from __future__ import annotations

import datetime as _dt

# Day of the year-end balance snapshot that seeds the daily balance mart.
SEED_DAY = _dt.date(2017, 12, 31)
# Business span of the posting feeds.
RANGE_START = _dt.date(2018, 1, 1)
RANGE_END = _dt.date(2018, 6, 30)

# Numeric currency codes that denote roubles (the old and the current code).
ROUBLE_CODES = ("810", "643")
# Account sides: Cyrillic A (asset) and Cyrillic Pe (liability).
ASSET_SIDE = "А"
LIABILITY_SIDE = "П"
# Length of the ledger-account prefix of an account number.
PREFIX_LENGTH = 5

# Field spellings that the feeds use for a missing value.
NULL_TOKENS = ("", "NA", "NULL", "NaN", "nan")

# Bounds used where a version interval is open on one side.
MIN_DATE = _dt.date(1, 1, 1)
MAX_DATE = _dt.date(9999, 12, 31)


def as_date(value) -> _dt.date:
    """Accept a date or an ISO ``yyyy-mm-dd`` string."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def add_months(day: _dt.date, months: int) -> _dt.date:
    """Calendar month shift that clamps to the month's last day, like Spark's add_months."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    for d in (day.day, 30, 29, 28):
        try:
            return _dt.date(year, month, min(day.day, d))
        except ValueError:
            continue
    raise ValueError(day)


def report_period(report_day) -> tuple[_dt.date, _dt.date, _dt.date]:
    """Form 101 period for a report date: (from, to, opening day).

    The period runs from one month before the report date to the day before it;
    the opening balance is taken on the day before the period.
    """
    d = as_date(report_day)
    start = add_months(d, -1)
    end = d - _dt.timedelta(days=1)
    return start, end, start - _dt.timedelta(days=1)
