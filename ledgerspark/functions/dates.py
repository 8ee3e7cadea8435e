"""Dates written in several formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: year first with dashes, or day first with dots, dashes or
# slashes. Years have four digits; days and months one or two.
_YEAR_FIRST = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
_DAY_FIRST = (r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$",
              r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$",
              r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$")


def _iso(year: Column, month: Column, day: Column) -> Column:
    return F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))


def parse_mixed_date(c) -> Column:
    """Parse ``yyyy-M-d``, ``d.M.yyyy``, ``d-M-yyyy`` or ``d/M/yyyy`` text.

    The value is trimmed of spaces first. A value in none of these layouts, or
    naming a day that does not exist (31.02.2018), gives NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    iso = F.when(
        t.rlike(_YEAR_FIRST),
        _iso(F.regexp_extract(t, _YEAR_FIRST, 1), F.regexp_extract(t, _YEAR_FIRST, 2),
             F.regexp_extract(t, _YEAR_FIRST, 3)),
    )
    for pattern in _DAY_FIRST:
        iso = iso.when(
            t.rlike(pattern),
            _iso(F.regexp_extract(t, pattern, 3), F.regexp_extract(t, pattern, 2),
                 F.regexp_extract(t, pattern, 1)),
        )
    return F.try_to_date(iso, "yyyy-MM-dd")
