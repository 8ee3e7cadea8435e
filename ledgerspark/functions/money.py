"""Exact decimal money.

Amounts arrive as doubles, or as decimals from staged tables. They are turned into ``decimal(23,8)`` once, at the
edge, so that sums do not depend on partitioning or summation order. Rates are
``decimal(14,8)``: a money value times a rate is then an exact
``decimal(38,16)`` product, rounded half up to 8 places when cast back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(23, 8)
RATE = T.DecimalType(14, 8)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(c: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.when(F.isnan(c.cast("double")), F.lit(None)).otherwise(c)


def to_money(c) -> Column:
    """Amount to ``decimal(23,8)``, rounded half up; NaN and NULL give NULL."""
    c = _col(c)
    return _finite(c).cast(MONEY)


def to_rate(c) -> Column:
    """Rate to ``decimal(14,8)``, rounded half up; NaN and NULL give NULL."""
    c = _col(c)
    return _finite(c).cast(RATE)


def convert(amount, rate) -> Column:
    """Amount times rate, exact, then rounded half up to 8 places."""
    return (_col(amount).cast(MONEY) * _col(rate).cast(RATE)).cast(MONEY)


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def money_sum(c) -> Column:
    """Sum of money values, NULL counting 0, back in the money type."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(MONEY)
