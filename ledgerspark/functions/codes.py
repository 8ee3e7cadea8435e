"""Currency codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.config import ROUBLE_CODES

# A plain decimal number: optional sign, digits with an optional fraction.
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def pad_currency_code(c) -> Column:
    """Raw numeric code to text of at least three digits.

    The trimmed text must be a decimal number; its integer part, truncated
    toward zero, is zero-padded to three digits ('8' and '8.0' give '008',
    '1234' stays). Empty or NULL gives '000'; any other text gives NULL.
    The work is done on the digits as text, so long codes never overflow.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = F.trim(c)
    digits = F.regexp_replace(F.regexp_extract(t, r"^[+-]?([0-9]*)", 1), "^0+", "")
    negative = t.startswith("-") & (digits != "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    padded = F.when(F.length(digits) >= 3, digits).otherwise(F.lpad(digits, 3, "0"))
    padded = F.when(negative, F.concat(F.lit("-"), padded)).otherwise(padded)
    return (
        F.when(c.isNull() | (t == ""), F.lit("000"))
        .when(t.rlike(_NUMBER), padded)
        .otherwise(F.lit(None).cast("string"))
    )


def currency_class(code, rouble_codes=ROUBLE_CODES) -> Column:
    """'rub' for rouble codes, 'val' for any other non-null code, NULL for a NULL code."""
    code = F.col(code) if isinstance(code, str) else code
    return (
        F.when(code.isNull(), F.lit(None).cast("string"))
        .when(code.isin(*rouble_codes), F.lit("rub"))
        .otherwise(F.lit("val"))
    )
