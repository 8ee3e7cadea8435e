"""Double-entry sign rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.config import ASSET_SIDE, LIABILITY_SIDE


def side_sign(char_type) -> Column:
    """+1 for an asset account, -1 for a liability, 0 for any other marker.

    Only the Cyrillic markers count; a Latin 'A' moves nothing.
    """
    c = F.col(char_type) if isinstance(char_type, str) else char_type
    return (
        F.when(c == F.lit(ASSET_SIDE), F.lit(1))
        .when(c == F.lit(LIABILITY_SIDE), F.lit(-1))
        .otherwise(F.lit(0))
    )


def signed_movement(char_type, debit, credit) -> Column:
    """Balance change of one day: debit minus credit for assets, the reverse for liabilities."""
    d = F.col(debit) if isinstance(debit, str) else debit
    c = F.col(credit) if isinstance(credit, str) else credit
    return side_sign(char_type) * (F.coalesce(d, F.lit(0)) - F.coalesce(c, F.lit(0)))
