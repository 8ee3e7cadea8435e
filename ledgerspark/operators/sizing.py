"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension rows below this count are shipped to every task instead of
# shuffling the large side. 200k narrow rows stay well under 50 MB.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The count runs once on the small side only. Above the bound the frame is
    returned unchanged and the join shuffles, with adaptive execution free to
    pick a strategy from runtime statistics.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
