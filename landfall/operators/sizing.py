"""Broadcast a join side only behind a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that jobs copy to every executor instead of shuffling.
BROADCAST_MAX_ROWS = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting just past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that must shuffle both of its sides.

    Spark estimates sizes from compressed files and the types' usual widths. For a few fields taken
    from parsed JSON the estimate is a small part of the real size, and Spark by itself would gather
    such rows on the driver and copy them to every executor.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it passes the size check, else ``df`` held to a shuffled join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else shuffled(df)
