"""Join helpers: broadcast a side only behind a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, in rows, that is shipped to every executor. Lookup
# tables here hold one row per market, far below this.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a static DataFrame for broadcast when it has at most max_rows rows.

    The check reads at most max_rows + 1 rows. Beyond the bound the side is
    returned unmarked and Spark plans a shuffle join (AQE may still switch to
    broadcast at run time from measured sizes).
    """
    if small.isStreaming:
        return small
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small


def restrict_to(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of df whose key appears in keys (left semi join)."""
    return df.join(broadcast_if_small(keys.select(on).distinct()), on=on, how="left_semi")


def exclude(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of df whose key does not appear in keys (left anti join)."""
    return df.join(broadcast_if_small(keys.select(on).distinct()), on=on, how="left_anti")
