"""Joins against small sides, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``side`` marked for broadcast when it has at most ``max_rows`` rows.

    The rows are counted first (the side is small by construction, so this
    is cheap); a larger side is returned unmarked and joins by shuffling,
    with adaptive execution free to pick the strategy from runtime sizes.
    """
    if side.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(side)
    return side
