"""Joins against small derived tables, broadcast only behind a size check.

Several jobs join the full data against a table with one row per day, per
hour or per sorted partition. Such a table grows with the span of time or
the partition count, not with the data, but that is not a proof: its rows
are counted first. ``bounded`` writes the table to the shared checkpoint
folder (so it is computed once and the count is cheap) and marks it for
broadcast only when it holds at most ``max_rows`` rows; beyond that the
join stays a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.session import checkpoint_root

BROADCAST_MAX_ROWS = 1_000_000


def bounded(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` materialized once, hinted for broadcast if it has at most ``max_rows`` rows."""
    checkpoint_root(small.sparkSession)
    table = small.checkpoint(eager=True)
    return F.broadcast(table) if table.count() <= max_rows else table


def small_or_none(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame | None:
    """``table`` materialized and hinted for broadcast if it has at most ``max_rows`` rows, else None.

    For plans with a cheaper path when one side is small and another way beyond it.
    """
    checkpoint_root(table.sparkSession)
    stored = table.checkpoint(eager=True)
    return F.broadcast(stored) if stored.count() <= max_rows else None
