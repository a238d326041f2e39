"""Results that later steps read again, kept where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quoteflow.session import checkpoint_root


def checkpointed(table: DataFrame) -> DataFrame:
    """The table with its lineage cut, kept in the session's shared checkpoint folder."""
    checkpoint_root(table.sparkSession)
    return table.checkpoint()
