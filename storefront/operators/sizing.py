"""Broadcast only what is proven small, and never what is known to be large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table broadcast to every task.  The driver builds each broadcast in its own
# memory, several at once while tables load concurrently; at a few hundred bytes a row
# one stays within tens of MB.
BROADCAST_ROW_LIMIT = 200_000


def is_small(rows: int | None, limit: int | None = None) -> bool:
    return rows is not None and rows <= (BROADCAST_ROW_LIMIT if limit is None else limit)


def broadcast_if_small(dim: DataFrame, rows: int | None, limit: int | None = None) -> DataFrame:
    """Hint a broadcast when the known row count is within ``limit``, else a sorted merge.

    ``rows`` is the count recorded when the table was written.  Without a hint Spark goes by
    compressed sizes, and rows that compress well can be many times larger in the driver's
    memory.  Without ``rows`` the choice is left to Spark.
    """
    if rows is None:
        return dim
    return F.broadcast(dim) if is_small(rows, limit) else dim.hint("merge")
