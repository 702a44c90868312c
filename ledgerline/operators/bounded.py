"""Broadcast a side only after proving it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension may have and still be shipped whole to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The check is one small job (``limit(max_rows + 1).count()``) that stops
    reading as soon as the bound is exceeded.  Above the bound the join falls
    back to Spark's own choice (sort-merge, or broadcast by adaptive execution
    once the runtime size is known).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
