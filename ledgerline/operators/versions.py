"""Keep one row per key: the row with the greatest version column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``version``.

    Planned as ``row_number() = 1`` over a window; Spark adds a partial
    group limit before the shuffle, so each map task already drops older
    versions it holds and only candidates cross the network.  Select the
    columns you need before calling this so the scan stays narrow.
    """
    order = [F.col(version).desc()] + [F.col(c).desc_nulls_last() for c in tiebreak]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")
