"""Join points in time to the closed date intervals that contain them."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Block lengths in days.  The longest is longer than any interval between two dates.
_SIZES = tuple(8**k for k in range(9))


def interval_join(points: DataFrame, point: str, intervals: DataFrame, lo: str, hi: str, on: Mapping[str, str] | None = None) -> DataFrame:
    """Pairs (point row, interval row) with ``lo <= point <= hi`` (dates, both ends in).

    A plain ``between`` condition is a nested-loop join.  Instead time is cut into blocks of 1, 8, 64, ... days.  An
    interval takes the shortest blocks that are no shorter than itself, so it touches one or two of them, even if it is
    open until the year 9999.  The join runs on equal blocks, followed by a check of the exact bounds.  A point looks
    in one block of each length that the intervals use, which a first small job finds out.  Overlapping intervals each
    produce their own pair.  ``on`` maps columns of ``points`` to columns of ``intervals`` that must also be equal,
    where null equals null.
    """
    first, last = F.unix_date(F.to_date(lo)), F.unix_date(F.to_date(hi))
    size = F.coalesce(*[F.when(last - first < s, s) for s in _SIZES])
    sized = intervals.filter(F.col(lo) <= F.col(hi)).withColumn("__size", size)
    used = sorted(r[0] for r in sized.select("__size").distinct().collect()) or [1]
    blocks = F.array_distinct(F.array(F.floor(first / F.col("__size")), F.floor(last / F.col("__size"))))
    cut = sized.withColumn("__block", F.explode(blocks)).select("*", F.struct("__size", "__block").alias("__in")).drop("__size", "__block")
    day = F.unix_date(F.to_date(point))
    places = F.array(*[F.struct(F.lit(s).alias("__size"), F.floor(day / s).alias("__block")) for s in used])
    looking = points.filter(F.col(point).isNotNull()).withColumn("__at", F.explode(places))
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in (on or {}).items()]
    condition = reduce(lambda a, b: a & b, same, F.col("__at") == F.col("__in"))
    return looking.join(cut, condition & F.col(point).between(F.col(lo), F.col(hi))).drop("__at", "__in")
