"""Consecutive surrogate keys without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def assign_consecutive_keys(
    df: DataFrame,
    order_by: Sequence[str],
    offset,
    key: str = "new_key",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` = offset + 1-based position of each row in ``order_by`` order.

    ``order_by`` must be a total order (unique per row) for the numbering to
    be repeatable.  ``offset`` is an int or a one-value Column.  Plan:

    1. range-partition on ``order_by`` and sort within partitions, so
       partition ``p`` holds a contiguous slice of the order;
    2. ``monotonically_increasing_id`` then encodes (partition, position);
    3. count rows per partition (one row per partition), turn the counts into
       running start offsets and broadcast them -- their number is the
       partition count, so the broadcast is bounded;
    4. key = offset + start(partition) + position + 1.

    No window ever sees more than one partition's rows, so the work spreads
    over the cluster, and the keys are the same however the input is split.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    ids = F.monotonically_increasing_id()
    # Both uses below must see the same cuts between ranges, so the numbered rows are written once.
    local = ordered.withColumn("__ck_mid", ids).checkpoint().select(
        "*",
        F.shiftright(F.col("__ck_mid"), _PARTITION_SHIFT).alias("__ck_part"),
    ).withColumn("__ck_pos", F.col("__ck_mid") - F.shiftleft(F.col("__ck_part"), _PARTITION_SHIFT))
    counts = local.groupBy("__ck_part").agg(F.count(F.lit(1)).alias("__ck_n"))
    starts = counts.select(
        "__ck_part",
        (F.sum("__ck_n").over(Window.orderBy("__ck_part").rowsBetween(Window.unboundedPreceding, -1))).alias("__ck_start"),
    ).fillna(0, subset=["__ck_start"])
    off = F.lit(offset) if not hasattr(offset, "_jc") else offset
    return (
        local.join(F.broadcast(starts), "__ck_part")
        .withColumn(key, (off + F.col("__ck_start") + F.col("__ck_pos") + 1).cast("bigint"))
        .drop("__ck_mid", "__ck_part", "__ck_pos", "__ck_start")
    )


def rank_within(df: DataFrame, group: str, value: str, tiebreak: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """``rank()`` of ``value`` within ``group`` (ties share a rank, gaps follow), without a per-group window.

    Rows are numbered globally in (group, value, tiebreak) order by
    :func:`assign_consecutive_keys`, whose range partitioning splits a large
    group over many tasks.  A row's rank is then the position of the first
    row with its (group, value) minus the position of its group's first row,
    plus one; both minima are grouped aggregates.
    """
    order_value = (-F.col(value)) if descending else F.col(value)
    keyed = df.withColumn("__v", order_value)
    numbered = assign_consecutive_keys(keyed, [group, "__v", tiebreak], 0, key="__seq")
    group_first = numbered.groupBy(group).agg(F.min("__seq").alias("__g"))
    tie_first = numbered.groupBy(group, "__v").agg(F.min("__seq").alias("__t"))
    return (
        numbered.join(group_first, group)
        .join(tie_first, [group, "__v"])
        .withColumn(name, (F.col("__t") - F.col("__g") + 1).cast("int"))
        .drop("__v", "__seq", "__g", "__t")
    )
