"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, group: str, order_by: Sequence[Column], sums: Mapping[str, Column], num_partitions: int | None = None) -> DataFrame:
    """Add each of ``sums`` (new name to summand) totalled over the rows of ``group`` up to and including this one.

    ``order_by`` must put the rows of a group in a total order.  The rows are range-partitioned on group and order, so
    a group that holds a large share of them spreads over many tasks.  Each task totals its own slice; what the slices
    before it add up to is broadcast, at most one row for each partition.  A null summand counts as nothing, and null
    is a group like any other.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Written once, as totals and rows must see the same cuts between slices.
    sliced = df.select("*", *[F.coalesce(value, F.lit(0)).alias(f"__of_{name}") for name, value in sums.items()])
    sliced = sliced.repartitionByRange(n, group, *order_by).withColumn("__slice", F.spark_partition_id()).checkpoint()

    within = Window.partitionBy("__slice", group).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("__group").orderBy("__of_slice")
    totals = sliced.groupBy(F.col("__slice").alias("__of_slice"), F.col(group).alias("__group")).agg(*[F.sum(f"__of_{name}").alias(f"__all_{name}") for name in sums])
    carried = totals.select(
        "__of_slice",
        "__group",
        F.lag("__of_slice").over(earlier).alias("__from"),
        *[F.sum(f"__all_{name}").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias(f"__before_{name}") for name in sums],
    ).filter("__from is not null")

    same = (F.col("__slice") == F.col("__of_slice")) & F.col(group).eqNullSafe(F.col("__group"))
    return (
        sliced.select("*", *[F.sum(f"__of_{name}").over(within).alias(f"__own_{name}") for name in sums])
        .join(F.broadcast(carried), same, "left")
        .select(*df.columns, *[(F.col(f"__own_{name}") + F.coalesce(f"__before_{name}", F.lit(0))).alias(name) for name in sums])
    )
