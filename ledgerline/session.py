"""Session settings that suit these jobs on large inputs.

The jobs never change session settings themselves; call :func:`apply` on a
session you own (runtime SQL settings only, so it works on a running session).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed ones,
    # and turn joins into broadcasts once a side's real size is known.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Runtime bloom filters prune the large side of selective joins.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    # Repeated member names are valid JSON; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Set the recommended runtime settings (and the shuffle partition count, if given)."""
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
