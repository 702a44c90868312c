"""Exactly-once micro-batch output for Structured Streaming jobs.

``foreachBatch`` may run a batch again after a failure, with the same batch
id and the same input (the offsets are logged before the batch runs).  Each
attempt at a batch therefore writes to a folder of its own,
``batch_id=N/attempt=K``; a batch with a committed attempt (``_SUCCESS``) is
skipped, and readers take committed attempts only.  Results are
read back as the union of committed batches; callers reduce them (latest
row per key, or sums) as the job requires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sinks import tables as sink

_PREFIX = "batch_id="
_ATTEMPT = "attempt="


def write_batch_once(df: DataFrame, batch_id: int, path: str, partition_by: list[str] | None = None) -> bool:
    """Write one micro-batch's rows to ``path/batch_id=N`` unless that batch is already committed."""
    spark = df.sparkSession
    folder = f"{path}/{_PREFIX}{batch_id:012d}"
    attempts = sink.child_dirs(spark, folder)
    if any(sink.exists(spark, f"{folder}/{a}/_SUCCESS") for a in attempts):
        return False
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/{_ATTEMPT}{len(attempts):06d}")
    return True


def committed_batches(spark: SparkSession, path: str, after: int = -1) -> dict[int, str]:
    """The folder of the committed attempt of each batch under ``path`` later than ``after``; others are not looked into."""
    out = {}
    for name in sorted(sink.child_dirs(spark, path)):
        if name.startswith(_PREFIX) and int(name[len(_PREFIX):]) > after:
            attempts = [f"{path}/{name}/{a}" for a in sink.child_dirs(spark, f"{path}/{name}")]
            done = [a for a in attempts if sink.exists(spark, f"{a}/_SUCCESS")]
            if done:
                out[int(name[len(_PREFIX):])] = done[0]
    return out


def read_batches(spark: SparkSession, path: str, schema, after: int = -1) -> DataFrame:
    """The committed batches of ``path`` later than ``after`` with their ``batch_id`` (empty with ``schema`` when none)."""
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    folders = list(committed_batches(spark, path, after).values())
    if not folders:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(*folders).select(*full.names)


def latest_batch_value(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch id per key (for update-mode aggregates)."""
    from ledgerline.operators.versions import latest_per_key

    return latest_per_key(df, keys, "batch_id").drop("batch_id")


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a micro-batch log with their ``batch_id``: the newest compacted snapshot, if any,
    plus the batches committed after it.

    The snapshot's rows carry the id of the last batch folded into them, so
    a reduction by key (a sum, or the row of the highest batch) gives the
    same answer on this union as on the whole log.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    versions = sink.snapshot_versions(spark, f"{path}_compacted")
    if not versions:
        return read_batches(spark, path, schema)
    snap = sink.read_snapshot(spark, f"{path}_compacted", full)
    through = snap.agg(F.max("batch_id")).first()[0]
    if through is None:
        return read_batches(spark, path, schema)
    return snap.unionByName(read_batches(spark, path, schema, after=through))


def compact_log(spark: SparkSession, path: str, schema, reduce, partition_by: list[str] | None = None) -> int | None:
    """Fold a micro-batch log into a new compacted snapshot; returns the last batch id folded.

    ``reduce`` maps log rows (with ``batch_id``) to one row per key without
    it; the snapshot stores those rows tagged with the last batch id folded.
    Batches already written are never deleted; readers simply stop reading
    those at or below the snapshot's batch id.
    """
    from pyspark.sql import functions as F

    rows = read_log(spark, path, schema)
    last = rows.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    reduced = reduce(rows).withColumn("batch_id", F.lit(last).cast("bigint"))
    sink.publish_snapshot(reduced.select(*[f.name for f in schema.fields], "batch_id"), f"{path}_compacted", partition_by)
    return last
