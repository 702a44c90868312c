"""Writing targets: typed tables, guarded appends, constraint checks and
versioned snapshots.

Targets are Parquet folders.  Every write is one Spark job, which commits its
files only when all tasks succeed, so a failed load leaves the target as it
was.  Replacing a table never deletes the old data in place: a new numbered
``version=N`` folder is written and readers take the newest complete one
(the one with a ``_SUCCESS`` marker).  This assumes a single writer per
target.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SNAPSHOT_PREFIX = "version="


class ConstraintViolation(ValueError):
    """Raised when rows would break a target's key, not-null or length rules."""


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, also used by ``DataFrame.checkpoint()``.

    On a cluster this is the shared location named in ``spark.checkpoint.dir``
    and it must be set.  Only a local-mode session without one gets a fresh
    temporary folder, since its driver and executors share one machine.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base
    if sc.master.startswith("local"):
        import tempfile

        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass explicit target paths")


def work_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for ``job``'s targets under the session's checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/ledgerline/{job}/{uuid.uuid4().hex}"


def ensure_table(spark: SparkSession, path: str) -> None:
    """Create the target folder when absent.  Its schema is declared by readers."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a target with its declared schema, so an empty target still has one."""
    return spark.read.schema(schema).parquet(path)


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path`` in one job (committed wholly or not at all)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def constraint_violations(df: DataFrame, key: list[str] | None = None, not_null: list[str] | None = None,
                          max_lengths: dict[str, int] | None = None, id_column: str | None = None) -> DataFrame:
    """(id, rule) rows for every broken rule: duplicate keys, NULLs, over-long text.

    Rules are ``duplicate_key``, ``<column>_null`` and ``<column>_too_long``;
    lengths count characters.  ``id_column`` names the row identifier in the
    output (defaults to the first key column).
    """
    ident = id_column or (key[0] if key else df.columns[0])
    parts = []
    if key:
        dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        parts.append(dup.select(F.col(ident).alias("id"), F.lit("duplicate_key").alias("rule")))
    checks = []
    for c in not_null or []:
        checks.append(F.when(F.col(c).isNull(), F.lit(f"{c}_null")))
    for c, n in (max_lengths or {}).items():
        checks.append(F.when(F.char_length(F.col(c)) > n, F.lit(f"{c}_too_long")))
    if checks:
        rules = df.select(F.col(ident).alias("id"), F.explode(F.filter(F.array(*checks), lambda r: r.isNotNull())).alias("rule"))
        parts.append(rules)
    if not parts:
        return df.sparkSession.createDataFrame([], "id bigint, rule string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constraints(df: DataFrame, **rules) -> None:
    """Raise :class:`ConstraintViolation` when ``df`` breaks any rule (see :func:`constraint_violations`)."""
    bad = constraint_violations(df, **rules).limit(5).collect()
    if bad:
        raise ConstraintViolation(f"rows break the target's constraints, e.g. {[tuple(r) for r in bad]}")


def snapshot_versions(spark: SparkSession, path: str) -> list[int]:
    """Complete snapshot versions of a replaceable table, oldest first."""
    out = []
    for name in child_dirs(spark, path):
        if name.startswith(_SNAPSHOT_PREFIX) and exists(spark, f"{path}/{name}/_SUCCESS"):
            out.append(int(name[len(_SNAPSHOT_PREFIX):]))
    return sorted(out)


def publish_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Replace the content of table ``path`` with ``df``, wholly or not at all.

    The rows go to a new ``version=N`` folder; it becomes the table's content
    only when the write job commits (``_SUCCESS``).  Earlier versions stay on
    storage for audit or rollback.
    """
    spark = df.sparkSession
    # Number past every version folder, complete or not: a failed write leaves
    # an incomplete folder behind that must not be reused.
    taken = [int(n[len(_SNAPSHOT_PREFIX):]) for n in child_dirs(spark, path) if n.startswith(_SNAPSHOT_PREFIX)]
    version = max(taken, default=0) + 1
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/{_SNAPSHOT_PREFIX}{version:08d}")
    return version


def read_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """The newest complete snapshot of ``path`` (empty, with ``schema``, when there is none)."""
    versions = snapshot_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{_SNAPSHOT_PREFIX}{versions[-1]:08d}")


_LOAD_PREFIX = "load="


def _loads(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """The current generation of a load-by-load table and the folders of its committed loads.

    A generation is current once its first load has committed.
    """
    numbers = sorted((int(n[len(_SNAPSHOT_PREFIX):]) for n in child_dirs(spark, path) if n.startswith(_SNAPSHOT_PREFIX)), reverse=True)
    for number in numbers:
        base = f"{path}/{_SNAPSHOT_PREFIX}{number:08d}"
        done = [f"{base}/{n}" for n in sorted(child_dirs(spark, base)) if exists(spark, f"{base}/{n}/_SUCCESS")]
        if done:
            return number, done
    return max(numbers, default=0), []


def write_load(df: DataFrame, path: str, replace: bool = False) -> None:
    """Add ``df`` to the table at ``path``, or with ``replace`` make it the whole content, in one step.

    Every load has a folder of its own, which counts only once its write has
    committed (``_SUCCESS``): an interrupted load adds and removes nothing.
    """
    spark = df.sparkSession
    current, _ = _loads(spark, path)
    taken = [int(n[len(_SNAPSHOT_PREFIX):]) for n in child_dirs(spark, path) if n.startswith(_SNAPSHOT_PREFIX)]
    generation = max(taken, default=0) + 1 if replace or not current else current
    base = f"{path}/{_SNAPSHOT_PREFIX}{generation:08d}"
    df.write.mode("errorifexists").parquet(f"{base}/{_LOAD_PREFIX}{len(child_dirs(spark, base)):08d}")


def read_loads(spark: SparkSession, path: str, schema) -> DataFrame:
    """The committed loads of the table's current generation (empty, with ``schema``, before the first)."""
    _, folders = _loads(spark, path)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
