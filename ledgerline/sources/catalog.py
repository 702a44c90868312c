"""Access to the model's tables, from a folder of Parquet files or from DataFrames.

Jobs never read files directly; they ask a :class:`Catalog` for a table and
select the columns they need, so Spark prunes the Parquet read schema and
pushes filters down to the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.bounded import DEFAULT_MAX_BROADCAST_ROWS

# Stored size above which a table is never broadcast, whatever its row count.
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024

_SMALL_CACHE: dict = {}

TABLES = (
    "cities",
    "people",
    "customer_accounts",
    "supplier_accounts",
    "stock_items",
    "stock_item_groups",
    "sales_orders",
    "order_lines",
    "invoices",
    "purchase_orders",
    "purchase_order_lines",
    "purchase_feed",
)


class Catalog:
    """Named tables of the wholesale model.

    ``source`` is either a folder holding ``<name>.parquet`` files or a mapping
    from table name to DataFrame (handy for tests and for chaining jobs).
    """

    def __init__(self, spark: SparkSession, source: str | Mapping[str, DataFrame] | "Catalog"):
        self.spark = spark
        if isinstance(source, Catalog):
            self._frames = dict(source._frames)
            self._root = source._root
        elif isinstance(source, Mapping):
            self._frames = dict(source)
            self._root = None
        else:
            self._frames = {}
            self._root = str(source).rstrip("/")

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._root is None:
                raise KeyError(f"table {name!r} is not in this catalog")
            self._frames[name] = self.spark.read.parquet(f"{self._root}/{name}.parquet")
        return self._frames[name]

    def is_small(self, name: str, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                 max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> bool:
        """Whether table ``name`` holds at most ``max_rows`` rows (and, on disk, ``max_bytes``).

        For a file-backed table the stored size is looked up first (a file
        listing, no scan); only a table small on disk has its rows counted.
        The answer is remembered for file-backed tables, whose inputs do not
        change within a process.
        """
        key = (self._root, name, max_rows, max_bytes) if self._root is not None else None
        if key is not None and key in _SMALL_CACHE:
            return _SMALL_CACHE[key]
        if self._root is not None and name not in self._frames:
            self.table(name)
        if key is not None and _stored_bytes(self.spark, f"{self._root}/{name}.parquet") > max_bytes:
            result = False
        else:
            result = self.table(name).limit(max_rows + 1).count() <= max_rows
        if key is not None:
            _SMALL_CACHE[key] = result
        return result

    def dim(self, df: DataFrame, name: str, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
        """Mark ``df`` -- a filter or projection of table ``name`` -- for broadcast
        when the whole table is proven to hold at most ``max_rows`` rows."""
        return F.broadcast(df) if self.is_small(name, max_rows) else df

    def given(self, name: str) -> bool:
        """Whether the caller attached table ``name`` as a DataFrame (or it was read before)."""
        return name in self._frames

    def preview(self, name: str, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
        """The first ``n`` rows of table ``name`` in ``order_by`` order (default: its first column).

        A top-n preview of an input; Spark plans it as a per-task top-n and a
        final merge, so no task sorts the whole table.
        """
        df = self.table(name)
        return df.orderBy(*(order_by or [df.columns[0]])).limit(n)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def with_table(self, name: str, df: DataFrame) -> "Catalog":
        """A copy of this catalog with one table replaced."""
        other = Catalog(self.spark, self)
        other._frames[name] = df
        return other


def _stored_bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def catalog(spark: SparkSession, source) -> Catalog:
    """Wrap ``source`` (a folder path, a mapping of DataFrames or a Catalog)."""
    return source if isinstance(source, Catalog) else Catalog(spark, source)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan yields fewer partitions than cores.

    Parsing JSON text is CPU-bound; a small table stored as one row group
    would otherwise be parsed by a single task.  Large inputs already have
    more partitions than cores and are returned unchanged (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
