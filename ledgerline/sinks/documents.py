"""Large results as JSON and XML files that other systems can read, written and read in parallel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_JSON = {"timestampNTZFormat": TIMESTAMPS, "timestampFormat": TIMESTAMPS + "XXX"}
#: Characters that no XML 1.0 document can hold.
NOT_XML = r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def _files(df: DataFrame, key: str, rows_per_file: int) -> tuple[DataFrame, int]:
    """Rows with the number of their ``export_file``, dealt evenly by ``key``, and the number of files."""
    n = max(1, -(-df.count() // rows_per_file))
    return df.withColumn("export_file", F.pmod(F.xxhash64(key), F.lit(n)).cast("int")), n


def write_json_arrays(df: DataFrame, path: str, key: str, rows_per_file: int = 50_000, compression: str = "none") -> None:
    """Write ``df`` as JSON files, each one valid array with an object for each row.

    Null members are left out.  ``key`` deals the rows to files of about ``rows_per_file`` rows, one task each.  With no
    rows at all there is one file with an empty array.  ``compression`` is a codec of Spark's text files, such as gzip.
    """
    dealt, n = _files(df, key, rows_per_file)
    objects = dealt.select("export_file", F.lit(1).alias("part"), F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), _JSON).alias("value"))
    frame = df.sparkSession.range(n).select(F.col("id").cast("int").alias("export_file"), F.explode(F.array(F.lit(0), F.lit(2))).alias("part"))
    frame = frame.withColumn("value", F.when(F.col("part") == 0, "[").otherwise("]"))
    before = F.lag("part").over(Window.partitionBy("export_file").orderBy("part"))
    comma = F.when((F.col("part") == 1) & (before == 1), ",").otherwise("")
    lines = objects.union(frame).withColumn("comma", comma).select("export_file", F.concat("comma", "value").alias("value"))
    lines.write.mode("errorifexists").partitionBy("export_file").text(path, compression=compression)


def read_json_arrays(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of files written by :func:`write_json_arrays`; a file that is no valid JSON is an error."""
    options = {**_JSON, "multiLine": True, "mode": "FAILFAST", "recursiveFileLookup": True}
    return spark.read.schema(schema).options(**options).json(path)


def without_unholdable(column: Column, type_: T.DataType) -> Column:
    """The value with its text freed of characters that XML can't hold."""
    if isinstance(type_, T.StringType):
        return F.regexp_replace(column, NOT_XML, "")
    if isinstance(type_, T.StructType):
        return F.when(column.isNotNull(), F.struct(*[without_unholdable(column[f.name], f.dataType).alias(f.name) for f in type_]))
    if isinstance(type_, T.ArrayType):
        return F.transform(column, lambda e: without_unholdable(e, type_.elementType))
    return column


def write_xml(df: DataFrame, path: str, key: str | None, root: str, row: str, rows_per_file: int = 50_000, compression: str = "none") -> None:
    """Write ``df`` as XML files, each one document with the element ``root`` and in it an element ``row`` for each row.

    Null columns have no element, and characters that XML can't hold are left out.  ``key`` and ``compression`` are as
    for JSON; without a ``key`` each partition is written as it is, to files of at most ``rows_per_file`` rows.
    """
    options = {"rootTag": root, "rowTag": row, "timestampNTZFormat": TIMESTAMPS, "compression": compression}
    if key is None:
        rows, options["maxRecordsPerFile"] = df, rows_per_file
    else:
        dealt, n = _files(df, key, rows_per_file)
        rows = dealt.repartition(n, "export_file")
    elements = rows.select(*[without_unholdable(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema])
    elements.write.mode("errorifexists").format("xml").options(**options).save(path)


def read_xml(spark: SparkSession, path: str, row: str, schema: T.StructType) -> DataFrame:
    """The rows of files written by :func:`write_xml`."""
    options = {"rowTag": row, "timestampNTZFormat": TIMESTAMPS, "ignoreSurroundingSpaces": False, "mode": "FAILFAST"}
    return spark.read.schema(schema).format("xml").options(**options).load(path)
