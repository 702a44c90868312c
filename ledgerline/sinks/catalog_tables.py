"""Named tables and views in the session's catalog, for readers that know names rather than paths.

A table's rows lie in numbered version folders beside each other.  Replacing them writes a new version and then points
the table at it, so readers see the old rows or the new ones, and no older file is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sinks import tables as sink


def quoted(name: str) -> str:
    """An identifier in backquotes."""
    return "`" + name.replace("`", "``") + "`"


def _literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_schema(spark: SparkSession, schema: str, location: str | None = None) -> str:
    """Create the schema when absent; returns the folder of its tables."""
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}{where}")
    return spark.catalog.getDatabase(schema).locationUri


def publish_table(rows: DataFrame, schema: str, name: str, columns: T.StructType | str, location: str | None = None) -> None:
    """Make ``rows`` the content of the table ``schema.name`` with the declared ``columns``.

    The table is created when absent.  Rows must have the declared types in the declared order.
    """
    spark = rows.sparkSession
    declared = T.StructType.fromDDL(columns) if isinstance(columns, str) else columns
    if [(f.name, f.dataType) for f in rows.schema] != [(f.name, f.dataType) for f in declared]:
        raise sink.ConstraintViolation(f"{schema}.{name}: {rows.schema.simpleString()} instead of {declared.simpleString()}")
    folder = f"{ensure_schema(spark, schema, location)}/{name}"
    version = f"{folder}/version={sink.publish_snapshot(rows, folder):08d}"
    table = f"{quoted(schema)}.{quoted(name)}"
    if spark.catalog.tableExists(table):
        if [(f.name, f.dataType) for f in spark.table(table).schema] == [(f.name, f.dataType) for f in declared]:
            spark.sql(f"ALTER TABLE {table} SET LOCATION {_literal(version)}")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")  # an external table: its files stay
    types = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in declared)
    spark.sql(f"CREATE TABLE {table} ({types}) USING parquet LOCATION {_literal(version)}")


def publish_view(spark: SparkSession, schema: str, name: str, query: str, location: str | None = None) -> None:
    """Create or replace the permanent view ``schema.name``; ``query`` may read catalog tables and views only."""
    ensure_schema(spark, schema, location)
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(schema)}.{quoted(name)} AS {query}")
