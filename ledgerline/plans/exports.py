"""Invoices with their lines as JSON and XML files for other systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans.operations import invoice_lines_from_order_lines
from ledgerline.sinks import documents as files
from ledgerline.sinks import tables as sink
from ledgerline.sources.catalog import catalog

RESULT_COLUMNS = ("invoice_id", "customer_id", "invoice_date", "comments", "lines")
LINE_COLUMNS = ("order_line_id", "stock_item_id", "description", "quantity", "net_amount", "tax_amount", "gross_amount")


class ExportMismatch(RuntimeError):
    """Raised when the files of the two formats do not hold the same rows."""


def invoices_with_lines(spark: SparkSession, source) -> DataFrame:
    """Every invoice with all its columns and its derived lines in ``lines``, by line id (null without any)."""
    cat = catalog(spark, source)
    lines = invoice_lines_from_order_lines(spark, cat)
    line = F.struct("order_line_id", *[c for c in lines.columns if c not in ("invoice_id", "order_line_id")])
    per_invoice = lines.groupBy("invoice_id").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    return cat.table("invoices").join(per_invoice, "invoice_id", "left")


def _line_rows(invoices: DataFrame) -> DataFrame:
    """One row for each invoice and line; an invoice without lines has one row."""
    rows = invoices.select(*RESULT_COLUMNS[:-1], F.explode_outer("lines").alias("line"))
    return rows.select(*rows.columns[:-1], *[f"line.{c}" for c in LINE_COLUMNS])


def _content(schema: T.StructType) -> list[Column]:
    """Aggregates for the number of rows and a sum of hashes over all columns, the same for equal rows in any order."""
    values = {f.name: F.col(f.name) for f in schema} | {"lines": F.when(F.size("lines") > 0, F.col("lines"))}
    text = F.to_json(F.struct(*[files.without_unholdable(values[f.name], f.dataType).alias(f.name) for f in schema]))
    return [F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(text).cast("decimal(38,0)")).alias("hashes")]


def invoice_file_export(spark: SparkSession, source, target: str | None = None, compression: str = "none") -> DataFrame:
    """Export every invoice with its lines to ``<target>/json`` and ``<target>/xml`` (see :mod:`ledgerline.sinks.documents`).

    Plain files take about nine times the room of those with ``compression="gzip"``.  Both formats are read back and
    compared; XML files lack only characters that XML can't hold.  Returns one row for each invoice and line, as read
    from the JSON files; that reading is kept, so the files are parsed once for the comparison and the result.
    """
    work = sink.work_location(spark, "invoice_file_export")
    target = target or sink.work_location(spark, "invoice_file_export")
    rows = invoices_with_lines(spark, source)
    # Both formats are written from these files.  They are kept small, so that a scan usually takes each one whole:
    # a first partition without rows would give an XML file without a document.
    rows.write.option("maxRecordsPerFile", 50_000).parquet(f"{work}/staged", compression="zstd")
    invoices = spark.read.schema(rows.schema).parquet(f"{work}/staged")
    files.write_json_arrays(invoices, f"{target}/json", "invoice_id", compression=compression)
    files.write_xml(invoices, f"{target}/xml", None, root="invoices", row="invoice", compression=compression)
    content, in_json = _content(invoices.schema), Observation()
    read = files.read_json_arrays(spark, f"{target}/json", invoices.schema).observe(in_json, *content).select(*RESULT_COLUMNS)
    read.write.parquet(f"{work}/read", compression="zstd")
    in_xml = files.read_xml(spark, f"{target}/xml", "invoice", invoices.schema).agg(*content).first()
    if in_json.get != in_xml.asDict():
        raise ExportMismatch(f"the JSON and XML files under {target} differ")
    return _line_rows(spark.read.schema(read.schema).parquet(f"{work}/read"))
