"""Quantity pivots by stock group and year, and their JSON and XML exports.

The static pivot lists its year columns up front.  The dynamic pivot takes
its columns from the stock group dimension: the distinct names are fetched
in a small job, then handed to ``pivot`` so Spark never has to discover the
values from the fact data.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import text
from ledgerline.plans.model import current_order_lines
from ledgerline.sources.catalog import catalog

DEFAULT_YEARS = (2013, 2014, 2015, 2016, 2017)


def _item_groups(cat) -> DataFrame:
    g = cat.table("stock_item_groups").select("stock_item_id", "stock_group_id", "stock_group_name").distinct()
    return cat.dim(g.select("stock_item_id", "stock_group_name"), "stock_item_groups")


def _quantity_by_item_year(cat, years=None) -> DataFrame:
    """Units of current lines per (stock item, order year), optionally for some years only."""
    orders = cat.table("sales_orders").select("order_id", "order_date")
    if years is not None:
        ys = sorted(years)
        orders = orders.filter(
            (F.col("order_date") >= F.make_date(F.lit(ys[0]), F.lit(1), F.lit(1)))
            & (F.col("order_date") < F.make_date(F.lit(ys[-1] + 1), F.lit(1), F.lit(1)))
        )
    orders = orders.select("order_id", F.year("order_date").alias("year"))
    if years is not None:
        orders = orders.filter(F.col("year").isin(list(years)))
    lines = current_order_lines(cat, "order_id", "stock_item_id", "quantity")
    return lines.join(orders, "order_id").groupBy("stock_item_id", "year").agg(F.sum("quantity").alias("qty"))


def group_by_year_pivot(spark: SparkSession, source, years=DEFAULT_YEARS, view_name: str | None = "group_by_year_pivot") -> DataFrame:
    """Units sold per stock group, one column per year, registered as a temporary view.

    Every group with a sale in any year has a row; years without sales are
    NULL cells, so a group sold only outside ``years`` is a row of NULLs.
    """
    cat = catalog(spark, source)
    per_group = _quantity_by_item_year(cat).join(_item_groups(cat), "stock_item_id")
    pivoted = per_group.groupBy("stock_group_name").pivot("year", list(years)).agg(F.sum("qty"))
    out = pivoted.select("stock_group_name", *[F.col(str(y)).cast("bigint").alias(str(y)) for y in years])
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def group_names(cat) -> list[str]:
    """Distinct stock group names, sorted ignoring case then by code point.

    Fetched to the driver, since each names a column of the plan.
    """
    names = cat.table("stock_item_groups").select("stock_group_name").distinct()
    return sorted((r[0] for r in names.collect() if r[0] is not None), key=lambda s: (s.lower(), s))


def group_sales(cat) -> DataFrame:
    """(stock_group_name, year, quantity): units sold per stock group and order year."""
    per_group = _quantity_by_item_year(cat).join(_item_groups(cat), "stock_item_id")
    return per_group.groupBy("stock_group_name", "year").agg(F.sum("qty").alias("quantity"))


def year_by_group_pivot(spark: SparkSession, source, years=DEFAULT_YEARS, view_name: str | None = "year_by_group_pivot") -> DataFrame:
    """Units sold per year in ``years``, one column per stock group (a dynamic pivot).

    Only years with sales have a row; every group of the dimension has a
    column, NULL where the group sold nothing that year.
    """
    cat = catalog(spark, source)
    names = group_names(cat)
    per_group = _quantity_by_item_year(cat, years).join(_item_groups(cat), "stock_item_id")
    pivoted = per_group.groupBy(F.col("year").cast("int").alias("year")).pivot("stock_group_name", names).agg(F.sum("qty"))
    out = pivoted.toDF("year", *names)
    if view_name:
        out.createOrReplaceTempView(view_name)
    return out


def stock_group_name_list(spark: SparkSession, source) -> DataFrame:
    """One row: the bracket-quoted, comma-separated stock group names used as pivot columns.

    Names are de-duplicated on the executors; only the distinct names (a
    dimension-sized set) meet in the final single-row aggregate.
    """
    cat = catalog(spark, source)
    names = cat.table("stock_item_groups").select("stock_group_name").filter(F.col("stock_group_name").isNotNull()).distinct()
    keyed = names.select(F.struct(F.lower("stock_group_name").alias("k"), F.col("stock_group_name").alias("n")).alias("s"))
    return keyed.agg(
        F.concat_ws(", ", F.transform(F.sort_array(F.collect_list("s")), lambda s: text.quote_name(s["n"]))).alias("group_list")
    )


def _write_document(spark: SparkSession, doc: DataFrame, path: str | None) -> None:
    if path:
        doc.coalesce(1).write.mode("errorifexists").text(path)


def pivot_json_export(spark: SparkSession, source, years=DEFAULT_YEARS, path: str | None = None) -> DataFrame:
    """The year-by-group pivot as one JSON array, groups nested under ``StockGroup``, NULL as 0.

    One object per pivot row (a year), so the final single document gathers
    at most ``len(years)`` small strings.
    """
    pivot = year_by_group_pivot(spark, source, years, view_name=None)
    names = pivot.columns[1:]
    groups = F.struct(*[F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("bigint").alias(n) for n in names])
    per_year = pivot.select("year", F.to_json(F.struct(F.col("year"), groups.alias("StockGroup"))).alias("js"))
    doc = per_year.agg(
        F.concat(
            F.lit("["),
            F.concat_ws(",", F.transform(F.sort_array(F.collect_list(F.struct("year", "js"))), lambda s: s["js"])),
            F.lit("]"),
        ).alias("document")
    )
    _write_document(spark, doc, path)
    return doc


def xml_element_name(name: str) -> str:
    """Keep letters, digits, '-', '_' and '.' of a group name ('Toys & Games' -> 'ToysGames')."""
    keep = []
    for ch in name:
        cat = unicodedata.category(ch)
        if cat.startswith("L") or cat == "Nd" or ch in "-_.":
            keep.append(ch)
    return "".join(keep)


def pivot_xml_export(spark: SparkSession, source, years=DEFAULT_YEARS, path: str | None = None) -> DataFrame:
    """The year-by-group pivot as one XML document under ``<StockGroupQuantity>``, NULL as 0.

    Each pivot row becomes a ``<ReportYear Year="...">`` element through
    Spark's ``to_xml`` (the ``Year`` attribute is the ``_``-prefixed field),
    with one child per group column named by :func:`xml_element_name`; the
    per-year elements are then joined in year order under the root.
    """
    pivot = year_by_group_pivot(spark, source, years, view_name=None)
    names = pivot.columns[1:]
    groups = F.struct(*[F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("bigint").alias(xml_element_name(n)) for n in names])
    element = F.to_xml(F.struct(F.col("year").alias("_Year"), groups.alias("StockGroups")), {"rowTag": "ReportYear", "indent": ""})
    per_year = pivot.select("year", F.regexp_replace(element, r"\s+$", "").alias("xml"))
    doc = per_year.agg(
        F.concat(
            F.lit("<StockGroupQuantity>"),
            F.concat_ws("", F.transform(F.sort_array(F.collect_list(F.struct("year", "xml"))), lambda s: s["xml"])),
            F.lit("</StockGroupQuantity>"),
        ).alias("document")
    )
    _write_document(spark, doc, path)
    return doc
