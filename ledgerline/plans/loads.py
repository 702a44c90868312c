"""Repeatable, date-based loads of an orders target and a stock item snapshot.

All order loads share one target.  Each load writes a folder of its own that
counts only once its write has committed, so a date's rows appear wholly or
not at all, and an interrupted load is simply done again.  A date the target
already holds is skipped, so reruns and repeated dates are harmless.  A
reload writes a new generation of the table, which replaces the old one when
it has committed; nothing is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import dates
from ledgerline.functions import json as js
from ledgerline.sinks import tables as sink
from ledgerline.sources.catalog import catalog

ORDERS_SCHEMA = "order_id bigint, order_date timestamp_ntz, order_total int, customer_id bigint"
DEFAULT_LOAD_DATES = ("2014-07-01", "2015-03-02", "2014-07-01")


def orders_rows(cat, condition) -> DataFrame:
    """Target rows for the sales orders matching ``condition``.

    ``order_total`` is the number of sales orders sharing the order date (the
    figure this target has always carried).  It is counted per date with a partial
    aggregate and joined back, never with a window over one date's rows, so
    a very busy day does not land in a single task.  The per-date counts have
    one row per selected calendar day.
    """
    orders = cat.table("sales_orders").filter(condition).select("order_id", "order_date", "customer_id")
    counts = orders.groupBy("order_date").agg(F.count(F.lit(1)).cast("int").alias("order_total"))
    rows = orders.join(F.broadcast(counts), "order_date").select(
        "order_id",
        F.col("order_date").cast("timestamp_ntz").alias("order_date"),
        "order_total",
        "customer_id",
    )
    # Sorted by date, so that a reader of few dates skips most row groups.
    return rows.repartitionByRange("order_date", "order_id").sortWithinPartitions("order_date")


def read_orders(spark: SparkSession, target: str) -> DataFrame:
    """The orders target as stored (empty, with its schema, before the first load)."""
    return sink.read_loads(spark, target, ORDERS_SCHEMA)


def loaded_dates(spark: SparkSession, target: str) -> set[dt.date]:
    """Order dates present in the orders target, read from the date column alone."""
    return {r[0].date() for r in read_orders(spark, target).select("order_date").distinct().collect()}


class DateAlreadyLoaded(ValueError):
    """Raised by a load asked to fail, rather than skip, when its date is already present."""


def load_order_date(spark: SparkSession, source, target: str, day, on_existing: str = "skip") -> bool:
    """Append one day's orders to ``target`` unless that day is already loaded.

    Returns whether rows were appended.  A day without orders adds nothing.
    With ``on_existing='error'`` an already loaded day raises
    :class:`DateAlreadyLoaded` instead of being skipped.
    """
    cat = catalog(spark, source)
    d = dates.as_date(day)
    if not read_orders(spark, target).filter(F.col("order_date") == F.lit(d).cast("timestamp_ntz")).isEmpty():
        if on_existing == "error":
            raise DateAlreadyLoaded(f"orders of {d} are already in {target}")
        return False
    rows = orders_rows(cat, F.col("order_date") == F.lit(d))
    sink.write_load(rows, target)
    return True


def daily_order_load(spark: SparkSession, source, dates_to_load=DEFAULT_LOAD_DATES, target: str | None = None,
                     on_existing: str = "skip") -> DataFrame:
    """Load each date of ``dates_to_load`` in turn into the orders target; return the target.

    Repeating a date changes nothing: the result equals loading each distinct
    date once (or, with ``on_existing='error'``, the repeat raises).
    """
    target = target or sink.work_location(spark, "daily_order_load")
    for day in dates_to_load:
        load_order_date(spark, source, target, day, on_existing)
    return read_orders(spark, target)


def order_window_reload(spark: SparkSession, source, d="2014-07-01", days: int = 7, target: str | None = None,
                        keep_later: bool = False) -> DataFrame:
    """Replace the orders target with the orders dated ``d`` to ``d + days`` inclusive.

    The new content is written as a new version of the table and becomes
    current only once its write has committed; a failed reload leaves the
    previous content current.  With ``keep_later=True`` rows already in the
    target dated after the window are carried into the new version.
    """
    cat = catalog(spark, source)
    target = target or sink.work_location(spark, "order_window_reload")
    start = dates.as_date(d)
    end = start + dt.timedelta(days=days)
    rows = orders_rows(cat, F.col("order_date").between(F.lit(start), F.lit(end)))
    if keep_later:
        later = read_orders(spark, target).filter(
            F.col("order_date") >= F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time()))
        )
        rows = rows.unionByName(later)
    sink.write_load(rows, target, replace=True)
    return read_orders(spark, target)


DEFAULT_CALLS = (
    ("load", "2014-07-01"), ("reload", "2015-03-02"), ("load", "2015-03-04"), ("load", "2015-03-12"), ("load", "2014-07-01"), ("load", "2015-03-12"),
)


def shared_orders_target(spark: SparkSession, source, calls=DEFAULT_CALLS, target: str | None = None) -> DataFrame:
    """Run daily loads and window reloads in turn on one orders target; return the target."""
    target = target or sink.work_location(spark, "shared_orders_target")
    for kind, day in calls:
        if kind == "reload":
            order_window_reload(spark, source, day, target=target)
        else:
            load_order_date(spark, source, target, day)
    return read_orders(spark, target)


def order_load_backfill(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Load every order date of the sales orders that the orders target lacks, in one write.

    A stopped backfill has added nothing and starts over; dates loaded before
    it are not loaded twice.
    """
    cat = catalog(spark, source)
    target = target or sink.work_location(spark, "order_load_backfill")
    present = read_orders(spark, target).select(F.to_date("order_date").alias("order_date")).distinct()
    missing = cat.table("sales_orders").select("order_date").distinct().join(present, "order_date", "left_anti")
    days = [r[0] for r in missing.collect() if r[0] is not None]  # at most one for each calendar day
    if days:
        sink.write_load(orders_rows(cat, F.col("order_date").isin(days)), target)
    return read_orders(spark, target)


SNAPSHOT_COPIED_COLUMNS = (
    "stock_item_id", "stock_item_name", "supplier_id", "color_id", "unit_package_id", "outer_package_id", "brand", "size",
    "lead_time_days", "quantity_per_outer", "is_chiller_stock", "barcode", "tax_rate", "unit_price",
    "recommended_retail_price", "typical_weight_per_unit", "marketing_comments", "internal_comments",
)


def stock_item_snapshot_rows(spark: SparkSession, source) -> DataFrame:
    """Stock items with 18 copied columns, two custom-field values and shelf life in days."""
    cat = catalog(spark, source)
    doc = js.parse("custom_fields")
    return cat.table("stock_items").select(
        *SNAPSHOT_COPIED_COLUMNS,
        js.scalar_text(doc, "$.CountryOfManufacture").alias("country_of_manufacture"),
        js.scalar_text(doc, "$.Range").alias("range"),
        dates.days_from("valid_from", "valid_to").cast("int").alias("shelf_life"),
    )


def stock_item_snapshot(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Rebuild the stock item snapshot table at ``target`` and return it as read back."""
    target = target or sink.work_location(spark, "stock_item_snapshot")
    rows = stock_item_snapshot_rows(spark, source)
    sink.publish_snapshot(rows, target)
    return sink.read_snapshot(spark, target, rows.schema)
