"""Approximate aggregates and sampling with stated error bounds.

Distinct counts use HyperLogLog sketches, quantiles use Spark's
Greenwald-Khanna summaries; both merge partial sketches across tasks, so a
hot item or state is summarised map-side instead of being gathered in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import dates
from ledgerline.plans.model import current_order_lines
from ledgerline.plans.reports import _customer_state, _delivered_invoice_days
from ledgerline.sources.catalog import catalog

# Sketches of 2**14 registers: about 0.8 % standard error, and small groups are counted value by value.
DISTINCT_LG_K = 14
# Quantile summaries keep rank error below n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A month's random keys fall into 2**14 ranges.
KEY_RANGE_BITS = 14


def approx_distinct_buyers_by_item_month(spark: SparkSession, source) -> DataFrame:
    """Approximate distinct customers per stock item and month, from one pass over the lines.

    Lines of any version join their order.  A HyperLogLog sketch per group keeps single values while they are few,
    so small counts come out exact, and is merged across tasks.
    """
    cat = catalog(spark, source)
    orders = cat.table("sales_orders").select("order_id", "customer_id", dates.month_start("order_date").alias("month"))
    facts = cat.table("order_lines").select("order_id", "stock_item_id").join(orders, "order_id")
    buyers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", DISTINCT_LG_K))
    return facts.groupBy("stock_item_id", "month").agg(buyers.cast("bigint").alias("buyers"))


def approx_quantity_quantiles_by_group(spark: SparkSession, source) -> DataFrame:
    """Approximate median, 90th and 99th percentile of current line quantity per stock group."""
    from ledgerline.plans.pivots import _item_groups

    cat = catalog(spark, source)
    lines = current_order_lines(cat, "stock_item_id", "quantity").join(_item_groups(cat), "stock_item_id")
    q = F.percentile_approx("quantity", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lines.groupBy("stock_group_name").agg(q.alias("q")).select(
        "stock_group_name",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_median_delivery_days_by_state(spark: SparkSession, source) -> DataFrame:
    """Approximate median delivery days per state code (a day value that occurs in the state)."""
    cat = catalog(spark, source)
    days = _delivered_invoice_days(cat).join(_customer_state(cat), "customer_id")
    return days.groupBy("state_province_code").agg(
        F.percentile_approx("days", 0.5, QUANTILE_ACCURACY).cast("int").alias("median_days")
    )


def approx_top_items_by_country(spark: SparkSession, source, k: int = 10) -> DataFrame:
    """The ``k`` heaviest-selling items by units per customer delivery country.

    Units are summed exactly per (item, customer) with partial aggregation,
    then per (country, item); the ranking window runs over one row per item
    of a country, so the reported units are exact.
    """
    cat = catalog(spark, source)
    orders = cat.table("sales_orders").select("order_id", "customer_id")
    per_order_item = current_order_lines(cat, "order_id", "stock_item_id", "quantity").groupBy("order_id", "stock_item_id").agg(
        F.sum("quantity").alias("units")
    )
    per_customer_item = per_order_item.join(orders, "order_id").groupBy("customer_id", "stock_item_id").agg(
        F.sum("units").alias("units")
    )
    cust = cat.table("customer_accounts").select("customer_id", "delivery_city_id")
    cities = cat.dim(cat.table("cities").select(F.col("city_id").alias("delivery_city_id"), "country_name"), "cities")
    per_country_item = (
        per_customer_item.join(cust, "customer_id")
        .join(cities, "delivery_city_id")
        .groupBy("country_name", "stock_item_id")
        .agg(F.sum("units").alias("units"))
    )
    w = Window.partitionBy("country_name").orderBy(F.col("units").desc(), F.col("stock_item_id"))
    return (
        per_country_item.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("country_name", F.col("rank").cast("int"), "stock_item_id", F.col("units").cast("bigint").alias("est_units"))
    )


def sample_orders_by_month(spark: SparkSession, source, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Exactly ceil(fraction x n) orders drawn from each month's n orders, repeatably per seed.

    Each order gets a pseudo-random key from a hash of (seed, order_id); a
    month's sample is its orders with the smallest keys.  A histogram of the
    keys tells how many orders each narrow range of keys contributes, so
    orders are only ever ranked within such a range.
    """
    cat = catalog(spark, source)
    orders = cat.table("sales_orders").select("order_id", "customer_id", dates.month_start("order_date").alias("month"))
    keyed = orders.withColumn("u", F.abs(F.xxhash64(F.lit(seed), "order_id") % F.lit(1 << 52)))
    keyed = keyed.withColumn("range", F.shiftright("u", 52 - KEY_RANGE_BITS))
    month = Window.partitionBy("month")
    ranges = keyed.groupBy("month", "range").agg(F.count(F.lit(1)).alias("n")).select(
        "month",
        "range",
        (F.ceil(F.sum("n").over(month) * F.lit(fraction)) - F.sum("n").over(month.orderBy("range")) + F.col("n")).alias("room"),
    )
    w = Window.partitionBy("month", "range").orderBy("u", "order_id")
    ranked = keyed.join(ranges.filter("room > 0"), ["month", "range"]).withColumn("r", F.row_number().over(w))
    return ranked.filter(F.col("r") <= F.col("room")).select("order_id", "month", "customer_id")
