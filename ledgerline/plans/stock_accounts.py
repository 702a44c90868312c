"""Accounts over time: revenue restated after month's end, scarce stock shared out, and profit at first-in first-out cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.running import running_sums
from ledgerline.plans.model import current_order_lines, line_amount
from ledgerline.sources.catalog import catalog


def _month(day: str) -> Column:
    return F.trunc(F.col(day).cast("date"), "month")


def _or_zero(column: str) -> Column:
    return F.coalesce(column, F.lit(0))


def revenue_restatements(spark: SparkSession, source) -> DataFrame:
    """What each month's edits of order lines changed in the revenue of each order month.

    A line's first version books its whole amount, a later one the difference to the version before.  Lines without a
    price amount to 0, and lines of unknown orders form an order month of their own, null.  A line is reduced to its
    last version in each month before its versions are compared, so a line edited without end stays small.
    """
    cat = catalog(spark, source)
    columns = ("order_line_id", "last_edited_when", "order_id", "quantity", "unit_price")
    versions = cat.table("order_lines").select(*columns).dropDuplicates(["order_line_id", "last_edited_when"])
    amount = F.coalesce(line_amount(), F.lit(0)).alias("amount")
    months = versions.groupBy("order_line_id", _month("last_edited_when").alias("booked_month")).agg(
        F.count(F.lit(1)).alias("versions"), F.max(F.struct("last_edited_when", amount, "order_id")).alias("last")
    )
    line = Window.partitionBy("order_line_id")
    by_month = line.orderBy("booked_month")
    changes = months.select(
        "booked_month",
        "versions",
        F.max("last").over(line)["order_id"].alias("order_id"),
        F.when(F.row_number().over(by_month) == 1, 1).otherwise(0).alias("first"),
        (F.col("last.amount") - F.coalesce(F.lag("last.amount").over(by_month), F.lit(0))).alias("change"),
    )
    by_order = changes.groupBy("order_id", "booked_month").agg(F.sum("versions").alias("versions"), F.sum("first").alias("first"), F.sum("change").alias("change"))
    orders = cat.table("sales_orders").select("order_id", _month("order_date").alias("order_month"))
    return by_order.join(orders, "order_id", "left").groupBy("order_month", "booked_month").agg(
        F.sum("first").alias("new_lines"),
        F.sum(F.col("versions") - F.col("first")).alias("corrections"),
        F.sum("change").cast("decimal(38,2)").alias("revenue_change"),
    )


def shortage_allocation(spark: SparkSession, source) -> DataFrame:
    """The stock on hand shared out among short-picked lines of orders without an invoice, oldest orders first.

    Every short line has a row.  Stock on hand is what was received less what was picked; stock below zero and stock of
    unknown items count as none.
    """
    cat = catalog(spark, source)
    lines = current_order_lines(cat, "order_id", "stock_item_id", "quantity", "picked_quantity")
    picked = lines.groupBy("stock_item_id").agg(F.sum("picked_quantity").alias("picked"))
    received = cat.table("purchase_order_lines").groupBy("stock_item_id").agg(F.sum("received_outers").alias("received"))
    on_hand = _or_zero("received") * _or_zero("quantity_per_outer") - _or_zero("picked")
    stock = (
        cat.table("stock_items")
        .select("stock_item_id", "quantity_per_outer")
        .join(received, "stock_item_id", "left")
        .join(picked, "stock_item_id", "left")
        .select("stock_item_id", F.greatest(on_hand, F.lit(0)).alias("stock"))
    )
    orders = cat.table("sales_orders").select("order_id", "customer_id", "order_date")
    waiting = orders.join(cat.table("invoices").select("order_id"), "order_id", "left_anti")
    short = (
        lines.filter("quantity > picked_quantity")
        .join(waiting, "order_id")
        .select("order_line_id", "order_id", "customer_id", "stock_item_id", "order_date", (F.col("quantity").cast("bigint") - F.col("picked_quantity")).alias("short_units"))
    )
    queue = running_sums(short, "stock_item_id", [F.col(c) for c in ("order_date", "order_id", "order_line_id")], {"asked": F.col("short_units")})
    left = _or_zero("stock") - (F.col("asked") - F.col("short_units"))
    return queue.join(stock, "stock_item_id", "left").select(
        *short.columns, F.greatest(F.least("short_units", left), F.lit(0)).cast("bigint").alias("allocated_units")
    )


def fifo_gross_profit(spark: SparkSession, source) -> DataFrame:
    """Units, revenue, cost and gross profit per stock item and order month, units sold costing what the earliest received did.

    Receipts queue by date and line, those without a date last.  The n-th unit an item sells takes the cost of the n-th
    unit of its queue, whenever that came in.  ``uncosted_units`` are those without a price or beyond the queue; a month
    with any has no gross profit.  Each receipt looks up the month ends that fall within it, so the work is one pass over
    the receipts however long the history.
    """
    cat = catalog(spark, source)
    orders = cat.table("sales_orders").select("order_id", _month("order_date").alias("month"))
    sold = (
        current_order_lines(cat, "order_id", "stock_item_id", "quantity", "unit_price")
        .join(orders, "order_id")
        .groupBy("stock_item_id", "month")
        .agg(F.sum("quantity").alias("units_sold"), F.coalesce(F.sum(line_amount()), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    )
    by_month = Window.partitionBy("stock_item_id").orderBy("month")
    sold = sold.withColumn("through", F.sum("units_sold").over(by_month)).checkpoint()  # read twice: the lines are reduced once

    items = cat.table("stock_items").select("stock_item_id", "quantity_per_outer")
    price = F.col("expected_unit_price_per_outer")
    receipts = (
        cat.table("purchase_order_lines")
        .filter("received_outers > 0")
        .join(items.filter("quantity_per_outer > 0"), "stock_item_id")
        .select("stock_item_id", "last_receipt_date", "purchase_order_line_id", (F.col("received_outers").cast("bigint") * F.col("quantity_per_outer")).alias("units"), price.alias("price"))
    )
    # An item's units all cost their outer's price over the same number of units, so costs are kept times that number: exact.
    unpriced = F.when(F.col("price").isNull(), F.col("units"))
    worth = F.col("units").cast("decimal(19,0)") * F.col("price")
    order = [F.col("last_receipt_date").asc_nulls_last(), F.col("purchase_order_line_id")]
    queue = running_sums(receipts, "stock_item_id", order, {"end": F.col("units"), "worth": worth, "unpriced": unpriced})

    month_ends = sold.groupBy("stock_item_id").agg(F.collect_set("through").alias("month_ends"))
    within = F.filter("month_ends", lambda n: (n > F.col("end") - F.col("units")) & (n <= F.col("end")))
    over = F.col("end") - F.col("through")  # units of the receipt that are not sold by then
    reached = queue.join(month_ends, "stock_item_id").withColumn("through", F.explode(within)).select(
        "stock_item_id",
        "through",
        (F.col("worth") - F.coalesce(over.cast("decimal(19,0)") * F.col("price"), F.lit(0))).alias("worth"),
        (F.col("unpriced") - F.when(F.col("price").isNull(), over).otherwise(0)).alias("unpriced"),
    )
    whole = queue.groupBy("stock_item_id").agg(F.max("end").alias("all_units"), F.max("worth").alias("all_worth"), F.max("unpriced").alias("all_unpriced"))

    def up_to(inside: str, beyond: Column) -> Column:
        return F.when(F.col("through") < 1, 0).otherwise(F.coalesce(F.col(inside), beyond))

    def in_month(total: str) -> Column:
        return F.col(total) - F.coalesce(F.lag(total).over(by_month), F.lit(0))

    beyond_queue = _or_zero("all_unpriced") + F.col("through") - _or_zero("all_units")
    cost = in_month("worth_sold").cast("decimal(27,2)") / F.col("quantity_per_outer").cast("decimal(10,0)")
    return (
        sold.join(reached, ["stock_item_id", "through"], "left")
        .join(whole, "stock_item_id", "left")
        .join(items, "stock_item_id", "left")
        .withColumn("worth_sold", up_to("worth", _or_zero("all_worth")))
        .withColumn("uncosted_sold", up_to("unpriced", beyond_queue))
        .withColumn("cost", F.coalesce(F.when(F.col("quantity_per_outer") > 0, F.round(cost, 2)), F.lit(0)).cast("decimal(38,2)"))
        .withColumn("uncosted_units", in_month("uncosted_sold").cast("bigint"))
        .select(
            "stock_item_id",
            "month",
            "units_sold",
            "revenue",
            "cost",
            "uncosted_units",
            F.when(F.col("uncosted_units") == 0, F.col("revenue") - F.col("cost")).cast("decimal(38,2)").alias("gross_profit"),
        )
    )
