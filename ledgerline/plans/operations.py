"""Billing, returns, purchasing and data checks on top of current order lines.

Keys that occur very often are summed before they are joined, and joins are left to adaptive execution, which
broadcasts a side once its real size is known.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import dates
from ledgerline.operators.intervals import interval_join
from ledgerline.plans.model import current_order_lines, line_amount
from ledgerline.sinks import tables as sink
from ledgerline.sources.catalog import catalog


def percent_of(amount: Column, rate: Column) -> Column:
    """``rate`` percent of ``amount``, rounded half away from zero to cents, without loss on the way."""
    return F.round(amount.cast("decimal(20,2)") * rate, 0).cast("decimal(36,0)") * F.lit(Decimal("0.01"))


def invoice_lines_from_order_lines(spark: SparkSession, source) -> DataFrame:
    """Invoice lines derived from the current lines of each invoiced order, with net, tax and gross amounts.

    Two invoices for one order each get all of its lines.  A line without a price has no amounts.
    """
    cat = catalog(spark, source)
    columns = ("stock_item_id", "description", "package_type_id", "quantity", "unit_price", "tax_rate")
    lines = current_order_lines(cat, "order_id", *columns)
    net = line_amount()
    tax = percent_of(net, F.col("tax_rate"))
    return cat.table("invoices").select("invoice_id", "order_id").join(lines, "order_id").select(
        "invoice_id",
        "order_line_id",
        *columns,
        net.cast("decimal(38,2)").alias("net_amount"),
        tax.cast("decimal(38,2)").alias("tax_amount"),
        (net + tax).cast("decimal(38,2)").alias("gross_amount"),
    )


def sales_facts(spark: SparkSession, source) -> DataFrame:
    """Every current order line with its order, the customer's delivery geography, its invoice and its money.

    No line is dropped: what a missing parent would tell is null.  An order's invoice is its first one that is not a
    credit note.
    """
    cat = catalog(spark, source)
    lines = current_order_lines(cat, "order_id", "stock_item_id", "quantity", "unit_price", "tax_rate")
    orders = cat.table("sales_orders").select("order_id", "customer_id", "salesperson_person_id", "order_date")
    cities = cat.table("cities").select(F.col("city_id").alias("delivery_city_id"), "state_province_code", "country_name")
    places = cat.table("customer_accounts").select("customer_id", "delivery_city_id").join(cities, "delivery_city_id")
    first_invoice = F.min(F.struct("invoice_id", "invoice_date", "confirmed_delivery_time")).alias("invoice")
    invoices = cat.table("invoices").filter(~F.col("is_credit_note") & F.col("order_id").isNotNull()).groupBy("order_id").agg(first_invoice)
    revenue = line_amount()
    return (
        lines.join(orders, "order_id", "left")
        .join(places, "customer_id", "left")
        .join(invoices, "order_id", "left")
        .select(
            "order_line_id",
            "order_id",
            "stock_item_id",
            "customer_id",
            "salesperson_person_id",
            "order_date",
            "state_province_code",
            "country_name",
            "invoice.invoice_id",
            "invoice.invoice_date",
            F.to_date("invoice.confirmed_delivery_time").alias("delivered_on"),
            "quantity",
            revenue.cast("decimal(38,2)").alias("revenue"),
            percent_of(revenue, F.col("tax_rate")).cast("decimal(38,2)").alias("tax"),
        )
    )


def sales_fact_load(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write :func:`sales_facts` as the new content of the fact table at ``target`` and return it as read back."""
    target = target or sink.work_location(spark, "sales_fact_load")
    facts = sales_facts(spark, source)
    sink.publish_snapshot(facts, target)
    return sink.read_snapshot(spark, target, facts.schema)


def returns_by_reason(spark: SparkSession, source) -> DataFrame:
    """Credited quantity and number of credit notes per stock item and reason.

    The item is that of the original order line; credit note lines that name no known order line form a group
    without an item, so the quantities add up to all that was credited.
    """
    cat = catalog(spark, source)
    notes = cat.table("invoices").filter("is_credit_note").select("invoice_id", "credit_note_reason")
    credited = cat.table("credit_note_lines").select("invoice_id", "order_line_id", "credited_quantity")
    return (
        credited.join(notes, "invoice_id")
        .join(current_order_lines(cat, "stock_item_id"), "order_line_id", "left")
        .groupBy("stock_item_id", "credit_note_reason")
        .agg(
            F.coalesce(F.sum("credited_quantity"), F.lit(0)).cast("bigint").alias("credited_quantity"),
            F.count_distinct("invoice_id").alias("credit_notes"),
        )
    )


#: (child table, child column, parent table, parent key): the links that reports join on.
LINKS = (
    ("customer_accounts", "delivery_city_id", "cities", "city_id"),
    ("customer_accounts", "primary_contact_person_id", "people", "person_id"),
    ("customer_accounts", "bill_to_customer_id", "customer_accounts", "customer_id"),
    ("supplier_accounts", "primary_contact_person_id", "people", "person_id"),
    ("stock_items", "supplier_id", "supplier_accounts", "supplier_id"),
    ("stock_item_groups", "stock_item_id", "stock_items", "stock_item_id"),
    ("sales_orders", "customer_id", "customer_accounts", "customer_id"),
    ("sales_orders", "backorder_order_id", "sales_orders", "order_id"),
    ("order_lines", "order_id", "sales_orders", "order_id"),
    ("order_lines", "stock_item_id", "stock_items", "stock_item_id"),
    ("invoices", "customer_id", "customer_accounts", "customer_id"),
    ("invoices", "order_id", "sales_orders", "order_id"),
    ("purchase_orders", "supplier_id", "supplier_accounts", "supplier_id"),
    ("purchase_order_lines", "purchase_order_id", "purchase_orders", "purchase_order_id"),
    ("purchase_order_lines", "stock_item_id", "stock_items", "stock_item_id"),
    ("credit_note_lines", "invoice_id", "invoices", "invoice_id"),
    ("credit_note_lines", "order_line_id", "order_lines", "order_line_id"),
)


def missing_parent_audit(spark: SparkSession, source) -> DataFrame:
    """Rows, null keys and keys without a parent row for each of :data:`LINKS`; one row a link, also when all is well."""
    cat = catalog(spark, source)

    def audit(child: str, column: str, parent: str, key: str) -> DataFrame:
        found = cat.table(parent).select(F.col(key).alias("key"), F.lit(True).alias("found")).distinct()
        rows = cat.table(child).groupBy(F.col(column).alias("key")).agg(F.count("*").alias("n")).join(found, "key", "left")

        def total(which: Column) -> Column:
            return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("bigint")

        return rows.agg(
            total(F.lit(True)).alias("child_rows"),
            total(F.col("key").isNull()).alias("null_keys"),
            total(F.col("key").isNotNull() & F.col("found").isNull()).alias("orphans"),
        ).select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"), F.lit(parent).alias("parent_table"), "*")

    return reduce(DataFrame.unionByName, (audit(*link) for link in LINKS))


def reorder_proposals(spark: SparkSession, source, as_of: dt.date = dt.date(2016, 5, 31), days: int = 90) -> DataFrame:
    """Stock items whose stock and open purchase orders fall short of the sales expected during the lead time.

    Expected sales carry on those of the ``days`` that end with ``as_of``.  Shortfalls are compared in whole units
    times ``days``, so no rounding decides whether an item is listed or how many outers it needs.
    """
    cat = catalog(spark, source)
    still_due = ~F.col("is_order_line_finalized") & (F.col("received_outers") < F.col("ordered_outers"))
    bought = cat.table("purchase_order_lines").groupBy("stock_item_id").agg(
        F.sum("received_outers").alias("received"), F.sum(F.when(still_due, F.col("ordered_outers") - F.col("received_outers"))).alias("due")
    )
    recent = cat.table("sales_orders").filter(F.col("order_date").between(as_of - dt.timedelta(days - 1), as_of)).select("order_id", F.lit(True).alias("recent"))
    sold = (
        current_order_lines(cat, "order_id", "stock_item_id", "quantity", "picked_quantity")
        .join(recent, "order_id", "left")
        .groupBy("stock_item_id")
        .agg(F.sum("picked_quantity").alias("picked"), F.sum(F.when(F.col("recent"), F.col("quantity"))).alias("sales"))
    )
    items = cat.table("stock_items").select("stock_item_id", "supplier_id", "quantity_per_outer", "lead_time_days")

    def known(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("bigint")

    stock = items.join(bought, "stock_item_id", "left").join(sold, "stock_item_id", "left").select(
        "stock_item_id",
        "supplier_id",
        "quantity_per_outer",
        (known("received") * known("quantity_per_outer") - known("picked")).alias("on_hand_units"),
        (known("due") * known("quantity_per_outer")).alias("on_order_units"),
        (known("sales") * known("lead_time_days")).alias("demand"),
    )
    short = stock.withColumn("short", F.col("demand") - days * (F.col("on_hand_units") + F.col("on_order_units"))).filter("short > 0")
    return short.select(
        "stock_item_id",
        "supplier_id",
        "on_hand_units",
        "on_order_units",
        (F.col("demand") / F.lit(float(days))).alias("lead_time_demand"),
        F.when(F.col("quantity_per_outer") >= 1, F.expr(f"(short + {days} * quantity_per_outer - 1) div ({days} * quantity_per_outer)")).cast("bigint").alias("outers_to_order"),
    )


def missed_deal_discounts(spark: SparkSession, source) -> DataFrame:
    """Order lines charged above the best special deal in force for their customer and item, and by how much.

    A deal may name an item, a customer, both or neither.  A line looks for deals once for each of these kinds that
    exists, so the join stays one on equal keys and dates however many deals there are.
    """
    cat = catalog(spark, source)
    deals = cat.table("special_deals").filter("start_date <= end_date").select(
        "special_deal_id",
        "start_date",
        "end_date",
        F.col("stock_item_id").alias("for_item"),
        F.col("customer_id").alias("for_customer"),
        F.col("unit_price").alias("fixed_price"),
        "discount_amount",
        "discount_percentage",
    )
    orders = cat.table("sales_orders").select("order_id", "customer_id", "order_date")
    items = cat.table("stock_items").select("stock_item_id", F.col("unit_price").alias("list_price"))
    lines = current_order_lines(cat, "order_id", "stock_item_id", "quantity", "unit_price").filter("unit_price is not null")
    kinds = deals.select(F.col("for_item").isNotNull(), F.col("for_customer").isNotNull()).distinct().collect()
    nobody = F.lit(None).cast("bigint")
    asked_for = [
        F.struct((F.col("stock_item_id") if item else nobody).alias("item"), (F.col("customer_id") if customer else nobody).alias("customer"))
        for item, customer in kinds or [(False, False)]
    ]
    asked = (
        lines.join(orders, "order_id")
        .join(items, "stock_item_id", "left")
        .select("*", F.explode(F.array_distinct(F.array(*asked_for))).alias("asked"))
        .select("*", "asked.item", "asked.customer")
    )
    deals = cat.dim(deals, "special_deals")
    matched = interval_join(asked, "order_date", deals, "start_date", "end_date", on={"item": "for_item", "customer": "for_customer"})
    offered = F.least(
        F.col("fixed_price"),
        F.col("list_price") - F.col("discount_amount"),
        percent_of(F.col("list_price"), F.lit(100) - F.col("discount_percentage")),
    ).cast("decimal(18,2)")
    line = ("order_line_id", "order_id", "customer_id", "stock_item_id", "unit_price", "quantity")
    best = (
        matched.withColumn("deal_price", offered)
        .filter("unit_price > deal_price")
        .groupBy(*line)
        .agg(F.min(F.struct("deal_price", "special_deal_id")).alias("best"))
    )
    over = (F.col("unit_price") - F.col("best.deal_price")) * F.col("quantity").cast("decimal(10,0)")
    return best.select(*line[:4], "best.special_deal_id", "unit_price", "best.deal_price", over.cast("decimal(38,2)").alias("overcharge"))


def sales_call_list(spark: SparkSession, source, as_of="2016-05-31", n: int = 100) -> DataFrame:
    """The ``n`` customers to call first: overdue for an order by their own rhythm, most missed revenue first.

    A customer's usual gap is the mean number of days between its order dates, and the missed revenue is its mean
    revenue for an order date times the number of gaps by which it is overdue.  Each task keeps its own first ``n``
    customers, so no task sorts them all.  The rows come sorted by ``position``.
    """
    cat = catalog(spark, source)
    end = F.lit(dates.as_date(as_of))
    orders = cat.table("sales_orders").select("order_id", "customer_id", "order_date").filter(F.col("order_date") <= end)
    amounts = current_order_lines(cat, "order_id", "quantity", "unit_price").groupBy("order_id").agg(F.sum(line_amount()).alias("revenue"))
    by_date = orders.join(amounts, "order_id", "left").groupBy("customer_id", "order_date").agg(F.sum("revenue").alias("revenue"))
    customers = by_date.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_dates"), F.min("order_date").alias("first"), F.max("order_date").alias("last_order_date"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue")
    )
    gap = F.datediff("last_order_date", "first") / (F.col("n_dates") - 1)
    overdue = (
        customers.filter("n_dates > 1")
        .withColumn("usual_gap_days", gap)
        .withColumn("overdue_days", F.datediff(end, "last_order_date") - F.col("usual_gap_days"))
        .filter("overdue_days > 0")
        .withColumn("missed_revenue", F.col("revenue") / F.col("n_dates") * F.col("overdue_days") / F.col("usual_gap_days"))
    )
    first = overdue.orderBy(F.desc("missed_revenue"), "customer_id").limit(n)
    # Only n rows are left to number.
    numbered = first.withColumn("position", F.row_number().over(Window.orderBy(F.desc("missed_revenue"), "customer_id")))
    accounts = cat.table("customer_accounts").select("customer_id", "customer_name", "phone_number")
    columns = ("position", "customer_id", "customer_name", "phone_number", "last_order_date", "usual_gap_days", "overdue_days", "missed_revenue")
    return numbered.join(accounts, "customer_id", "left").select(*columns).orderBy("position")
