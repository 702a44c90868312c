"""Sales, delivery and purchasing analytics over the wholesale model.

As in the reports, facts are reduced to the grain of the next join before
they meet a dimension (lines to orders, orders to customers), windows only
run over aggregated rows with a bounded partition (a customer's months, a
state's customers), and the current version of each order line is taken
once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import dates
from ledgerline.plans.documents import delivery_events_shred
from ledgerline.plans.model import current_order_lines, line_amount
from ledgerline.operators.keys import rank_within
from ledgerline.operators.versions import latest_per_key
from ledgerline.sinks import tables as sink
from ledgerline.sinks.tables import checkpoint_root
from ledgerline.sources.catalog import catalog

ORDER_LINE_COLUMNS = (
    "order_line_id", "order_id", "stock_item_id", "description", "package_type_id", "quantity", "unit_price", "tax_rate",
    "picked_quantity", "picking_completed_when", "last_edited_by", "last_edited_when",
)


def order_lines_latest_version(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """The order line extract reduced to one current row per line, written as the current-lines table."""
    cat = catalog(spark, source)
    current = latest_per_key(cat.table("order_lines").select(*ORDER_LINE_COLUMNS), ["order_line_id"], "last_edited_when")
    target = target or sink.work_location(spark, "order_lines_latest_version")
    sink.publish_snapshot(current, target)
    return sink.read_snapshot(spark, target, current.schema)


def merge_increment(current: DataFrame, increment: DataFrame) -> DataFrame:
    """Upsert ``increment`` into ``current`` by order_line_id; the later last_edited_when wins (one step).

    Re-applying an increment, or applying increments in another order, gives
    the same result, because the winner of each key is the row with the
    greatest edit time and rows equal in key and edit time are copies.
    """
    both = current.unionByName(increment.select(*current.columns))
    return latest_per_key(both, ["order_line_id"], "last_edited_when")


def order_lines_merge(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Upsert the order line extract, split into daily increments, into a current-lines table.

    Increments are the extract's rows grouped by calendar day of
    ``last_edited_when``.  They are kept as an upsert log under
    ``<target>/increments`` (partitioned by month, each row tagged with its
    increment day); a version of a line already in the log is not logged again,
    and all new rows are written in a single job.  The current table is the log
    reduced to the latest edit per ``order_line_id`` -- the result of
    applying the increments in day order, and equally of applying them in
    any order or more than once -- and is published as a new version of
    ``<target>/current`` after every run.
    """
    cat = catalog(spark, source)
    lines = cat.table("order_lines").select(*ORDER_LINE_COLUMNS)
    target = target or sink.work_location(spark, "order_lines_merge")
    log = f"{target}/increments"
    log_schema = T.StructType(
        lines.schema.fields + [T.StructField("increment_day", T.DateType()), T.StructField("increment_month", T.DateType())]
    )
    sink.ensure_table(spark, log)
    applied = sink.read_table(spark, log, log_schema).select("order_line_id", "last_edited_when")
    increments = lines.withColumn("increment_day", F.to_date("last_edited_when")).withColumn(
        "increment_month", F.trunc("increment_day", "month")
    )
    increments = increments.join(applied, ["order_line_id", "last_edited_when"], "left_anti").select(*log_schema.names)
    increments = increments.repartitionByRange("increment_month", "order_line_id")
    sink.append(increments, log, partition_by=["increment_month"])
    logged = sink.read_table(spark, log, log_schema).drop("increment_day", "increment_month")
    current = latest_per_key(logged, ["order_line_id"], "last_edited_when")
    sink.publish_snapshot(current, f"{target}/current")
    return sink.read_snapshot(spark, f"{target}/current", lines.schema)


def monthly_revenue_by_group(spark: SparkSession, source) -> DataFrame:
    """Units and revenue per stock group and calendar month (an item in two groups counts in both)."""
    from ledgerline.plans.pivots import _item_groups

    cat = catalog(spark, source)
    orders = cat.table("sales_orders").select("order_id", dates.month_start("order_date").alias("month"))
    per_item_month = (
        current_order_lines(cat, "order_id", "stock_item_id", "quantity", "unit_price")
        .join(orders, "order_id")
        .groupBy("stock_item_id", "month")
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue"))
    )
    return per_item_month.join(_item_groups(cat), "stock_item_id").groupBy("stock_group_name", "month").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")
    )


def _revenue_per_order(cat) -> DataFrame:
    return (
        current_order_lines(cat, "order_id", "quantity", "unit_price")
        .groupBy("order_id")
        .agg(F.sum(line_amount()).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )


def customer_revenue_rank_by_state(spark: SparkSession, source) -> DataFrame:
    """Customers ranked by all-time revenue within the state of their delivery city (ties share a rank).

    The rank comes from a range-partitioned numbering rather than a window
    per state, so a state holding most customers is still split over tasks.
    """
    cat = catalog(spark, source)
    per_customer = (
        _revenue_per_order(cat)
        .join(cat.table("sales_orders").select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    cust = cat.table("customer_accounts").select("customer_id", "delivery_city_id")
    cities = cat.dim(cat.table("cities").select(F.col("city_id").alias("delivery_city_id"), "state_province_code"), "cities")
    in_state = per_customer.join(cust, "customer_id").join(cities, "delivery_city_id").select(
        "state_province_code", "customer_id", F.col("revenue").cast("decimal(38,2)").alias("revenue")
    )
    ranked = rank_within(in_state, "state_province_code", "revenue", "customer_id", name="revenue_rank")
    return ranked.select("state_province_code", "customer_id", "revenue", "revenue_rank")


def salesperson_monthly_revenue(spark: SparkSession, source) -> DataFrame:
    """Orders and revenue per salesperson and month, with the running revenue within the year."""
    cat = catalog(spark, source)
    orders = cat.table("sales_orders").select("order_id", "salesperson_person_id", dates.month_start("order_date").alias("month"))
    monthly = (
        _revenue_per_order(cat)
        .join(orders, "order_id")
        .groupBy("salesperson_person_id", "month")
        .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    )
    w = Window.partitionBy("salesperson_person_id", F.year("month")).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "salesperson_person_id", "month", "orders", "revenue", F.sum("revenue").over(w).cast("decimal(38,2)").alias("ytd_revenue")
    )


def supplier_receipt_delays(spark: SparkSession, source) -> DataFrame:
    """Per supplier, how many received lines, their mean and largest delay in days, and how many were late."""
    cat = catalog(spark, source)
    lines = cat.table("purchase_order_lines").filter(F.col("last_receipt_date").isNotNull()).select(
        "purchase_order_id", "last_receipt_date"
    )
    pos = cat.table("purchase_orders").filter(F.col("expected_delivery_date").isNotNull()).select(
        "purchase_order_id", "supplier_id", "expected_delivery_date"
    )
    delays = lines.join(pos, "purchase_order_id").select(
        "supplier_id", F.datediff("last_receipt_date", "expected_delivery_date").alias("delay")
    )
    return delays.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("delay").cast("double").alias("avg_delay"),
        F.max("delay").cast("int").alias("max_delay"),
        F.count(F.when(F.col("delay") > 0, 1)).alias("late_lines"),
    )


def driver_daily_workload(spark: SparkSession, source) -> DataFrame:
    """Delivery attempts, successes, rejections and distinct invoices per driver per day."""
    events = delivery_events_shred(spark, source).filter(F.col("driver_id").isNotNull() & F.col("event_time").isNotNull())
    return events.groupBy("driver_id", F.to_date("event_time").alias("day")).agg(
        F.count(F.when(F.col("event") == "DeliveryAttempt", 1)).alias("attempts"),
        F.count(F.when(F.col("status") == "Delivered", 1)).alias("delivered"),
        F.count(F.when(F.col("status") == "Rejected", 1)).alias("rejected"),
        F.count_distinct("invoice_id").alias("invoices"),
    )


def credit_note_summary(spark: SparkSession, source) -> DataFrame:
    """Credit notes per year and reason, with the number of distinct customers affected."""
    cat = catalog(spark, source)
    notes = cat.table("invoices").filter(F.col("is_credit_note"))
    return notes.groupBy(F.year("invoice_date").cast("int").alias("year"), "credit_note_reason").agg(
        F.count(F.lit(1)).alias("credit_notes"), F.count_distinct("customer_id").alias("customers")
    )


def order_fill_rate(spark: SparkSession, source) -> DataFrame:
    """Per stock item, units ordered and picked, and picked / ordered (NULL when ordered <= 0)."""
    cat = catalog(spark, source)
    per_item = current_order_lines(cat, "stock_item_id", "quantity", "picked_quantity").groupBy("stock_item_id").agg(
        F.sum("quantity").cast("bigint").alias("ordered_units"), F.sum("picked_quantity").cast("bigint").alias("picked_units")
    )
    return per_item.withColumn(
        "fill_rate",
        F.when(F.col("ordered_units") > 0, F.col("picked_units").cast("double") / F.col("ordered_units").cast("double")),
    )


def customer_order_summary(spark: SparkSession, source) -> DataFrame:
    """Per customer: first and last order date, orders, current lines and revenue."""
    cat = catalog(spark, source)
    orders = cat.table("sales_orders").select("order_id", "customer_id", "order_date")
    per_order = orders.join(_revenue_per_order(cat), "order_id", "left")
    return per_order.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )


def uninvoiced_orders(spark: SparkSession, source, as_of="2016-05-31") -> DataFrame:
    """Sales orders no invoice refers to, with days open up to ``as_of``."""
    cat = catalog(spark, source)
    invoiced = cat.table("invoices").filter(F.col("order_id").isNotNull()).select("order_id")
    orders = cat.table("sales_orders").select("order_id", "customer_id", "order_date")
    return orders.join(invoiced, "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date", F.datediff(F.lit(dates.as_date(as_of)), "order_date").cast("int").alias("days_open")
    )


def on_time_delivery_by_method(spark: SparkSession, source) -> DataFrame:
    """Share of delivered invoices confirmed by the order's expected date, per delivery method and order year."""
    cat = catalog(spark, source)
    inv = cat.table("invoices").filter(F.col("order_id").isNotNull()).select(
        "order_id", "delivery_method_id", "confirmed_delivery_time"
    )
    orders = cat.table("sales_orders").select("order_id", "order_date", "expected_delivery_date")
    joined = inv.join(orders, "order_id")
    delivered = F.col("confirmed_delivery_time").isNotNull()
    on_time = delivered & (F.to_date("confirmed_delivery_time") <= F.col("expected_delivery_date"))
    out = joined.groupBy("delivery_method_id", F.year("order_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(delivered, 1)).alias("delivered"),
        F.count(F.when(on_time, 1)).alias("on_time"),
    )
    return out.withColumn(
        "on_time_rate", F.when(F.col("delivered") > 0, F.col("on_time").cast("double") / F.col("delivered").cast("double"))
    )


def backorder_chains(spark: SparkSession, source) -> DataFrame:
    """Follow each order's chain of backorders to its final order.

    Every order first points to its backorder; each round, it takes over the
    pointer of the order it points to, so the distance doubles and the rounds
    grow with the logarithm of the longest chain.  When a round settles no
    chain any more, those left run into a cycle of orders and are walked step
    by step (:func:`_walk_cycles`).
    """
    cat = catalog(spark, source)
    checkpoint_root(spark)
    orders = cat.table("sales_orders").select("order_id", F.col("backorder_order_id").alias("nxt")).filter("nxt is not null")
    ids = cat.table("sales_orders").select(F.col("order_id").alias("nxt")).distinct()
    # An order that names itself ends its chain.
    links = orders.filter("nxt != order_id").join(ids, "nxt", "left_semi").select("order_id", "nxt").checkpoint()
    reached = links.select("order_id", F.col("nxt").alias("cur"), F.lit(1).alias("steps"), F.lit(False).alias("done"))
    before, left = None, links.count()
    while left and left != before:
        ahead = reached.select(F.col("order_id").alias("cur"), F.col("cur").alias("far"), F.col("steps").alias("more"), F.col("done").alias("far_done"))
        moved = reached.filter("not done").join(ahead, "cur", "left").select(
            "order_id",
            F.coalesce("far", "cur").alias("cur"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.coalesce("far_done", F.lit(True)).alias("done"),
        )
        reached = reached.filter("done").unionByName(moved).checkpoint()
        before, left = left, reached.filter("not done").count()
    ended = reached.filter("done").select("order_id", "cur", "steps")
    if left:
        ended = ended.unionByName(_walk_cycles(reached.filter("not done").select("order_id"), links))
    return orders.select("order_id").join(ended, "order_id", "left").select(
        "order_id", F.coalesce("cur", "order_id").alias("final_order_id"), F.coalesce("steps", F.lit(0)).cast("int").alias("steps")
    )


def _walk_cycles(starts: DataFrame, links: DataFrame) -> DataFrame:
    """(order_id, cur, steps) for chains that run into a cycle: the last order before one is met again."""
    active = starts.select("order_id", F.col("order_id").alias("cur"), F.array("order_id").alias("seen"))
    steps = links.select(F.col("order_id").alias("cur"), "nxt")
    ended = None
    while ended is None or not active.isEmpty():
        stepped = active.join(steps, "cur").withColumn("again", F.array_contains("seen", F.col("nxt"))).checkpoint()
        stopped = stepped.filter("again").select("order_id", "cur", (F.size("seen") - 1).alias("steps"))
        ended = stopped if ended is None else ended.unionByName(stopped)
        active = stepped.filter("not again").select("order_id", F.col("nxt").alias("cur"), F.array_append("seen", F.col("nxt")).alias("seen"))
    return ended


def stock_on_hand_by_month(spark: SparkSession, source) -> DataFrame:
    """Units received, units picked and the running on-hand balance per stock item and month.

    Received units are ``received_outers`` x the item's units per outer, in
    the month of the line's last receipt; picked units are current order
    lines' ``picked_quantity`` in the month picking completed.  Both sides
    are summed per (item, month) before they meet, and the running balance is
    a window over one item's months only.
    """
    cat = catalog(spark, source)
    items = cat.dim(cat.table("stock_items").select("stock_item_id", "quantity_per_outer"), "stock_items")
    received = (
        cat.table("purchase_order_lines")
        .filter(F.col("last_receipt_date").isNotNull())
        .groupBy("stock_item_id", dates.month_start("last_receipt_date").alias("month"))
        .agg(F.sum("received_outers").alias("outers"))
        .join(items, "stock_item_id")
        .select("stock_item_id", "month", (F.col("outers") * F.col("quantity_per_outer")).cast("bigint").alias("received_units"))
    )
    picked = (
        current_order_lines(cat, "stock_item_id", "picked_quantity", "picking_completed_when")
        .filter(F.col("picking_completed_when").isNotNull())
        .groupBy("stock_item_id", dates.month_start("picking_completed_when").alias("month"))
        .agg(F.sum("picked_quantity").cast("bigint").alias("picked_units"))
    )
    monthly = received.join(picked, ["stock_item_id", "month"], "full").select(
        "stock_item_id",
        "month",
        F.coalesce("received_units", F.lit(0)).cast("bigint").alias("received_units"),
        F.coalesce("picked_units", F.lit(0)).cast("bigint").alias("picked_units"),
    )
    w = Window.partitionBy("stock_item_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("on_hand_units", F.sum(F.col("received_units") - F.col("picked_units")).over(w).cast("bigint"))


def open_order_credit_exposure(spark: SparkSession, source) -> DataFrame:
    """Per customer with orders no invoice refers to: their number and value against the credit limit.

    Order values are summed from current lines per order before meeting the
    uninvoiced orders and then the customer; ``over_limit`` is true when a
    credit limit exists and the open value exceeds it (NULL without a limit).
    """
    cat = catalog(spark, source)
    invoiced = cat.table("invoices").filter(F.col("order_id").isNotNull()).select("order_id")
    open_orders = cat.table("sales_orders").select("order_id", "customer_id").join(invoiced, "order_id", "left_anti")
    per_customer = (
        open_orders.join(_revenue_per_order(cat), "order_id", "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("open_orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("open_value"))
    )
    cust = cat.table("customer_accounts").select("customer_id", "customer_name", "credit_limit", "is_on_credit_hold")
    return per_customer.join(cust, "customer_id").select(
        "customer_id", "customer_name", "open_orders", "open_value", "credit_limit", "is_on_credit_hold",
        F.when(F.col("credit_limit").isNotNull(), F.col("open_value") > F.col("credit_limit")).alias("over_limit"),
    )
