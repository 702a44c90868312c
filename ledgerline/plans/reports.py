"""Parameterised sales, delivery and purchasing reports.

Each report is declared with the DataFrame API so Catalyst pushes date and
key filters into the Parquet scans and prunes columns.  Facts are
pre-aggregated to the grain of the next join before they meet a dimension,
so a hot customer or item is folded by map-side partial aggregation instead
of skewing a join.  Fixed-size dimensions (cities, stock items, groups,
suppliers) are broadcast only after their row count is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import dates, text
from ledgerline.functions import json as js
from ledgerline.plans.model import current_lines_of_orders, current_order_lines, line_amount
from ledgerline.sources.catalog import catalog, spread_for_cpu


def _delivered_invoice_days(cat) -> DataFrame:
    """(customer_id, order_date, days) for each invoice with an order and a confirmed delivery."""
    inv = cat.table("invoices").filter(
        F.col("order_id").isNotNull() & F.col("confirmed_delivery_time").isNotNull()
    ).select("order_id", "confirmed_delivery_time")
    orders = cat.table("sales_orders").select("order_id", "customer_id", "order_date")
    return inv.join(orders, "order_id").select(
        "customer_id", "order_date", dates.days_from("order_date", "confirmed_delivery_time").alias("days")
    )


def _customer_state(cat) -> DataFrame:
    """customer_id -> state_province_code of the customer's delivery city."""
    cust = cat.table("customer_accounts").select("customer_id", "delivery_city_id")
    cities = cat.dim(cat.table("cities").select(F.col("city_id").alias("delivery_city_id"), "state_province_code"), "cities")
    return cust.join(cities, "delivery_city_id").select("customer_id", "state_province_code")


def _rounded_mean(total: str, count: str) -> F.Column:
    # Exact decimal mean of integer day counts, rounded half away from zero.
    return F.round(F.col(total).cast("decimal(20,0)") / F.col(count).cast("decimal(20,0)"), 2).cast("double")


def delivery_days_by_state(spark: SparkSession, source) -> DataFrame:
    """Mean calendar days from order date to confirmed delivery, per delivery state code.

    Invoices are joined to their orders, then summed per customer (partial
    aggregation folds a hot customer map-side); only one row per customer
    meets the customer and city dimensions.
    """
    cat = catalog(spark, source)
    per_customer = _delivered_invoice_days(cat).groupBy("customer_id").agg(
        F.sum("days").alias("total"), F.count("days").alias("n")
    )
    return (
        per_customer.join(_customer_state(cat), "customer_id")
        .groupBy("state_province_code")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .select("state_province_code", _rounded_mean("total", "n").alias("avg_days"))
    )


def delivery_days_by_state_month(spark: SparkSession, source) -> DataFrame:
    """Mean delivery days per state code and month number of the order, all years pooled."""
    cat = catalog(spark, source)
    per_customer = (
        _delivered_invoice_days(cat)
        .withColumn("month", F.month("order_date"))
        .groupBy("customer_id", "month")
        .agg(F.sum("days").alias("total"), F.count("days").alias("n"))
    )
    return (
        per_customer.join(_customer_state(cat), "customer_id")
        .groupBy("state_province_code", "month")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .select("state_province_code", F.col("month").cast("int"), _rounded_mean("total", "n").alias("avg_days"))
    )


def contact_directory(spark: SparkSession, source, excluded_category: int = 1) -> DataFrame:
    """Every person with each company they are primary or alternate contact for.

    Each company table is read once; its two contact ids are exploded into
    links, links are de-duplicated, and people are left-joined to them so a
    person without companies still appears once.
    """
    cat = catalog(spark, source)

    def links(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.explode(F.array("primary_contact_person_id", "alternate_contact_person_id")).alias("person_id"),
            F.col(name).alias("company_name"),
            F.col("phone_number").alias("company_phone"),
            F.col("fax_number").alias("company_fax"),
        ).filter(F.col("person_id").isNotNull())

    suppliers = links(cat.table("supplier_accounts"), "supplier_name")
    customers = links(
        cat.table("customer_accounts").filter(F.col("customer_category_id") != F.lit(excluded_category)),
        "customer_name",
    )
    all_links = suppliers.unionByName(customers).distinct()
    people = cat.table("people").select(
        "person_id", "full_name", F.col("phone_number").alias("person_phone"), F.col("fax_number").alias("person_fax")
    )
    return people.join(all_links, "person_id", "left").select(
        "person_id", "full_name", "company_name", "person_phone", "person_fax", "company_phone", "company_fax"
    )


def primary_contact_phones(spark: SparkSession, source) -> DataFrame:
    """Each customer beside its primary contact's phone, flagged 'Yes' when the two are equal."""
    cat = catalog(spark, source)
    cust = cat.table("customer_accounts").select(
        "customer_id",
        F.col("customer_name").alias("company"),
        F.col("phone_number").alias("customer_phone"),
        F.col("primary_contact_person_id").alias("person_id"),
    )
    people = cat.table("people").select("person_id", F.col("phone_number").alias("contact_phone"))
    same = F.col("customer_phone").isNotNull() & F.col("contact_phone").isNotNull() & (
        F.col("customer_phone") == F.col("contact_phone")
    )
    return cust.join(people, "person_id").select(
        "customer_id", "company", "customer_phone", "contact_phone", F.when(same, "Yes").otherwise("No").alias("is_same")
    )


def customers_ordering_before_cutoff(spark: SparkSession, source, cutoff="2016-01-01") -> DataFrame:
    """Customers with orders before ``cutoff`` and none on or after it."""
    cat = catalog(spark, source)
    last = cat.table("sales_orders").groupBy("customer_id").agg(F.max("order_date").alias("last_order"))
    lapsed = last.filter(F.col("last_order") < F.lit(dates.as_date(cutoff))).select("customer_id")
    cust = cat.table("customer_accounts").select("customer_id", "customer_name")
    return cust.join(lapsed, "customer_id", "left_semi")


def purchased_outers_by_item(spark: SparkSession, source, year: int = 2013) -> DataFrame:
    """Total outers ordered from suppliers per stock item in one calendar year."""
    cat = catalog(spark, source)
    pos = cat.table("purchase_orders").filter(dates.in_year("order_date", year)).select("purchase_order_id")
    lines = cat.table("purchase_order_lines").select("purchase_order_id", "stock_item_id", "ordered_outers")
    return (
        lines.join(pos, "purchase_order_id", "left_semi")
        .groupBy("stock_item_id")
        .agg(F.sum("ordered_outers").cast("bigint").alias("total_outers"))
    )


def long_search_details(spark: SparkSession, source, min_len: int = 10) -> DataFrame:
    """Stock items whose search details, without trailing spaces, have at least ``min_len`` characters."""
    cat = catalog(spark, source)
    return (
        cat.table("stock_items")
        .filter(text.length_without_trailing_spaces("search_details") >= min_len)
        .select("stock_item_id", "stock_item_name")
    )


def items_outside_states(spark: SparkSession, source, states=("Tenbridor", "Mimijor"), year: int = 2014) -> DataFrame:
    """Stock items with no sale in ``year`` to a customer delivering in one of ``states``.

    The state list narrows cities, then customers, then that year's orders;
    any version of a line of those orders marks its item as sold, and the
    catalogue is anti-joined to the sold items.
    """
    cat = catalog(spark, source)
    wanted = [s.lower() for s in states]
    cities = cat.dim(
        cat.table("cities").filter(F.lower("state_province_name").isin(wanted)).select(F.col("city_id").alias("delivery_city_id")),
        "cities",
    )
    customers = cat.table("customer_accounts").select("customer_id", "delivery_city_id").join(cities, "delivery_city_id", "left_semi")
    orders = (
        cat.table("sales_orders")
        .filter(dates.in_year("order_date", year))
        .select("order_id", "customer_id")
        .join(customers, "customer_id", "left_semi")
    )
    sold = cat.table("order_lines").select("order_id", "stock_item_id").join(orders, "order_id", "left_semi").select("stock_item_id")
    items = cat.table("stock_items").select("stock_item_id", "stock_item_name")
    return items.join(sold, "stock_item_id", "left_anti")


def _purchased_outers(cat, year: int | None) -> DataFrame:
    pos = cat.table("purchase_orders")
    if year is not None:
        pos = pos.filter(dates.in_year("order_date", year))
    lines = cat.table("purchase_order_lines").select("purchase_order_id", "stock_item_id", "ordered_outers")
    return (
        lines.join(pos.select("purchase_order_id"), "purchase_order_id", "left_semi")
        .groupBy("stock_item_id")
        .agg(F.sum("ordered_outers").cast("bigint").alias("purchased"), F.count(F.lit(1)).alias("purchase_lines"))
    )


def _sold_quantity(cat, year: int | None) -> DataFrame:
    orders = cat.table("sales_orders")
    if year is not None:
        orders = orders.filter(dates.in_year("order_date", year))
    lines = current_order_lines(cat, "order_id", "stock_item_id", "quantity")
    return (
        lines.join(orders.select("order_id"), "order_id", "left_semi")
        .groupBy("stock_item_id")
        .agg(F.sum("quantity").cast("bigint").alias("sold"), F.count(F.lit(1)).alias("sale_lines"))
    )


def overpurchased_items(spark: SparkSession, source, year: int = 2015) -> DataFrame:
    """Items bought and sold in ``year`` with more outers purchased than units sold."""
    cat = catalog(spark, source)
    p = _purchased_outers(cat, year)
    s = _sold_quantity(cat, year)
    return (
        p.join(s, "stock_item_id")
        .filter(F.col("purchased") > F.col("sold"))
        .select("stock_item_id", F.col("purchased").alias("total_purchased"), F.col("sold").alias("total_sold"))
    )


def light_buyers(spark: SparkSession, source, name_part: str = "mug", year: int = 2016, max_qty: int = 10,
                 include_non_buyers: bool = False) -> DataFrame:
    """Customers who bought at most ``max_qty`` units of items named like ``name_part`` in ``year``.

    By default only customers with at least one such line count; with
    ``include_non_buyers=True`` every customer not above the limit is listed
    (an anti join to the heavier buyers), including those who bought none.
    """
    cat = catalog(spark, source)
    items = cat.dim(
        cat.table("stock_items").filter(text.contains_ignore_case("stock_item_name", name_part)).select("stock_item_id"),
        "stock_items",
    )
    orders = cat.table("sales_orders").filter(dates.in_year("order_date", year)).select("order_id", "customer_id")
    lines = current_order_lines(cat, "order_id", "stock_item_id", "quantity").join(items, "stock_item_id", "left_semi")
    per_order = lines.groupBy("order_id").agg(F.sum("quantity").alias("qty"))
    per_customer = per_order.join(orders, "order_id").groupBy("customer_id").agg(F.sum("qty").alias("qty"))
    cust = cat.table("customer_accounts").select("customer_id", "customer_name", "phone_number", "primary_contact_person_id")
    people = cat.table("people").select(F.col("person_id").alias("primary_contact_person_id"), F.col("full_name").alias("primary_contact_name"))
    if include_non_buyers:
        chosen = cust.join(per_customer.filter(F.col("qty") > max_qty).select("customer_id"), "customer_id", "left_anti")
    else:
        chosen = cust.join(per_customer.filter(F.col("qty") <= max_qty).select("customer_id"), "customer_id", "left_semi")
    return (
        chosen
        .join(people, "primary_contact_person_id")
        .select("customer_id", "customer_name", "phone_number", "primary_contact_name")
    )


def updated_cities(spark: SparkSession, source, since="2015-01-01") -> DataFrame:
    """Distinct names of cities whose validity starts on or after ``since``."""
    cat = catalog(spark, source)
    start = dt.datetime.combine(dates.as_date(since), dt.time())
    return cat.table("cities").filter(F.col("valid_from") >= F.lit(start)).select("city_name").distinct()


def daily_order_details(spark: SparkSession, source, order_date="2014-07-01") -> DataFrame:
    """Every current order line of one order date with item, address, geography, customer and contact.

    Only line ids that ever belonged to the day's orders are reduced to their
    latest version, so the report never shuffles the whole line table.
    """
    cat = catalog(spark, source)
    day = dates.as_date(order_date)
    orders = cat.table("sales_orders").filter(F.col("order_date") == F.lit(day)).select("order_id", "customer_id")
    lines = current_lines_of_orders(cat, orders, "stock_item_id", "quantity")
    items = cat.dim(cat.table("stock_items").select("stock_item_id", "stock_item_name"), "stock_items")
    cust = cat.table("customer_accounts").select(
        "customer_id", "customer_name", "delivery_address_line1", "delivery_address_line2",
        "primary_contact_person_id", F.col("phone_number").alias("customer_phone"), "delivery_city_id",
    )
    people = cat.table("people").select(F.col("person_id").alias("primary_contact_person_id"), F.col("full_name").alias("contact_name"))
    cities = cat.dim(
        cat.table("cities").select(F.col("city_id").alias("delivery_city_id"), "city_name", "state_province_name", "country_name"),
        "cities",
    )
    return (
        lines.join(orders, "order_id")
        .join(items, "stock_item_id")
        .join(cust, "customer_id")
        .join(people, "primary_contact_person_id")
        .join(cities, "delivery_city_id")
        .select(
            "order_line_id", "stock_item_name", "delivery_address_line1", "delivery_address_line2",
            "state_province_name", "city_name", "country_name", "customer_name", "contact_name", "customer_phone", "quantity",
        )
    )


def _item_groups(cat) -> DataFrame:
    """(stock_item_id, stock_group_name), each group of an item once."""
    g = cat.table("stock_item_groups").select("stock_item_id", "stock_group_id", "stock_group_name").distinct()
    return cat.dim(g.select("stock_item_id", "stock_group_name"), "stock_item_groups")


def group_stock_balance(spark: SparkSession, source) -> DataFrame:
    """Per stock group, purchased, sold and remaining quantity with purchase and sale lines paired per item.

    Pairing every purchase line of an item with every sale line of it gives
    P x Ns purchased and S x Np sold; those products are computed from
    per-item sums and counts, so no line-by-line pairing is materialised.
    """
    cat = catalog(spark, source)
    p = _purchased_outers(cat, None)
    s = _sold_quantity(cat, None)
    per_item = p.join(s, "stock_item_id").select(
        "stock_item_id",
        (F.col("purchased").cast("decimal(22,0)") * F.col("sale_lines").cast("decimal(22,0)")).alias("bought"),
        (F.col("sold").cast("decimal(22,0)") * F.col("purchase_lines").cast("decimal(22,0)")).alias("sold"),
    )
    out = per_item.join(_item_groups(cat), "stock_item_id").groupBy("stock_group_name").agg(
        F.sum("bought").cast("decimal(22,0)").alias("quantity_purchased"),
        F.sum("sold").cast("decimal(22,0)").alias("quantity_sold"),
    )
    return out.withColumn(
        "remaining_quantity", (F.col("quantity_purchased") - F.col("quantity_sold")).cast("decimal(23,0)")
    )


def _city_item_deliveries(cat, country: str, year: int):
    """(city rows of the country, per (city_id, stock_item_id) delivery counts).

    Lines are counted per (order, item) first, then meet that year's orders
    of the country's customers (which carry the city) and the number of
    invoices per order; each (invoice, line) pair is one delivery.
    """
    cities = cat.dim(
        cat.table("cities").filter(F.col("country_name") == F.lit(country)).select(
            "city_id", "city_name", "state_province_name"
        ),
        "cities",
    )
    cust = cat.table("customer_accounts").select("customer_id", F.col("delivery_city_id").alias("city_id")).join(
        cities.select("city_id"), "city_id", "left_semi"
    )
    orders = cat.table("sales_orders").filter(dates.in_year("order_date", year)).select("order_id", "customer_id").join(
        cust, "customer_id"
    ).select("order_id", "city_id")
    invoices_per_order = (
        cat.table("invoices").filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("invoices"))
    )
    per_order_item = current_order_lines(cat, "order_id", "stock_item_id").groupBy("order_id", "stock_item_id").agg(
        F.count(F.lit(1)).alias("lines")
    )
    counts = (
        per_order_item.join(orders, "order_id")
        .join(invoices_per_order, "order_id")
        .groupBy("city_id", "stock_item_id")
        .agg(F.sum(F.col("lines") * F.col("invoices")).alias("deliveries"))
    )
    return cities, counts


def city_delivered_items(spark: SparkSession, source, country: str = "Caldoria", year: int = 2016) -> DataFrame:
    """Each city of ``country`` with every item invoiced to it in ``year``, or 'No Sales'."""
    cat = catalog(spark, source)
    cities, counts = _city_item_deliveries(cat, country, year)
    return cities.join(counts, "city_id", "left").select(
        "city_id",
        "city_name",
        "state_province_name",
        F.coalesce(F.col("stock_item_id").cast("string"), F.lit("No Sales")).alias("most_delivered_stockitem"),
    )


def top_item_per_city(spark: SparkSession, source, country: str = "Caldoria", year: int = 2016) -> DataFrame:
    """For each city of ``country`` the item delivered most often in ``year``, ties kept, or 'No Sales'.

    The rank window runs over per-(city, item) counts, at most one row per
    catalogue item in a city, never over raw lines.
    """
    cat = catalog(spark, source)
    cities, counts = _city_item_deliveries(cat, country, year)
    w = Window.partitionBy("city_id").orderBy(F.col("deliveries").desc())
    top = counts.withColumn("rk", F.rank().over(w)).filter(F.col("rk") == 1).drop("rk")
    return cities.join(top, "city_id", "left").select(
        "city_id",
        "city_name",
        "state_province_name",
        F.coalesce(F.col("stock_item_id").cast("string"), F.lit("No Sales")).alias("most_delivered_stockitem"),
        F.col("deliveries").cast("bigint").alias("deliveries"),
    )


def repeat_delivery_orders(spark: SparkSession, source) -> DataFrame:
    """Invoices whose delivery log holds a third event, i.e. more than one delivery attempt."""
    cat = catalog(spark, source)
    inv = spread_for_cpu(cat.table("invoices").select("invoice_id", "order_id", "returned_delivery_data"))
    doc = js.parse("returned_delivery_data")
    return inv.filter(F.coalesce(js.is_object(doc, "$.Events[2]"), F.lit(False))).select("invoice_id", "order_id")


def _country_of_manufacture(col: str = "custom_fields") -> F.Column:
    return js.scalar_text(js.parse(col), "$.CountryOfManufacture")


def items_by_origin(spark: SparkSession, source, country: str = "Vesmark") -> DataFrame:
    """Stock items whose custom fields name ``country`` (case-blind, trailing spaces ignored)."""
    cat = catalog(spark, source)
    origin = js.string_value(js.parse("custom_fields"), "$.CountryOfManufacture")
    return (
        cat.table("stock_items")
        .filter(F.coalesce(text.equals_ignore_case_rtrim(origin, country), F.lit(False)))
        .select("stock_item_id", "stock_item_name")
    )


def sales_by_origin(spark: SparkSession, source, year: int = 2015) -> DataFrame:
    """Quantity sold in ``year`` per country of manufacture from the item's custom fields.

    Lines are summed per item first; the JSON is read once per catalogue item
    rather than once per sold line.
    """
    cat = catalog(spark, source)
    orders = cat.table("sales_orders").filter(dates.in_year("order_date", year)).select("order_id")
    per_item = (
        current_order_lines(cat, "order_id", "stock_item_id", "quantity")
        .join(orders, "order_id", "left_semi")
        .groupBy("stock_item_id")
        .agg(F.sum("quantity").alias("qty"))
    )
    items = cat.dim(
        cat.table("stock_items").select("stock_item_id", _country_of_manufacture().alias("country_of_manufacture")),
        "stock_items",
    )
    return per_item.join(items, "stock_item_id").groupBy("country_of_manufacture").agg(
        F.sum("qty").cast("bigint").alias("total_quantity")
    )


def invoice_order_totals(spark: SparkSession, source) -> DataFrame:
    """Every invoice with the money total of its order's current lines, as decimal(18,2)."""
    cat = catalog(spark, source)
    totals = (
        current_order_lines(cat, "order_id", "quantity", "unit_price")
        .groupBy("order_id")
        .agg(F.sum(line_amount()).alias("order_total"))
    )
    inv = cat.table("invoices")
    return inv.join(totals, "order_id", "left").select(*inv.columns, F.col("order_total").cast("decimal(18,2)"))


def heavy_group_buyers(spark: SparkSession, source, group: str = "drinkware", year: int = 2016, over: int = 2000) -> DataFrame:
    """Customers who bought more than ``over`` units of one stock group's items in ``year``."""
    cat = catalog(spark, source)
    items = cat.dim(
        cat.table("stock_item_groups").filter(text.equals_ignore_case("stock_group_name", group)).select("stock_item_id").distinct(),
        "stock_item_groups",
    )
    orders = cat.table("sales_orders").filter(dates.in_year("order_date", year)).select("order_id", "customer_id")
    per_order = (
        current_order_lines(cat, "order_id", "stock_item_id", "quantity")
        .join(items, "stock_item_id", "left_semi")
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("qty"))
    )
    heavy = per_order.join(orders, "order_id").groupBy("customer_id").agg(F.sum("qty").alias("qty")).filter(F.col("qty") > over)
    return cat.table("customer_accounts").select("customer_id", "customer_name", "postal_city_id").join(
        heavy.select("customer_id"), "customer_id", "left_semi"
    )


def _surplus_sides(cat, year: int):
    p = _purchased_outers(cat, year).select("stock_item_id", F.col("purchased").alias("p"))
    s = _sold_quantity(cat, year).select("stock_item_id", F.col("sold").alias("s"))
    return p, s


def surplus_items_union(spark: SparkSession, source, year: int = 2016) -> DataFrame:
    """Items purchased more than sold in ``year``, as a full join unioned with a left join.

    Kept as the two-query formulation on purpose: rows without a purchase
    side carry a NULL id in the full-join half.  The left-join half (every
    sold item with its purchases) is exactly the full-join rows that have a
    sales side, keyed by the sales item, so both halves come from one full
    join and the two sides are aggregated once.
    """
    cat = catalog(spark, source)
    p, s = _surplus_sides(cat, year)
    full = p.alias("p").join(s.alias("s"), F.col("p.stock_item_id") == F.col("s.stock_item_id"), "full").select(
        F.col("p.stock_item_id").alias("p_item"), F.col("s.stock_item_id").alias("s_item"), F.col("p.p").alias("p"), F.col("s.s").alias("s")
    )
    halves = F.array(
        F.struct(F.col("p_item").alias("stock_item_id"), "p", "s"),
        F.when(F.col("s_item").isNotNull(), F.struct(F.col("s_item").alias("stock_item_id"), "p", "s")),
    )
    both = full.select(F.explode(F.filter(halves, lambda r: r.isNotNull())).alias("r")).select("r.*").distinct()
    return both.filter(F.coalesce("p", F.lit(0)) > F.coalesce("s", F.lit(0))).select(
        "stock_item_id",
        F.coalesce("p", F.lit(0)).cast("bigint").alias("imports_amount"),
        F.coalesce("s", F.lit(0)).cast("bigint").alias("sales_amount"),
    )


def surplus_items_full_join(spark: SparkSession, source, year: int = 2016) -> DataFrame:
    """Items purchased more than sold in ``year`` from a single full join, missing sides as zero."""
    cat = catalog(spark, source)
    p, s = _surplus_sides(cat, year)
    full = p.alias("p").join(s.alias("s"), F.col("p.stock_item_id") == F.col("s.stock_item_id"), "full")
    return full.filter(F.coalesce("p.p", F.lit(0)) > F.coalesce("s.s", F.lit(0))).select(
        F.col("p.stock_item_id").alias("stock_item_id"),
        F.coalesce("p.p", F.lit(0)).cast("bigint").alias("imports_amount"),
        F.coalesce("s.s", F.lit(0)).cast("bigint").alias("sales_amount"),
    )


def unit_surplus_by_item(spark: SparkSession, source, year: int = 2016) -> DataFrame:
    """Items whose purchased units (outers x units per outer) exceed units sold in ``year``."""
    cat = catalog(spark, source)
    items = cat.dim(cat.table("stock_items").select("stock_item_id", "quantity_per_outer"), "stock_items")
    pos = cat.table("purchase_orders").filter(dates.in_year("order_date", year)).select("purchase_order_id")
    outers = (
        cat.table("purchase_order_lines").select("purchase_order_id", "stock_item_id", "ordered_outers")
        .join(pos, "purchase_order_id", "left_semi")
        .groupBy("stock_item_id").agg(F.sum("ordered_outers").alias("outers"))
    )
    sold = _sold_quantity(cat, year)
    return (
        items.join(outers, "stock_item_id", "left")
        .join(sold, "stock_item_id", "left")
        .select(
            "stock_item_id",
            F.coalesce(F.col("outers") * F.col("quantity_per_outer"), F.lit(0)).cast("bigint").alias("purchased_units"),
            F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold_units"),
        )
        .filter(F.col("purchased_units") > F.col("sold_units"))
    )


def stock_balance_by_group(spark: SparkSession, source) -> DataFrame:
    """Per stock group, units purchased and sold over all dates, each side summed on its own.

    Both sides are reduced to one row per item before meeting the group
    bridge, so no purchase line is ever paired with a sale line.
    """
    cat = catalog(spark, source)
    items = cat.dim(cat.table("stock_items").select("stock_item_id", "quantity_per_outer"), "stock_items")
    outers = cat.table("purchase_order_lines").groupBy("stock_item_id").agg(F.sum("ordered_outers").alias("outers"))
    sold = current_order_lines(cat, "stock_item_id", "quantity").groupBy("stock_item_id").agg(F.sum("quantity").alias("sold"))
    per_item = (
        outers.join(sold, "stock_item_id", "full")
        .join(items, "stock_item_id", "left")
        .select(
            "stock_item_id",
            F.coalesce(F.col("outers") * F.col("quantity_per_outer"), F.lit(0)).cast("bigint").alias("purchased_units"),
            F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold_units"),
        )
    )
    return (
        _item_groups(cat).join(per_item, "stock_item_id", "left")
        .groupBy("stock_group_name")
        .agg(
            F.coalesce(F.sum("purchased_units"), F.lit(0)).cast("bigint").alias("purchased_units"),
            F.coalesce(F.sum("sold_units"), F.lit(0)).cast("bigint").alias("sold_units"),
        )
        .withColumn("remaining_units", F.col("purchased_units") - F.col("sold_units"))
    )


def discount_loss(spark: SparkSession, source, deals=None, divisor: int = 10) -> DataFrame:
    """Per item, revenue given away in special-deal periods as a percentage of all-time revenue.

    By the report's definition: every (line, deal) pair
    whose order date lies in the deal contributes pct x qty x price / 10, and
    overlapping deals count twice.  ``divisor=100`` turns the percentage into
    a true fraction of the amount.  The date-interval join runs as a month
    equi-join plus an exact bounds check, not a nested loop.
    """
    from ledgerline.operators.intervals import interval_join

    cat = catalog(spark, source)
    if deals is None:
        deals = [("2015-01-01", "2015-03-31", 10), ("2015-03-15", "2015-06-30", 15)]
    deal_rows = [(dates.as_date(a), dates.as_date(b), str(p)) for a, b, p in deals]
    deal_df = spark.createDataFrame(deal_rows, "start_date date, end_date date, pct string").select(
        "start_date", "end_date", F.col("pct").cast("decimal(18,3)").alias("pct")
    )
    lines = current_order_lines(cat, "order_id", "stock_item_id", "quantity", "unit_price")
    priced = lines.withColumn("amount", line_amount())
    revenue = priced.groupBy("stock_item_id").agg(F.sum("amount").alias("revenue"))
    per_order_item = priced.groupBy("order_id", "stock_item_id").agg(F.sum("amount").alias("amount"))
    dated = per_order_item.join(cat.table("sales_orders").select("order_id", "order_date"), "order_id")
    loss = (
        interval_join(dated, "order_date", F.broadcast(deal_df), "start_date", "end_date")
        .groupBy("stock_item_id")
        .agg(F.coalesce(F.sum(F.col("pct") * F.col("amount") / F.lit(divisor)), F.lit(0)).alias("loss"))
    )
    return (
        loss.join(revenue, "stock_item_id")
        .filter(F.col("revenue") != 0)
        .select("stock_item_id", (F.col("loss").cast("double") / F.col("revenue").cast("double") * 100).alias("loss_percentage"))
    )


def register_invoice_order_total(spark: SparkSession, source, view: str = "current_order_totals") -> str:
    """Register SQL function ``invoice_order_total(order_id)``: the money total of an order's current lines.

    The function reads a temporary view of per-order totals; Spark inlines
    it into the calling query as an aggregate plus a left join, so it stays a
    set-based plan rather than a per-row lookup.  Returns the function name.
    """
    cat = catalog(spark, source)
    current_order_lines(cat, "order_id", "quantity", "unit_price").groupBy("order_id").agg(
        F.sum(line_amount()).cast("decimal(18,2)").alias("order_total")
    ).createOrReplaceTempView(view)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION invoice_order_total(id BIGINT) RETURNS DECIMAL(18,2) "
        f"RETURN (SELECT t.order_total FROM {view} t WHERE t.order_id = id)"
    )
    return "invoice_order_total"


def invoice_order_totals_sql(spark: SparkSession, source) -> DataFrame:
    """:func:`invoice_order_totals` written in Spark SQL with the registered scalar function."""
    cat = catalog(spark, source)
    register_invoice_order_total(spark, cat)
    cat.table("invoices").createOrReplaceTempView("invoices_for_totals")
    return spark.sql("SELECT *, invoice_order_total(order_id) AS order_total FROM invoices_for_totals")
