"""Hand-built tables for the edge cases of individual reports."""

import datetime as dt
from decimal import Decimal as D

from ledgerline.plans import pivots, reports


def test_contact_directory_links(spark):
    # Made-up people and companies for the test.
    people = spark.createDataFrame(
        [(1, "Ann", "p1", None), (2, "Bo", "p2", "f2"), (3, "Cy", None, None)],
        "person_id bigint, full_name string, phone_number string, fax_number string",
    )
    customers = spark.createDataFrame(
        [(10, "Acme", 2, 1, 1, "c1", "cf1"), (11, "Bolt", 3, 2, None, "c2", None), (12, "Excluded", 1, 2, None, "c3", None)],
        "customer_id bigint, customer_name string, customer_category_id bigint, primary_contact_person_id bigint, "
        "alternate_contact_person_id bigint, phone_number string, fax_number string",
    )
    suppliers = spark.createDataFrame(
        [(20, "Supply", 2, None, "s1", "sf1")],
        "supplier_id bigint, supplier_name string, primary_contact_person_id bigint, alternate_contact_person_id bigint, "
        "phone_number string, fax_number string",
    )
    out = reports.contact_directory(spark, {"people": people, "customer_accounts": customers, "supplier_accounts": suppliers})
    rows = sorted((r["person_id"], r["company_name"] or "") for r in out.collect())
    assert rows == [(1, "Acme"), (2, "Bolt"), (2, "Supply"), (3, "")]


def test_pivots_with_unsold_and_out_of_range_groups(spark):
    # Made-up sales for the test: group A sells in 2014, group B only in 2011, group C never.
    orders = spark.createDataFrame(
        [(1, dt.date(2014, 3, 1)), (2, dt.date(2011, 5, 5))], "order_id bigint, order_date date"
    )
    lines = spark.createDataFrame(
        [(100, 1, 7, 5, dt.datetime(2014, 3, 1)), (101, 2, 8, 3, dt.datetime(2011, 5, 5)),
         (100, 1, 7, 4, dt.datetime(2014, 3, 2))],
        "order_line_id bigint, order_id bigint, stock_item_id bigint, quantity int, last_edited_when timestamp_ntz",
    )
    groups = spark.createDataFrame(
        [(7, 1, "A"), (8, 2, "B"), (9, 3, "C")], "stock_item_id bigint, stock_group_id bigint, stock_group_name string"
    )
    src = {"sales_orders": orders, "order_lines": lines, "stock_item_groups": groups}
    by_group = {r["stock_group_name"]: r.asDict() for r in pivots.group_by_year_pivot(spark, src, view_name=None).collect()}
    assert set(by_group) == {"A", "B"}
    assert by_group["A"]["2014"] == 4 and by_group["A"]["2013"] is None
    assert all(by_group["B"][str(y)] is None for y in pivots.DEFAULT_YEARS)
    by_year = pivots.year_by_group_pivot(spark, src, view_name=None)
    assert by_year.columns == ["year", "A", "B", "C"]
    assert [tuple(r) for r in by_year.collect()] == [(2014, 4, None, None)]


def _lines(spark, rows):
    return spark.createDataFrame(
        rows, "order_line_id bigint, order_id bigint, stock_item_id bigint, quantity int, unit_price decimal(18,2), "
        "last_edited_when timestamp_ntz",
    )


def test_light_buyers_boundary(spark):
    # Made-up customers with 0, 10 and 11 matching units (and one without a known contact).
    ts = dt.datetime(2016, 2, 1)
    customers = spark.createDataFrame(
        [(1, "Zero", "t1", 100), (2, "Ten", "t2", 100), (3, "Eleven", "t3", 100), (4, "NoContact", "t4", 999)],
        "customer_id bigint, customer_name string, phone_number string, primary_contact_person_id bigint",
    )
    people = spark.createDataFrame([(100, "Pat")], "person_id bigint, full_name string")
    items = spark.createDataFrame([(7, "Blue MUG"), (8, "plate")], "stock_item_id bigint, stock_item_name string")
    orders = spark.createDataFrame(
        [(1, 1, dt.date(2016, 1, 5)), (2, 2, dt.date(2016, 1, 5)), (3, 3, dt.date(2016, 1, 5)), (4, 4, dt.date(2016, 1, 5))],
        "order_id bigint, customer_id bigint, order_date date",
    )
    lines = _lines(spark, [
        (1, 1, 8, 50, None, ts),          # customer 1 buys no mug
        (2, 2, 7, 6, None, ts), (3, 2, 7, 4, None, ts),
        (4, 3, 7, 11, None, ts),
        (5, 4, 7, 1, None, ts),
        (6, 3, 7, 30, None, ts - dt.timedelta(days=1)),  # an older version, replaced by line 6 below
        (6, 3, 8, 1, None, ts),
    ])
    src = {"customer_accounts": customers, "people": people, "stock_items": items, "sales_orders": orders, "order_lines": lines}
    got = sorted(r["customer_name"] for r in reports.light_buyers(spark, src).collect())
    assert got == ["Ten"]


def test_discount_loss_deal_edges(spark):
    # Made-up orders on a deal's first and last day, in an overlap, and an item with zero revenue.
    orders = spark.createDataFrame(
        [(1, dt.date(2015, 1, 1)), (2, dt.date(2015, 3, 31)), (3, dt.date(2015, 3, 20)), (4, dt.date(2015, 7, 1)), (5, dt.date(2015, 2, 1))],
        "order_id bigint, order_date date",
    )
    ts = dt.datetime(2015, 8, 1)
    lines = _lines(spark, [
        (1, 1, 7, 1, D(100), ts), (2, 2, 7, 1, D(100), ts), (3, 3, 7, 1, D(100), ts), (4, 4, 7, 1, D(100), ts),
        (5, 5, 8, 1, D(10), ts), (6, 5, 8, -1, D(10), ts),
    ])
    got = {r["stock_item_id"]: r["loss_percentage"] for r in reports.discount_loss(spark, {"sales_orders": orders, "order_lines": lines}).collect()}
    # item 7: order 1 is in the first deal (10), orders 2 and 3 in both (10 and 15), order 4 in none:
    # (10 + 25 + 25) * 100 / 10 = 600 given away on a revenue of 400
    assert abs(got[7] - 600 / 400 * 100) < 1e-9
    assert 8 not in got


def test_window_reload_edges(spark, workdir):
    from ledgerline.plans import loads

    # Made-up orders the day before, on, seven and eight days after the start.
    orders = spark.createDataFrame(
        [(1, 10, dt.date(2014, 6, 30)), (2, 10, dt.date(2014, 7, 1)), (3, 11, dt.date(2014, 7, 8)), (4, 11, dt.date(2014, 7, 9)),
         (5, 12, dt.date(2014, 7, 1))],
        "order_id bigint, customer_id bigint, order_date date",
    )
    got = sorted(tuple(r) for r in loads.order_window_reload(spark, {"sales_orders": orders}, "2014-07-01", target=f"{workdir}/w").collect())
    assert got == [(2, dt.datetime(2014, 7, 1), 2, 10), (3, dt.datetime(2014, 7, 8), 1, 11), (5, dt.datetime(2014, 7, 1), 2, 12)]


def test_light_buyers_including_non_buyers(spark, sf001):
    default = {r["customer_id"] for r in reports.light_buyers(spark, sf001).collect()}
    wider = {r["customer_id"] for r in reports.light_buyers(spark, sf001, include_non_buyers=True).collect()}
    assert default <= wider and len(wider) > len(default)
