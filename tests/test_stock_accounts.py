"""Running totals and the accounts built on them, on small tables made up for these tests."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators.running import running_sums
from ledgerline.plans import stock_accounts

EDITED = dt.datetime(2016, 1, 20)
LINES = "order_line_id bigint, order_id bigint, stock_item_id bigint, quantity int, picked_quantity int, unit_price decimal(18,2), last_edited_when timestamp_ntz"


def test_running_sums_of_a_group_that_spreads_over_all_tasks(spark):
    rnd = random.Random(8)
    rows = [(rnd.choice([1, 1, 1, 1, 2, 3, None]), i, rnd.choice([None, *range(-5, 9)])) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, i int, v int").repartition(5)
    got = running_sums(df, "g", [F.col("i").desc()], {"total": F.col("v"), "seen": F.lit(1)}, num_partitions=7).collect()
    totals, want = {}, set()
    for g, i, v in sorted(rows, key=lambda r: -r[1]):
        total, seen = totals.get(g, (0, 0))
        totals[g] = total + (v or 0), seen + 1
        want.add((g, i, v, *totals[g]))
    assert {tuple(r) for r in got} == want and len(got) == len(rows)
    assert running_sums(df.limit(0), "g", [F.col("i")], {"total": F.col("v")}).collect() == []


def test_scarce_stock_goes_to_the_oldest_orders(spark):
    lines = [(1, 1, 5, 10, 4, None, EDITED), (2, 2, 5, 10, 0, None, EDITED), (3, 3, 5, 3, 0, None, EDITED), (4, 4, 5, 9, 0, None, EDITED), (5, 3, 6, 2, 1, None, EDITED)]
    tables = {
        "order_lines": spark.createDataFrame(lines, LINES),
        "sales_orders": spark.createDataFrame([(n, 70 + n, dt.date(2016, 1, 9 - n)) for n in (1, 2, 3, 4)], "order_id bigint, customer_id bigint, order_date date"),
        "invoices": spark.createDataFrame([(4,), (None,)], "order_id bigint"),
        "purchase_order_lines": spark.createDataFrame([(5, 3), (5, 2)], "stock_item_id bigint, received_outers int"),
        "stock_items": spark.createDataFrame([(5, 3)], "stock_item_id bigint, quantity_per_outer int"),
    }
    got = {r.order_line_id: (r.short_units, r.allocated_units) for r in stock_accounts.shortage_allocation(spark, tables).collect()}
    assert got == {3: (3, 3), 2: (10, 8), 1: (6, 0), 5: (1, 0)}  # 15 received, 4 picked; order 4 is invoiced


def test_cost_follows_the_queue_of_receipts(spark):
    day = [dt.date(2016, m, 10) for m in (1, 2, 3, 4)]
    sold = [(n + 1, n + 1, 5, quantity, 0, Decimal("2.00"), EDITED) for n, quantity in enumerate((4, 4, -2, 7))]
    receipts = [(3, 5, 1, None, None), (2, 5, 2, Decimal("4.00"), day[1]), (1, 5, 1, Decimal("1.00"), day[3])]
    tables = {
        "order_lines": spark.createDataFrame(sold, LINES),
        "sales_orders": spark.createDataFrame([(n + 1, d) for n, d in enumerate(day)], "order_id bigint, order_date date"),
        "purchase_order_lines": spark.createDataFrame(
            receipts, "purchase_order_line_id bigint, stock_item_id bigint, received_outers int, expected_unit_price_per_outer decimal(18,2), last_receipt_date date"
        ),
        "stock_items": spark.createDataFrame([(5, 3)], "stock_item_id bigint, quantity_per_outer int"),
    }
    rows = sorted(stock_accounts.fifo_gross_profit(spark, tables).collect(), key=lambda r: r.month)
    # The queue: six units at 4/3, three at 1/3, three without a price; 4, 8, 6 and 13 units are sold by each month's end.
    assert [(r.units_sold, r.cost, r.uncosted_units, r.gross_profit) for r in rows] == [
        (4, Decimal("5.33"), 0, Decimal("2.67")),
        (4, Decimal("3.33"), 0, Decimal("4.67")),
        (-2, Decimal("-0.67"), 0, Decimal("-3.33")),
        (7, Decimal("1.00"), 4, None),
    ]


def test_restated_revenue_adds_up_to_the_latest_versions(spark):
    jan, feb, apr = dt.datetime(2016, 1, 20), dt.datetime(2016, 2, 3), dt.datetime(2016, 4, 1)
    price = Decimal("1.50")
    lines = [(1, 1, 5, 2, 0, price, jan), (1, 1, 5, 2, 0, price, jan), (1, 1, 5, 6, 0, price, feb), (1, 1, 5, 4, 0, price, feb + dt.timedelta(1)), (2, 9, 5, 1, 0, None, apr)]
    tables = {"order_lines": spark.createDataFrame(lines, LINES), "sales_orders": spark.createDataFrame([(1, dt.date(2016, 1, 5))], "order_id bigint, order_date date")}
    got = {tuple(r) for r in stock_accounts.revenue_restatements(spark, tables).collect()}
    january = dt.date(2016, 1, 1)
    assert got == {(january, january, 1, 0, Decimal("3.00")), (january, dt.date(2016, 2, 1), 0, 2, Decimal("3.00")), (None, dt.date(2016, 4, 1), 1, 0, Decimal("0.00"))}
