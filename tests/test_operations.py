"""Jobs on small tables with known answers, invented for these tests."""

import datetime as dt
from decimal import Decimal

import duckdb

from ledgerline.plans import analytics, migration, operations
from ledgerline.sinks import tables as sink


def test_missing_parents_are_counted_like_a_plain_search(spark, odd):
    got = {(r["child_table"], r["child_column"], r["parent_table"]): tuple(r)[3:] for r in operations.missing_parent_audit(spark, odd).collect()}
    for child, column, parent, key in operations.LINKS:
        orphan = f"count(*) FILTER ({column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM '{odd}/{parent}.parquet' WHERE {key} IS NOT NULL))"
        want = duckdb.sql(f"SELECT count(*), count(*) - count({column}), {orphan} FROM '{odd}/{child}.parquet'").fetchall()[0]
        assert got[child, column, parent] == want
    assert len(got) == len(operations.LINKS)


def test_best_deal_wins_and_ties_go_to_the_smaller_id(spark):
    day, edited = dt.date(2016, 1, 15), dt.datetime(2016, 1, 16)
    deals = [
        (9, None, None, dt.date(2016, 1, 1), dt.date(2016, 2, 1), None, None, Decimal("10.000")),
        (4, 1, 7, dt.date(2016, 1, 15), dt.date(2016, 1, 15), Decimal("9.00"), None, None),
        (2, 1, 8, dt.date(2016, 1, 1), dt.date(2016, 2, 1), Decimal("1.00"), None, None),  # another customer
        (3, 1, None, dt.date(2016, 1, 16), dt.date(2016, 2, 1), Decimal("1.00"), None, None),  # a day late
    ]
    tables = {
        "special_deals": spark.createDataFrame(
            deals,
            "special_deal_id bigint, stock_item_id bigint, customer_id bigint, start_date date, end_date date, unit_price decimal(18,2), discount_amount decimal(18,2), discount_percentage decimal(18,3)",
        ),
        "sales_orders": spark.createDataFrame([(1, 7, day)], "order_id bigint, customer_id bigint, order_date date"),
        "stock_items": spark.createDataFrame([(1, Decimal("10.00"))], "stock_item_id bigint, unit_price decimal(18,2)"),
        "order_lines": spark.createDataFrame(
            [(1, 1, 1, 3, Decimal("9.50"), edited), (2, 1, 1, 3, Decimal("9.00"), edited), (3, 1, 1, 3, None, edited)],
            "order_line_id bigint, order_id bigint, stock_item_id bigint, quantity int, unit_price decimal(18,2), last_edited_when timestamp_ntz",
        ),
    }
    assert [tuple(r) for r in operations.missed_deal_discounts(spark, tables).collect()] == [(1, 1, 7, 1, 4, Decimal("9.50"), Decimal("9.00"), Decimal("1.50"))]


def _people(spark, first_name):
    persons = [(5, "Ada", None, "Lo", "salt-é"), (6, first_name, "B", "Ray", "s2"), (7, "No", None, "Password", None)]
    contacts = [(1, 5, "email", "a@example.com"), (2, 5, "phone", "222"), (3, 5, "phone", "111"), (4, 6, "email", None), (5, 6, "phone", "1"), (6, 7, "email", "n@example.com"), (7, 7, "phone", "1")]
    return {
        "legacy_persons": spark.createDataFrame(persons, "business_entity_id bigint, first_name string, middle_name string, last_name string, password_salt string"),
        "legacy_contacts": spark.createDataFrame(contacts, "contact_id bigint, business_entity_id bigint, contact_kind string, contact_value string"),
    }


def test_migrated_people_load_once_however_often_it_runs(spark, workdir):
    for _ in range(2):
        loaded = migration.load_migrated_people(spark, _people(spark, "Bo"), workdir)
    rows = sorted((r["person_id"], r["full_name"], r["phone_number"], r["logon_name"], bytes(r["hashed_password"]).decode()) for r in loaded.collect())
    assert rows == [(3262, "Ada  Lo", "111", "a@example.com", "salt-é"), (3263, "Ada  Lo", "222", "a@example.com", "salt-é"), (3264, "Bo BRay", "1", None, "s2")]


def test_one_bad_person_blocks_the_whole_load(spark, workdir):
    assert migration.load_migrated_people(spark, _people(spark, None), workdir).count() == 0
    blocked = sink.read_loads(spark, f"{workdir}/violations", "person_id bigint, rule string").collect()
    assert [tuple(r) for r in blocked] == [(3264, "preferred_name_null")]


def test_long_backorder_chains_and_tails_into_cycles(spark):
    pairs = [(i, i + 1) for i in range(1, 100)] + [(100, None), (200, 201), (201, 202), (202, 203), (203, 202), (300, 300), (301, 999)]
    orders = spark.createDataFrame(pairs, "order_id bigint, backorder_order_id bigint")
    got = {r[0]: (r[1], r[2]) for r in analytics.backorder_chains(spark, {"sales_orders": orders}).collect()}
    want = {i: (100, 100 - i) for i in range(1, 100)} | {200: (203, 3), 201: (203, 2), 202: (203, 1), 203: (202, 1), 300: (300, 0), 301: (301, 0)}
    assert got == want


def test_call_list_is_sorted_and_cut_after_the_greatest(spark, sf001):
    whole = operations.sales_call_list(spark, sf001, n=10**6).collect()
    order = [(-r.missed_revenue, r.customer_id) for r in whole]
    assert order == sorted(order) and [r.position for r in whole] == list(range(1, len(whole) + 1)) and len(whole) > 12
    assert operations.sales_call_list(spark, sf001, n=12).collect() == whole[:12]
