"""Tables that change together, and the supplier feed load that writes three of them in one commit."""

import json

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import feed_load, ingest
from ledgerline.sinks.commits import CommitConflict, TableGroup
from ledgerline.sinks.tables import ConstraintViolation

SCHEMAS = {"a": "id bigint", "b": "id bigint, name string", "c": "id bigint"}


def _sizes(tables):
    return {name: tables.read(name).count() for name in tables.schemas}


def test_commit_shows_all_tables_or_none(spark, workdir):
    tables = TableGroup(spark, f"{workdir}/group", SCHEMAS)
    ids = spark.range(3)
    tables.commit({"a": ids, "b": ids.withColumn("name", F.lit("x")), "c": ids})
    stopped = ids.select(F.when(F.col("id") < 9, F.raise_error(F.lit("stopped"))).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        tables.commit({"a": ids, "b": ids.withColumn("name", F.lit("y")), "c": stopped})
    assert _sizes(TableGroup(spark, f"{workdir}/group", SCHEMAS)) == {"a": 3, "b": 3, "c": 3}
    tables.commit({"a": ids}, replace=True)
    tables.commit({"a": ids, "c": ids})
    assert _sizes(TableGroup(spark, f"{workdir}/group", SCHEMAS)) == {"a": 6, "b": 3, "c": 6}


def test_second_writer_fails_and_adds_nothing(spark, workdir):
    one, two = (TableGroup(spark, f"{workdir}/group", SCHEMAS) for _ in range(2))
    one.commit({"a": spark.range(2)})
    with pytest.raises(CommitConflict):
        two.commit({"a": spark.range(5)})
    two.refresh()
    assert two.read("a").count() == 2
    with pytest.raises(ConstraintViolation):
        two.commit({"b": spark.range(1).withColumn("name", F.lit(1))})


def _plain_lines(cat, as_of="2016-05-31 00:00:00"):
    """The new lines by a loop over the documents in order of arrival."""
    reasons = {r.feed_id: r.reason for r in ingest.feed_check_reasons(cat.spark, cat).collect()}
    rows = {r.feed_id: r for r in cat.table("purchase_feed").collect()}
    items, editors = {}, {}
    for r in cat.table("stock_items").orderBy("stock_item_id").collect():
        items.setdefault(r.stock_item_name.lower().rstrip(" "), r.stock_item_id)
    next_item = max(r.stock_item_id for r in cat.table("stock_items").collect()) + 1
    for r in cat.table("purchase_orders").collect():
        editors[r.supplier_id] = min(editors.get(r.supplier_id, r.last_edited_by), r.last_edited_by)
    order_id = max(r[0] for r in cat.table("purchase_orders").select("purchase_order_id").collect())
    line_id = max(r[0] for r in cat.table("purchase_order_lines").select("purchase_order_line_id").collect())
    seen, out = set(), []
    for r in sorted(rows.values(), key=lambda r: (r.received_at, r.feed_id)):
        if reasons[r.feed_id] or r.payload in seen:
            continue
        seen.add(r.payload)
        for e in json.loads(r.payload)["PurchaseOrders"]:
            order_id, line_id = order_id + 1, line_id + 1
            name, outer = e.get("StockItemName"), e.get("OuterPackageId")
            if name is not None and name.lower().rstrip(" ") not in items:
                items[name.lower().rstrip(" ")], next_item = next_item, next_item + 1
            price = round(float(e["UnitPrice"]) * int(e["QuantityPerOuter"]), 2)
            package = outer[0] if isinstance(outer, list) else int(outer) if outer else None
            item = items[name.lower().rstrip(" ")] if name is not None else None
            out.append((line_id, order_id, item, name, package, price, editors.get(int(e["Supplier"]))))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_load_matches_a_plain_loop(spark, request, folder, workdir):
    source = request.getfixturevalue(folder)
    got = feed_load.supplier_feed_load(spark, source, f"{workdir}/t").orderBy("purchase_order_line_id").collect()
    rows = [(r[0], r[1], r[2], r.description, r.package_type_id, float(r.expected_unit_price_per_outer), r.last_edited_by) for r in got]
    assert rows == _plain_lines(ingest.catalog(spark, source)) and rows
    tables = feed_load.feed_tables(spark, f"{workdir}/t")
    assert tables.read("purchase_orders").count() == len(rows)
    assert {r[2] for r in rows} >= {r.stock_item_id for r in tables.read("stock_items").collect()}
    want = {tuple(r) for r in ingest.purchase_feed_quarantine(spark, source).collect()}
    assert {tuple(r) for r in tables.read("quarantine").collect()} == want


def test_reruns_add_nothing_and_later_deliveries_are_added_whole(spark, sf001, workdir):
    cat = ingest.catalog(spark, sf001)
    middle = cat.table("purchase_feed").approxQuantile("feed_id", [0.5], 0)[0]
    early = cat.with_table("purchase_feed", cat.table("purchase_feed").filter(F.col("feed_id") <= middle))
    first = feed_load.supplier_feed_load(spark, early, f"{workdir}/t").count()
    assert feed_load.supplier_feed_load(spark, early, f"{workdir}/t").count() == 0
    second = feed_load.supplier_feed_load(spark, cat, f"{workdir}/t").count()
    lines = feed_load.feed_tables(spark, f"{workdir}/t").read("purchase_order_lines")
    at_once = feed_load.supplier_feed_load(spark, cat, f"{workdir}/u")
    assert first and second and first + second == lines.count() == at_once.count()
    assert sorted(r[0] for r in lines.select("description").collect()) == sorted(r[0] for r in at_once.select("description").collect())
    keys = sorted(r[0] for r in lines.select("purchase_order_line_id").collect())
    assert keys == list(range(keys[0], keys[0] + len(keys)))
    empty = cat.with_table("purchase_feed", cat.table("purchase_feed").limit(0))
    assert feed_load.supplier_feed_load(spark, empty, f"{workdir}/v").count() == 0


def test_stop_between_tables_shows_nothing(spark, sf001, workdir, monkeypatch):
    monkeypatch.setattr(TableGroup, "_publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        feed_load.supplier_feed_load(spark, sf001, f"{workdir}/t")
    assert set(_sizes(feed_load.feed_tables(spark, f"{workdir}/t")).values()) == {0}
