"""Loading supplier deliveries: new stock items, purchase orders and their lines in one commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import json as js
from ledgerline.functions import text
from ledgerline.operators.keys import assign_consecutive_keys
from ledgerline.plans import ingest
from ledgerline.sinks import tables as sink
from ledgerline.sinks.commits import TableGroup
from ledgerline.sources.catalog import catalog

LINES_SCHEMA = (
    "purchase_order_line_id bigint, purchase_order_id bigint, stock_item_id bigint, ordered_outers int, description string, "
    "received_outers int, package_type_id bigint, expected_unit_price_per_outer decimal(18,2), last_receipt_date date, "
    "is_order_line_finalized boolean, last_edited_by bigint, last_edited_when timestamp_ntz"
)
ORDERS_SCHEMA = (
    "purchase_order_id bigint, supplier_id bigint, order_date date, delivery_method_id bigint, contact_person_id bigint, "
    "expected_delivery_date date, supplier_reference string, is_order_finalized boolean, comments string, internal_comments string, "
    "last_edited_by bigint, last_edited_when timestamp_ntz"
)
ITEMS_SCHEMA = (
    "stock_item_id bigint, stock_item_name string, supplier_id bigint, color_id bigint, unit_package_id bigint, outer_package_id bigint, "
    "brand string, size string, lead_time_days int, quantity_per_outer int, is_chiller_stock boolean, barcode string, tax_rate decimal(18,3), "
    "unit_price decimal(18,2), recommended_retail_price decimal(18,2), typical_weight_per_unit decimal(18,3), marketing_comments string, "
    "internal_comments string, photo binary, custom_fields string, tags string, search_details string, last_edited_by bigint, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)
TABLES = {
    "stock_items": ITEMS_SCHEMA,
    "purchase_orders": ORDERS_SCHEMA,
    "purchase_order_lines": LINES_SCHEMA,
    "loaded_documents": "feed_id bigint, payload_sha256 string",
    "quarantine": "feed_id bigint, reason string",
}


def feed_tables(spark: SparkSession, target: str) -> TableGroup:
    """What deliveries have added so far to the tables under ``target``, as of their last commit."""
    return TableGroup(spark, target, TABLES)


def _new_documents(cat, reasons: DataFrame, loaded: DataFrame) -> DataFrame:
    """Passing documents whose payload was not loaded before; equal payloads count once, at their first arrival."""
    passing = ingest.unique_documents(cat).join(reasons.filter("reason is null").select("feed_id"), "feed_id", "left_semi")
    hashed = passing.withColumn("payload_sha256", F.sha2(F.col("payload").cast("binary"), 256))
    first = hashed.groupBy("payload_sha256").agg(F.min(F.struct("received_at", "feed_id")).alias("first"))
    first = first.join(loaded.select("payload_sha256"), "payload_sha256", "left_anti").select(F.col("first.feed_id").alias("feed_id"))
    return hashed.join(first, "feed_id", "left_semi")


def _name_key(name) -> F.Column:
    return F.lower(F.rtrim(name))


def _package_type(e) -> F.Column:
    """The first number of ``OuterPackageId``, which may be an array, a number or text."""
    first = F.coalesce(js.scalar_text(e, "$.OuterPackageId[0]"), js.scalar_text(e, "$.OuterPackageId"))
    return F.regexp_extract(first, r"^\D*(\d+)", 1).try_cast("bigint")


def _top(spark: SparkSession, key: str, *tables: DataFrame) -> int:
    return max(t.agg(F.max(key)).first()[0] or 0 for t in tables)


def supplier_feed_load(spark: SparkSession, source, target: str | None = None, as_of="2016-05-31 00:00:00") -> DataFrame:
    """Load the supplier purchase orders of the feed; return the purchase order lines that this has added.

    Each element of a document's ``PurchaseOrders`` becomes a purchase order with one line.  An item whose name the
    catalogue lacks becomes a new stock item.  New keys go on from the greatest ones in the source tables and the
    target, in order of arrival.  The rows of all tables become visible in one commit (see :func:`feed_tables`), which
    also remembers the documents loaded: a rerun adds nothing, and a later delivery adds what is new.  Documents that
    fail a check are listed in ``quarantine`` and are tried again by every later load.
    """
    cat = catalog(spark, source)
    sink.checkpoint_root(spark)
    tables = feed_tables(spark, target or sink.work_location(spark, "supplier_feed_load"))
    reasons = ingest.feed_check_reasons(spark, cat).checkpoint()
    docs = _new_documents(cat, reasons, tables.read("loaded_documents")).checkpoint()
    failing = reasons.filter("reason is not null").join(tables.read("quarantine"), ["feed_id", "reason"], "left_anti").checkpoint()
    if docs.isEmpty():
        if not failing.isEmpty():
            tables.commit({"quarantine": failing})
        return tables.spark.createDataFrame([], LINES_SCHEMA)

    e = F.col("e")
    numbered = assign_consecutive_keys(ingest.feed_elements(docs), ["received_at", "feed_id", "element_index"], 0, key="number")
    numbered = numbered.withColumn("name_key", _name_key(js.scalar_text(e, "$.StockItemName")))

    catalogue, added = cat.table("stock_items"), tables.read("stock_items")
    known = catalogue.select("stock_item_id", "stock_item_name").union(added.select("stock_item_id", "stock_item_name"))
    known = known.groupBy(_name_key(F.col("stock_item_name")).alias("name_key")).agg(F.min("stock_item_id").alias("known_id"))
    unknown = numbered.filter("name_key is not null").join(known, "name_key", "left_anti").groupBy("name_key").agg(F.min("number").alias("number"))
    items = assign_consecutive_keys(unknown, ["number"], _top(spark, "stock_item_id", catalogue, added), key="stock_item_id")
    first = numbered.drop("name_key").join(items.select("number", "stock_item_id"), "number")
    valid_to = catalogue.agg(F.max("valid_to")).first()[0]
    new_items = ingest.stock_item_rows(first, as_of, valid_to).drop("outer_package_id")
    new_items = new_items.join(first.select("stock_item_id", _package_type(e).alias("outer_package_id")), "stock_item_id")

    top_order = _top(spark, "purchase_order_id", cat.table("purchase_orders"), tables.read("purchase_orders"))
    top_line = _top(spark, "purchase_order_line_id", cat.table("purchase_order_lines"), tables.read("purchase_order_lines"))
    keyed = numbered.withColumn("purchase_order_id", F.col("number") + top_order)
    orders = ingest.purchase_order_rows(ingest.element_fields(keyed, cat), cat, as_of).drop(*ingest.ORIGIN)
    price = js.scalar_text(e, "$.UnitPrice").try_cast("decimal(24,6)")
    per_outer = text.strict_int(js.scalar_text(e, "$.QuantityPerOuter")).try_cast("decimal(10,0)")
    ids = known.join(items.select("name_key", "stock_item_id"), "name_key", "full").select("name_key", F.coalesce("known_id", "stock_item_id").alias("stock_item_id"))
    lines = (
        keyed.select(
            (F.col("number") + top_line).alias("purchase_order_line_id"),
            "purchase_order_id",
            "name_key",
            js.scalar_text(e, "$.StockItemName").alias("description"),
            _package_type(e).alias("package_type_id"),
            F.round(price * per_outer, 2).try_cast("decimal(18,2)").alias("expected_unit_price_per_outer"),
        )
        .join(ids, "name_key", "left")
        .join(orders.select("purchase_order_id", "last_edited_by", "last_edited_when"), "purchase_order_id")
        .withColumns({c: F.lit(None).cast(t) for c, t in (("ordered_outers", "int"), ("received_outers", "int"), ("last_receipt_date", "date"))})
        .withColumn("is_order_line_finalized", F.lit(False))
    )
    before = tables.read("purchase_order_lines").select("purchase_order_line_id")
    documents = docs.select("feed_id", "payload_sha256")
    tables.commit({"stock_items": new_items, "purchase_orders": orders, "purchase_order_lines": lines, "loaded_documents": documents, "quarantine": failing})
    return tables.read("purchase_order_lines").join(before, "purchase_order_line_id", "left_anti")
