"""Supplier purchase-order feed: de-duplication, validation and ingestion.

Feed documents are JSON text.  Each is parsed once into a variant; the
``PurchaseOrders`` array is exploded into one row per element with its
position, and every value is read as text and converted explicitly, because
suppliers send numbers as strings, arrays where scalars are expected, and
dates in other formats.  New keys continue the existing key range without a
single-partition window (see :mod:`ledgerline.operators.keys`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import json as js
from ledgerline.functions import text
from ledgerline.operators.keys import assign_consecutive_keys
from ledgerline.sinks import tables as sink
from ledgerline.sources.catalog import catalog

DEFAULT_AS_OF = "2016-06-01 00:00:00"
ORIGIN = ("feed_id", "element_index")

def _as_of(value) -> F.Column:
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def _stored(spark: SparkSession, target: str, schema) -> DataFrame:
    """The target's rows with the feed element each was made from (null for rows of another origin)."""
    sink.ensure_table(spark, target)
    fields = [f for f in schema.fields if f.name not in ORIGIN] + [schema[c] for c in ORIGIN]
    return sink.read_table(spark, target, T.StructType(fields))


def _unseen(elements: DataFrame, spark: SparkSession, target, key: str, top: int) -> tuple[DataFrame, int]:
    """The elements the target holds no row of, and the largest ``key`` in use.

    A target's files keep the feed id and position of each ingested element,
    so a rerun adds nothing and later deliveries are added whole.
    """
    if not target:
        return elements, top
    schema = T.StructType([T.StructField(key, T.LongType()), *(elements.schema[c] for c in ORIGIN)])
    stored = _stored(spark, target, schema)
    top = max(top, stored.agg(F.max(key)).first()[0] or 0)
    return elements.join(stored.select(*ORIGIN), list(ORIGIN), "left_anti"), top


def _append(rows: DataFrame, spark: SparkSession, target: str) -> DataFrame:
    """Append ``rows`` to the target and return all its ingested rows."""
    sink.append(rows, target)
    return _stored(spark, target, rows.schema).filter(F.col(ORIGIN[0]).isNotNull()).drop(*ORIGIN)


def unique_documents(cat) -> DataFrame:
    """Feed rows once per ``feed_id`` (rows repeating a feed id are copies)."""
    return cat.table("purchase_feed").dropDuplicates(["feed_id"])


def feed_elements(docs: DataFrame) -> DataFrame:
    """(feed_id, received_at, element_index, e) per element of each readable PurchaseOrders array."""
    doc = js.parse("payload")
    return docs.select(
        "feed_id",
        "received_at",
        F.posexplode(js.get(doc, "$.PurchaseOrders", "array<variant>")).alias("element_index", "e"),
    )


def delivery_method_lookup(cat) -> DataFrame:
    """(method_key, delivery_method_id): method names folded to lower case without trailing spaces."""
    methods = cat.table("supplier_accounts").select(
        F.lower(F.rtrim("delivery_method_name")).alias("method_key"), "delivery_method_id"
    ).groupBy("method_key").agg(F.min("delivery_method_id").alias("delivery_method_id"))
    return cat.dim(methods, "supplier_accounts")


def element_fields(elements: DataFrame, cat) -> DataFrame:
    """Typed purchase-order fields of each feed element, with the delivery method looked up."""
    e = F.col("e")
    typed = elements.select(
        "*",
        text.strict_int(js.scalar_text(e, "$.Supplier")).alias("supplier_id"),
        text.iso_date(js.scalar_text(e, "$.OrderDate")).alias("order_date"),
        text.iso_date(js.scalar_text(e, "$.ExpectedDeliveryDate")).alias("expected_delivery_date"),
        F.lower(F.rtrim(js.scalar_text(e, "$.DeliveryMethod"))).alias("method_key"),
        js.scalar_text(e, "$.SupplierReference").alias("supplier_reference"),
    )
    return typed.join(delivery_method_lookup(cat), "method_key", "left").drop("method_key")


def purchase_order_rows(numbered: DataFrame, cat, as_of) -> DataFrame:
    """Purchase order rows for feed elements with their fields and keys, contact and editor looked up by supplier."""
    suppliers = cat.dim(
        cat.table("supplier_accounts").select("supplier_id", F.col("primary_contact_person_id").alias("contact_person_id")),
        "supplier_accounts",
    )
    editors = cat.table("purchase_orders").groupBy("supplier_id").agg(F.min("last_edited_by").alias("last_edited_by"))
    return (
        numbered.join(suppliers, "supplier_id", "left")
        .join(editors, "supplier_id", "left")
        .select(
            "purchase_order_id", "supplier_id", "order_date", "delivery_method_id", "contact_person_id",
            "expected_delivery_date", "supplier_reference",
            F.lit(False).alias("is_order_finalized"),
            F.lit(None).cast("string").alias("comments"),
            F.lit(None).cast("string").alias("internal_comments"),
            "last_edited_by",
            _as_of(as_of).alias("last_edited_when"),
            *ORIGIN,
        )
    )


def ingest_purchase_orders(spark: SparkSession, source, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """New purchase order rows, one per element of the feed's PurchaseOrders arrays.

    Elements are numbered by (received_at, feed_id, position) and keyed
    above the largest purchase order id of the existing table and the target.  The supplier's primary
    contact and its lowest existing editor id are looked up.  With
    ``target``, the rows are appended to that purchase orders table and read
    back from it (a fresh work folder when not given; ``target=False``
    returns the rows without writing).
    """
    cat = catalog(spark, source)
    top = cat.table("purchase_orders").agg(F.max("purchase_order_id")).first()[0] or 0
    if target is None:
        target = sink.work_location(spark, "ingest_purchase_orders")
    elements, start = _unseen(feed_elements(unique_documents(cat)), spark, target, "purchase_order_id", top)
    fields = element_fields(elements, cat)
    numbered = assign_consecutive_keys(fields, ["received_at", "feed_id", "element_index"], start, key="purchase_order_id")
    rows = purchase_order_rows(numbered, cat, as_of)
    return _append(rows, spark, target) if target else rows.drop(*ORIGIN)


def stock_item_rows(numbered: DataFrame, as_of, valid_to) -> DataFrame:
    """Stock item rows for feed elements ``e`` with a ``stock_item_id``."""
    e = F.col("e")
    outer_kind = js.kind(e, "$.OuterPackageId[0]")
    first_outer = F.when(
        js.is_array(e, "$.OuterPackageId") & outer_kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"),
        js.get(e, "$.OuterPackageId[0]", "bigint"),
    )
    none_s = F.lit(None).cast("string")
    return numbered.select(
        "stock_item_id",
        js.scalar_text(e, "$.StockItemName").alias("stock_item_name"),
        text.strict_int(js.scalar_text(e, "$.Supplier")).alias("supplier_id"),
        F.lit(None).cast("bigint").alias("color_id"),
        text.strict_int(js.scalar_text(e, "$.UnitPackageId")).alias("unit_package_id"),
        first_outer.alias("outer_package_id"),
        js.scalar_text(e, "$.Brand").alias("brand"),
        none_s.alias("size"),
        text.strict_int(js.scalar_text(e, "$.LeadTimeDays")).try_cast("int").alias("lead_time_days"),
        text.strict_int(js.scalar_text(e, "$.QuantityPerOuter")).try_cast("int").alias("quantity_per_outer"),
        F.lit(False).alias("is_chiller_stock"),
        none_s.alias("barcode"),
        js.scalar_text(e, "$.TaxRate").try_cast("decimal(18,3)").alias("tax_rate"),
        js.scalar_text(e, "$.UnitPrice").try_cast("decimal(18,2)").alias("unit_price"),
        js.scalar_text(e, "$.RecommendedRetailPrice").try_cast("decimal(18,2)").alias("recommended_retail_price"),
        js.scalar_text(e, "$.TypicalWeightPerUnit").try_cast("decimal(18,3)").alias("typical_weight_per_unit"),
        none_s.alias("marketing_comments"),
        none_s.alias("internal_comments"),
        F.lit(None).cast("binary").alias("photo"),
        none_s.alias("custom_fields"),
        none_s.alias("tags"),
        none_s.alias("search_details"),
        F.lit(7).cast("bigint").alias("last_edited_by"),
        _as_of(as_of).alias("valid_from"),
        F.lit(valid_to).cast("timestamp_ntz").alias("valid_to"),
        *ORIGIN,
    )


def ingest_stock_items(spark: SparkSession, source, as_of=DEFAULT_AS_OF, target: str | None = None) -> DataFrame:
    """A new stock item from element 0 of each feed document with a non-empty PurchaseOrders array.

    Items are numbered by (received_at, feed_id) above the largest existing
    stock item id; ``valid_to`` is the latest ``valid_to`` of the catalogue.
    Values that do not convert become NULL.  The items are appended to
    ``target`` as for :func:`ingest_purchase_orders`.
    """
    cat = catalog(spark, source)
    items = cat.table("stock_items")
    bounds = items.agg(F.max("stock_item_id"), F.max("valid_to")).first()
    top, valid_to = bounds[0] or 0, bounds[1]
    doc = js.parse("payload")
    first = unique_documents(cat).select(
        "feed_id", "received_at", F.try_element_at(js.get(doc, "$.PurchaseOrders", "array<variant>"), F.lit(1)).alias("e")
    ).filter(F.col("e").isNotNull()).withColumn("element_index", F.lit(0))
    if target is None:
        target = sink.work_location(spark, "ingest_stock_items")
    elements, start = _unseen(first, spark, target, "stock_item_id", top)
    numbered = assign_consecutive_keys(elements, ["received_at", "feed_id"], start, key="stock_item_id")
    rows = stock_item_rows(numbered, as_of, valid_to)
    return _append(rows, spark, target) if target else rows.drop(*ORIGIN)


# Digits with an optional decimal part: the only accepted form of a unit price.
PRICE_FORM = r"^[0-9]+(\.[0-9]+)?$"
DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def feed_check_reasons(spark: SparkSession, source) -> DataFrame:
    """(feed_id, reason) for every unique feed document; reason NULL when it passes.

    Element checks run on exploded elements joined to the (size-checked)
    supplier and delivery-method dimensions, then fold back to one row per
    document.
    """
    cat = catalog(spark, source)
    docs = unique_documents(cat).select("feed_id", "payload")
    doc = js.parse("payload")
    shape = docs.select(
        "feed_id",
        F.when(doc.isNull(), F.lit("malformed"))
        .when(~F.coalesce(js.is_array(doc, "$.PurchaseOrders") & (F.size(js.get(doc, "$.PurchaseOrders", "array<variant>")) > 0), F.lit(False)),
              F.lit("no_orders"))
        .alias("shape_reason"),
    )
    suppliers = cat.dim(cat.table("supplier_accounts").select("supplier_id", F.lit(True).alias("known_supplier")), "supplier_accounts")
    methods = cat.dim(
        cat.table("supplier_accounts").select(F.lower(F.trim("delivery_method_name")).alias("method_key")).distinct()
        .withColumn("known_method", F.lit(True)),
        "supplier_accounts",
    )
    e = F.col("e")
    elements = docs.select("feed_id", F.explode(js.get(doc, "$.PurchaseOrders", "array<variant>")).alias("e")).select(
        "feed_id",
        text.strict_int(js.scalar_text(e, "$.Supplier")).alias("supplier_id"),
        F.lower(F.trim(js.scalar_text(e, "$.DeliveryMethod"))).alias("method_key"),
        (
            ~F.coalesce(js.scalar_text(e, "$.OrderDate").rlike(DATE_FORM), F.lit(False))
            | ~F.coalesce(js.scalar_text(e, "$.ExpectedDeliveryDate").rlike(DATE_FORM), F.lit(False))
        ).alias("bad_date"),
        (~F.coalesce(js.scalar_text(e, "$.UnitPrice").rlike(PRICE_FORM), F.lit(False))).alias("bad_price"),
    )
    flagged = (
        elements.join(suppliers, "supplier_id", "left")
        .join(methods, "method_key", "left")
        .groupBy("feed_id")
        .agg(
            F.max(F.col("known_supplier").isNull()).alias("bad_supplier"),
            F.max("bad_date").alias("bad_date"),
            F.max(F.col("known_method").isNull()).alias("bad_method"),
            F.max("bad_price").alias("bad_price"),
        )
    )
    reason = (
        F.when(F.col("shape_reason").isNotNull(), F.col("shape_reason"))
        .when(F.col("bad_supplier"), F.lit("bad_supplier"))
        .when(F.col("bad_date"), F.lit("bad_date"))
        .when(F.col("bad_method"), F.lit("bad_method"))
        .when(F.col("bad_price"), F.lit("bad_price"))
    )
    return shape.join(flagged, "feed_id", "left").select("feed_id", reason.alias("reason"))


def purchase_feed_quarantine(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Feed documents that fail validation, with the first failing check.

    The unique documents are written once to ``target`` (a fresh work folder
    when not given), partitioned into ``outcome=clean`` (ready for
    ingestion) and ``outcome=quarantine`` (with the reason); the quarantine
    listing is read back from the written table.
    """
    target = target or sink.work_location(spark, "purchase_feed_quarantine")
    reasons = feed_check_reasons(spark, source)
    cat = catalog(spark, source)
    outcome = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    split = unique_documents(cat).join(reasons, "feed_id").withColumn("outcome", outcome)
    sink.publish_snapshot(split, target, partition_by=["outcome"])
    written = sink.read_snapshot(spark, target, split.schema)
    return written.filter(F.col("outcome") == "quarantine").select("feed_id", "reason")


def clean_feed(spark: SparkSession, source) -> DataFrame:
    """The unique feed documents that pass every check, ready for ingestion."""
    cat = catalog(spark, source)
    ok = feed_check_reasons(spark, source).filter(F.col("reason").isNull()).select("feed_id")
    return unique_documents(cat).join(ok, "feed_id", "left_semi")


def purchase_feed_dedup(spark: SparkSession, source) -> DataFrame:
    """One row per distinct payload text: its first arrival and the number of feed ids carrying it.

    Grouped by the exact payload text; partial aggregation folds a payload
    re-sent many times on the map side.
    """
    cat = catalog(spark, source)
    first = F.min(F.struct("received_at", "feed_id", "source_system"))
    out = cat.table("purchase_feed").groupBy("payload").agg(first.alias("f"), F.count_distinct("feed_id").alias("copies"))
    return out.select(
        F.col("f.feed_id").alias("first_feed_id"),
        F.col("f.received_at").alias("first_received_at"),
        F.col("f.source_system").alias("source_system"),
        "copies",
        "payload",
    )
