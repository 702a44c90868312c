"""JSON documents: shredding delivery logs and custom fields, validating them, and
building per-invoice delivery documents.

All parsing is done with Spark's variant type (``try_parse_json``), so a
malformed document turns into NULL on its own row instead of failing the
job, and each value keeps its JSON kind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import json as js
from ledgerline.plans.model import current_lines_of_orders
from ledgerline.sinks import tables as sink
from ledgerline.sources.catalog import catalog, spread_for_cpu

# ISO-8601 local date-time, optional fraction and offset (delivery log timestamps).
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def _events(invoices: DataFrame) -> DataFrame:
    """One row per element of each readable delivery log's Events array."""
    doc = js.parse("returned_delivery_data")
    return invoices.select(
        "invoice_id",
        F.posexplode(js.get(doc, "$.Events", "array<variant>")).alias("event_index", "e"),
        js.scalar_text(doc, "$.DeliveredWhen").try_cast("timestamp_ntz").alias("delivered_when"),
        js.scalar_text(doc, "$.ReceivedBy").alias("received_by"),
    )


def delivery_events_shred(spark: SparkSession, source) -> DataFrame:
    """One typed row per delivery event of each invoice's returned delivery log.

    A narrow plan: each log is parsed once, on all cores.
    """
    cat = catalog(spark, source)
    return shred_events(spread_for_cpu(cat.table("invoices").select("invoice_id", "returned_delivery_data")))


def shred_events(invoices: DataFrame) -> DataFrame:
    """The delivery event rows of the given invoices (invoice_id, returned_delivery_data)."""
    ev = _events(invoices)
    e = F.col("e")
    return ev.select(
        "invoice_id",
        F.col("event_index").cast("int"),
        js.scalar_text(e, "$.Event").alias("event"),
        js.scalar_text(e, "$.EventTime").try_cast("timestamp_ntz").alias("event_time"),
        js.scalar_text(e, "$.ConNote").alias("con_note"),
        js.scalar_text(e, "$.DriverID").try_cast("int").alias("driver_id"),
        js.scalar_text(e, "$.Latitude").try_cast("decimal(10,7)").alias("latitude"),
        js.scalar_text(e, "$.Longitude").try_cast("decimal(10,7)").alias("longitude"),
        js.scalar_text(e, "$.Status").alias("status"),
        "delivered_when",
        "received_by",
    )


def stock_item_custom_fields(spark: SparkSession, source) -> DataFrame:
    """Each stock item's custom fields JSON as typed columns, with a parse flag."""
    cat = catalog(spark, source)
    doc = js.parse("custom_fields")
    tags_ok = js.is_array(doc, "$.Tags")
    return cat.table("stock_items").select(
        "stock_item_id",
        js.string_value(doc, "$.CountryOfManufacture").alias("country_of_manufacture"),
        js.string_value(doc, "$.Range").alias("range"),
        js.scalar_text(doc, "$.MinimumAge").try_cast("int").alias("minimum_age"),
        F.when(tags_ok, js.get(doc, "$.Tags", "array<string>")).alias("tags"),
        doc.isNotNull().alias("parse_ok"),
    )


def _log_check_reason(doc: F.Column) -> F.Column:
    """First failing check of a delivery log, or NULL when it passes."""
    events = js.get(doc, "$.Events", "array<variant>")
    has_events = js.is_array(doc, "$.Events") & (F.size(events) > 0)

    def bad(e):
        event_kind = js.kind(e, "$.Event")
        time_text = js.string_value(e, "$.EventTime")
        driver_kind = js.kind(e, "$.DriverID")
        driver_text = js.scalar_text(e, "$.DriverID")
        missing = event_kind.isNull() | (event_kind == "VOID") | js.kind(e, "$.EventTime").isNull() | (
            js.kind(e, "$.EventTime") == "VOID"
        )
        bad_time = time_text.isNull() | ~time_text.rlike(ISO_TIMESTAMP) | time_text.try_cast("timestamp").isNull()
        # A JSON null counts as absent, as for Event and EventTime.
        driver_ok = driver_kind.isNull() | (driver_kind == "VOID") | driver_kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | (
            (driver_kind == "STRING") & F.coalesce(driver_text.rlike("^[0-9]+$"), F.lit(False))
        )
        return missing | bad_time | ~driver_ok

    return (
        F.when(doc.isNull(), F.lit("malformed"))
        .when(~F.coalesce(has_events, F.lit(False)), F.lit("no_events"))
        .when(F.exists(events, bad), F.lit("bad_event"))
    )


def delivery_log_reasons(spark: SparkSession, source) -> DataFrame:
    """Invoices with the first failing check of their delivery log (NULL reason when it passes or is NULL)."""
    cat = catalog(spark, source)
    # The checks refer to the parsed log many times; as a column of its own it is parsed once for each invoice.
    parsed = spread_for_cpu(cat.table("invoices")).withColumn("parsed_log", js.parse("returned_delivery_data"))
    reason = F.when(F.col("returned_delivery_data").isNotNull(), _log_check_reason(F.col("parsed_log")))
    return parsed.withColumn("reason", reason).drop("parsed_log")


def delivery_log_quarantine(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Invoices whose delivery log cannot be read, each with the first failing check.

    The invoices are written once to ``target`` (a fresh work folder when not
    given) as a new version, partitioned into ``outcome=clean`` and
    ``outcome=quarantine`` (with the reason), so the logs are parsed in a
    single pass for both outputs; the quarantine listing is read back from
    the written version.
    Invoices without a log are in neither output (``outcome=no_log``).
    """
    target = target or sink.work_location(spark, "delivery_log_quarantine")
    checked = delivery_log_reasons(spark, source)
    outcome = F.when(F.col("returned_delivery_data").isNull(), "no_log").when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    split = checked.withColumn("outcome", outcome)
    sink.publish_snapshot(split, target, partition_by=["outcome"])
    written = sink.read_snapshot(spark, target, split.schema)
    return written.filter(F.col("outcome") == "quarantine").select("invoice_id", "reason")


def _pascal(name: str) -> str:
    parts = name.split("_")
    out = []
    for p in parts:
        out.append("ID" if p == "id" else p[:1].upper() + p[1:])
    return "".join(out)


HEADER_COLUMNS = (
    "invoice_id", "customer_id", "bill_to_customer_id", "order_id", "delivery_method_id", "contact_person_id",
    "accounts_person_id", "salesperson_person_id", "packed_by_person_id", "invoice_date", "customer_purchase_order_number",
    "is_credit_note", "credit_note_reason", "comments", "delivery_instructions", "internal_comments", "total_dry_items",
    "total_chiller_items", "delivery_run", "run_position",
)
LINE_COLUMNS = (
    "order_line_id", "order_id", "stock_item_id", "description", "package_type_id", "quantity", "unit_price", "tax_rate",
    "picked_quantity", "picking_completed_when", "last_edited_by", "last_edited_when",
)
EVENT_KEYS = (("event", "Event"), ("event_time", "EventTime"), ("con_note", "ConNote"), ("driver_id", "DriverID"),
              ("latitude", "Latitude"), ("longitude", "Longitude"), ("status", "Status"))

DOCUMENTS_SCHEMA = "id bigint not null, date date not null, value string not null"


def iso_text(col) -> F.Column:
    """ISO-8601 text of a timestamp, with a fraction only when it is not zero."""
    c = F.col(col) if isinstance(col, str) else col
    whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(F.date_format(c, "SSSSSS") == "000000", whole).otherwise(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def _json_value(name: str) -> F.Column:
    return iso_text(name) if name in TIMESTAMP_COLUMNS else F.col(name)


TIMESTAMP_COLUMNS = {"event_time", "delivered_when", "picking_completed_when", "last_edited_when", "confirmed_delivery_time"}


def _empty_to_null(arr: F.Column) -> F.Column:
    return F.when(F.size(arr) > 0, arr)


def delivery_documents(spark: SparkSession, source, customer_id: int = 1, dates=None, received_by_key: str = "DReceivedBy") -> DataFrame:
    """(id, date, value): one JSON document per delivered invoice of ``customer_id``.

    The document is a one-element array holding the invoice header, its
    delivery events in log order, the confirmation and the order's current
    lines by line id.  Events and lines are gathered per invoice and per
    order separately, so the two child collections never multiply.  NULL
    members and empty arrays are left out.  The historical key spelling
    ``DReceivedBy`` is the default; pass ``received_by_key='ReceivedBy'`` to
    correct it.
    """
    cat = catalog(spark, source)
    day = F.to_date("confirmed_delivery_time")
    inv = cat.table("invoices").filter((F.col("customer_id") == F.lit(customer_id)) & F.col("confirmed_delivery_time").isNotNull())
    if dates is not None:
        inv = inv.filter(day.isin([F.lit(str(d)).cast("date") for d in dates]))
    inv = inv.withColumn("date", day)

    shred = shred_events(inv.select("invoice_id", "returned_delivery_data"))
    ev_struct = F.struct(*[_json_value(c).alias(k) for c, k in EVENT_KEYS])
    events = shred.groupBy("invoice_id").agg(
        F.sort_array(F.collect_list(F.struct("event_index", ev_struct.alias("ev")))).alias("evs")
    ).select("invoice_id", F.transform("evs", lambda s: s["ev"]).alias("events"))
    # A log may confirm a delivery without listing events.
    log = js.parse("returned_delivery_data")
    inv = inv.withColumns({
        "delivered_when": js.scalar_text(log, "$.DeliveredWhen").try_cast("timestamp_ntz"),
        "received_by": js.scalar_text(log, "$.ReceivedBy"),
    })

    lines = current_lines_of_orders(cat, inv.select("order_id").filter(F.col("order_id").isNotNull()), *LINE_COLUMNS[2:])
    line_struct = F.struct(*[_json_value(c).alias(_pascal(c)) for c in LINE_COLUMNS])
    per_order = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("order_line_id", line_struct.alias("ln")))).alias("lns")
    ).select("order_id", F.transform("lns", lambda s: s["ln"]).alias("invoice_lines"))

    joined = inv.join(events, "invoice_id", "left").join(per_order, "order_id", "left")
    delivery = F.struct(
        _empty_to_null(F.col("events")).alias("Events"),
        _json_value("delivered_when").alias("DeliveredWhen"),
        F.col("received_by").alias(received_by_key),
    )
    has_delivery = F.col("events").isNotNull() | F.col("delivered_when").isNotNull() | F.col("received_by").isNotNull()
    doc = F.struct(
        *[F.col(c).alias(_pascal(c)) for c in HEADER_COLUMNS],
        F.when(has_delivery, delivery).alias("ReturnedDeliveryData"),
        _json_value("confirmed_delivery_time").alias("ConfirmedDeliveryTime"),
        F.col("confirmed_received_by").alias("ConfirmedReceivedBy"),
        F.col("last_edited_by").alias("InvoiceLastEditedBy"),
        _json_value("last_edited_when").alias("InvoiceLastEditedWhen"),
        _empty_to_null(F.col("invoice_lines")).alias("InvoiceLines"),
    )
    return joined.select(
        F.col("invoice_id").cast("bigint").alias("id"),
        "date",
        F.to_json(F.array(doc)).alias("value"),
    )


def delivery_documents_load(spark: SparkSession, source, target: str | None = None, customer_id: int = 1, dates=None,
                            received_by_key: str = "DReceivedBy") -> DataFrame:
    """Append delivery documents to the ``target`` table, keyed by invoice id.

    The typed target is created when absent.  Ids already present are
    rejected (left out and never replaced), ids are checked unique and
    non-null before the append, and the target is returned as read back.
    """
    target = target or sink.work_location(spark, "delivery_documents_load")
    docs = delivery_documents(spark, source, customer_id, dates, received_by_key)
    sink.ensure_table(spark, target)
    existing = sink.read_table(spark, target, DOCUMENTS_SCHEMA)
    sink.checkpoint_root(spark)
    # Built once: the constraint check and the append both read these rows.
    new = docs.join(existing.select("id"), "id", "left_anti").checkpoint()
    sink.check_constraints(new, key=["id"], not_null=["id", "date", "value"])
    sink.append(new, target)
    return sink.read_table(spark, target, DOCUMENTS_SCHEMA)
