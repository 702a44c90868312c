"""Structured Streaming jobs over the order line, invoice and supplier feed streams.

Every job reads its table as a file stream with a declared schema, keeps its
per-key state in Spark's state store (``dropDuplicates`` or streaming
aggregations, all JVM-side), and writes each micro-batch exactly once through
:mod:`ledgerline.sinks.batches`.  Progress lives in
``<target>/_checkpoint``; rerunning a job with the same target resumes from
the last committed batch, neither losing nor repeating rows.

Each job function runs the stream until the input available now is
consumed (``trigger(availableNow=True)``) and returns the result table read
back from the target.  ``start_*`` variants with ``trigger_now=False`` return
the running query, which checks for new files every ``interval``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions import json as js
from ledgerline.operators.versions import latest_per_key
from ledgerline.plans.ingest import element_fields
from ledgerline.sinks import batches
from ledgerline.sinks import tables as sink
from ledgerline.sources.catalog import catalog

ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("order_line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("stock_item_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("package_type_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(18, 2)),
    T.StructField("tax_rate", T.DecimalType(18, 3)),
    T.StructField("picked_quantity", T.IntegerType()),
    T.StructField("picking_completed_when", T.TimestampNTZType()),
    T.StructField("last_edited_by", T.LongType()),
    T.StructField("last_edited_when", T.TimestampNTZType()),
])

PURCHASE_FEED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("payload", T.StringType()),
])


def table_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``folder/<table>.parquet``: a folder of Parquet files, or a single file.

    New files added to a table folder are picked up in modification order.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p = sink._path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _stored_schema(spark: SparkSession, folder: str, table: str) -> T.StructType:
    return catalog(spark, folder).table(table).schema


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _writer(df: DataFrame, target: str, fn, trigger_now: bool, interval: str = "1 minute"):
    w = df.writeStream.foreachBatch(fn).option("checkpointLocation", f"{target}/_checkpoint")
    return w.trigger(availableNow=True) if trigger_now else w.trigger(processingTime=interval)


# --- current order lines ---------------------------------------------------------------------------


def start_order_lines_upsert(spark: SparkSession, source_folder: str, target: str, trigger_now: bool = True,
                             max_files_per_trigger: int | None = None, interval: str = "1 minute") -> StreamingQuery:
    """Upsert the order line stream into a current-lines table keyed by order_line_id.

    A streaming aggregation keeps, in the state store, the latest version of
    each line (``max`` of a struct led by ``last_edited_when``; rows equal in
    key and edit time are copies).  In update mode each micro-batch emits
    only the lines whose latest version changed, and those rows are logged.
    """
    lines = table_stream(spark, source_folder, "order_lines", ORDER_LINES_SCHEMA, max_files_per_trigger)
    others = [c for c in ORDER_LINES_SCHEMA.fieldNames() if c not in ("order_line_id", "last_edited_when")]
    latest = lines.groupBy("order_line_id").agg(F.max(F.struct("last_edited_when", *others)).alias("v")).select(
        "order_line_id", *[F.col(f"v.{c}").alias(c) for c in ["last_edited_when", *others]]
    ).select(*ORDER_LINES_SCHEMA.fieldNames())

    def write(df: DataFrame, batch_id: int) -> None:
        batches.write_batch_once(df, batch_id, f"{target}/updates")

    return _writer(latest, target, write, trigger_now, interval).outputMode("update").start()


def _latest_lines_of(log: DataFrame) -> DataFrame:
    return latest_per_key(log, ["order_line_id"], "last_edited_when").drop("batch_id")


def compact_current_lines(spark: SparkSession, target: str) -> int | None:
    """Fold the logged updates into one row per order line."""
    return batches.compact_log(spark, f"{target}/updates", ORDER_LINES_SCHEMA, _latest_lines_of)


def read_current_lines(spark: SparkSession, target: str) -> DataFrame:
    """The current-lines table: each line's row from its latest update."""
    return _latest_lines_of(batches.read_log(spark, f"{target}/updates", ORDER_LINES_SCHEMA))


def stream_order_lines_upsert(spark: SparkSession, source, target: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the current-lines table at ``target`` up to date with the order line stream."""
    target = target or sink.work_location(spark, "stream_order_lines_upsert")
    _run(start_order_lines_upsert(spark, source, target, True, max_files_per_trigger))
    return read_current_lines(spark, target)


# --- revenue per item and order date, with corrections replacing earlier versions -------------------

# Hash buckets of the line log; a micro-batch reads only the buckets its lines fall in.
LINE_BUCKETS = 64

_LINE_COLUMNS = ("order_line_id", "last_edited_when", "order_id", "stock_item_id", "quantity", "unit_price")
_LINE_LOG_SCHEMA = T.StructType(
    [f for f in ORDER_LINES_SCHEMA.fields if f.name in _LINE_COLUMNS] + [T.StructField("bucket", T.IntegerType())]
)

_REVENUE_DELTA_SCHEMA = T.StructType([
    T.StructField("stock_item_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("lines", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 2)),
    T.StructField("priced_lines", T.LongType()),
])


def _latest_lines(lines: DataFrame) -> DataFrame:
    """Streaming aggregation: each order line's latest version (state kept in the state store)."""
    rest = [c for c in _LINE_COLUMNS if c not in ("order_line_id", "last_edited_when")]
    return lines.groupBy("order_line_id").agg(F.max(F.struct("last_edited_when", *rest)).alias("v")).select(
        "order_line_id", *[F.col(f"v.{c}").alias(c) for c in ["last_edited_when", *rest]]
    )


def start_item_daily_revenue(spark: SparkSession, source_folder: str, target: str, trigger_now: bool = True,
                             max_files_per_trigger: int | None = None, interval: str = "1 minute") -> StreamingQuery:
    """Maintain units and revenue per (stock item, order date) from the order line stream.

    The state store keeps each line's latest version; in update mode a
    micro-batch emits the lines that received a version.  Their previous
    version is looked up in the line log (earlier batches only, in the hash
    buckets the batch touches), retracted, and the new version added; the
    signed contributions are joined to the static sales orders for the order
    date, summed per (item, date) and logged once per batch.  Totals are the
    sums of the logged contributions.
    """
    lines = table_stream(spark, source_folder, "order_lines", ORDER_LINES_SCHEMA, max_files_per_trigger)
    latest = _latest_lines(lines.select(*_LINE_COLUMNS))
    orders = catalog(spark, source_folder).table("sales_orders").select("order_id", "order_date")
    log_path = f"{target}/lines"

    def write_lines(new: DataFrame, batch_id: int) -> None:
        touched = sorted(r[0] for r in new.select("bucket").distinct().collect())
        log = batches.read_log(spark, log_path, _LINE_LOG_SCHEMA)
        earlier = log.filter(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id)).drop("batch_id")
        old = latest_per_key(earlier.join(new.select("order_line_id"), "order_line_id", "left_semi"), ["order_line_id"], "last_edited_when")
        signed = new.withColumn("sign", F.lit(1)).unionByName(old.withColumn("sign", F.lit(-1)))
        amount = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
        per_key = signed.join(orders, "order_id").groupBy("stock_item_id", "order_date").agg(
            F.sum("sign").cast("bigint").alias("lines"),
            F.sum(F.col("sign") * F.col("quantity")).cast("bigint").alias("units"),
            F.sum(F.col("sign") * amount).cast("decimal(38,2)").alias("revenue"),
            F.sum(F.when(F.col("unit_price").isNotNull(), F.col("sign")).otherwise(0)).cast("bigint").alias("priced_lines"),
        )
        batches.write_batch_once(per_key, batch_id, f"{target}/deltas")
        batches.write_batch_once(new.repartition(F.col("bucket")), batch_id, log_path, partition_by=["bucket"])

    def write(df: DataFrame, batch_id: int) -> None:
        # Several steps read the batch; kept, the latest versions are taken from the state store once, not for each of them.
        bucket = F.pmod(F.xxhash64("order_line_id"), F.lit(LINE_BUCKETS)).cast("int")
        new = df.withColumn("bucket", bucket).persist(StorageLevel.DISK_ONLY)
        try:
            write_lines(new, batch_id)
        finally:
            new.unpersist()

    return _writer(latest, target, write, trigger_now, interval).outputMode("update").start()


def _sum_revenue(log: DataFrame) -> DataFrame:
    return log.groupBy("stock_item_id", "order_date").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("priced_lines").cast("bigint").alias("priced_lines"),
    )


def compact_item_daily_revenue(spark: SparkSession, target: str) -> int | None:
    """Fold the logged contributions into per-(item, date) totals, and the line log into each
    line's latest version, kept partitioned by bucket (see :func:`ledgerline.sinks.batches.compact_log`).

    Safe while the stream runs: a snapshot is read only once its write has
    committed, and until then readers use the previous one plus the log.
    """
    batches.compact_log(
        spark, f"{target}/lines", _LINE_LOG_SCHEMA,
        lambda log: latest_per_key(log, ["order_line_id"], "last_edited_when").drop("batch_id"), partition_by=["bucket"],
    )
    return batches.compact_log(spark, f"{target}/deltas", _REVENUE_DELTA_SCHEMA, _sum_revenue)


def read_item_daily_revenue(spark: SparkSession, target: str) -> DataFrame:
    """Units and revenue per (item, order date): the sum of all logged contributions."""
    totals = _sum_revenue(batches.read_log(spark, f"{target}/deltas", _REVENUE_DELTA_SCHEMA))
    return totals.filter(F.col("lines") > 0).select(
        "stock_item_id",
        "order_date",
        F.col("units").cast("bigint").alias("units"),
        F.when(F.col("priced_lines") > 0, F.col("revenue")).cast("decimal(38,2)").alias("revenue"),
    )


def stream_item_daily_revenue(spark: SparkSession, source, target: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the item-by-day revenue table at ``target`` up to date with the order line stream."""
    target = target or sink.work_location(spark, "stream_item_daily_revenue")
    _run(start_item_daily_revenue(spark, source, target, True, max_files_per_trigger))
    return read_item_daily_revenue(spark, target)


# --- hourly line edit counts ------------------------------------------------------------------------

_HOURLY_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampNTZType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("events", T.LongType()),
])


def start_hourly_line_counts(spark: SparkSession, source_folder: str, target: str, trigger_now: bool = True,
                             max_files_per_trigger: int | None = None, interval: str = "1 minute") -> StreamingQuery:
    """Count distinct line edits per hour of edit time.

    Repeated deliveries of a row (same order_line_id and last_edited_when)
    are dropped by streaming de-duplication across all micro-batches.  There
    is no watermark, so every edit counts in its hour however late it
    arrives, and the de-duplication state keeps every (line, edit time) seen.  Each batch logs its new events per (hour, order); the hourly
    figures are read from the log.
    """
    lines = table_stream(spark, source_folder, "order_lines", ORDER_LINES_SCHEMA, max_files_per_trigger).select(
        "order_line_id", "order_id", "last_edited_when"
    )
    events = lines.dropDuplicates(["order_line_id", "last_edited_when"])

    def write(df: DataFrame, batch_id: int) -> None:
        per_hour = df.groupBy(F.date_trunc("hour", "last_edited_when").cast("timestamp_ntz").alias("hour_start"), "order_id").agg(
            F.count(F.lit(1)).alias("events")
        )
        batches.write_batch_once(per_hour, batch_id, f"{target}/events")

    return _writer(events, target, write, trigger_now, interval).outputMode("append").start()


def _sum_hour_orders(log: DataFrame) -> DataFrame:
    return log.groupBy("hour_start", "order_id").agg(F.sum("events").cast("bigint").alias("events"))


def compact_hourly_line_counts(spark: SparkSession, target: str) -> int | None:
    """Fold the logged events into per-(hour, order) counts."""
    return batches.compact_log(spark, f"{target}/events", _HOURLY_SCHEMA, _sum_hour_orders)


def read_hourly_line_counts(spark: SparkSession, target: str) -> DataFrame:
    """Line edit events and distinct orders per hour, summed over the logged batches."""
    per_order = _sum_hour_orders(batches.read_log(spark, f"{target}/events", _HOURLY_SCHEMA))
    return per_order.groupBy("hour_start").agg(
        F.sum("events").cast("bigint").alias("line_events"), F.count(F.lit(1)).alias("orders")
    )


def stream_hourly_line_counts(spark: SparkSession, source, target: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the hourly line edit counts at ``target`` up to date with the order line stream."""
    target = target or sink.work_location(spark, "stream_hourly_line_counts")
    _run(start_hourly_line_counts(spark, source, target, True, max_files_per_trigger))
    return read_hourly_line_counts(spark, target)


# --- daily delivery counts from the invoice stream --------------------------------------------------

_DAILY_SCHEMA = T.StructType([
    T.StructField("invoice_date", T.DateType()),
    T.StructField("invoices", T.LongType()),
    T.StructField("credit_notes", T.LongType()),
    T.StructField("delivered", T.LongType()),
    T.StructField("rejected_attempts", T.LongType()),
])


def start_daily_delivery_counts(spark: SparkSession, source_folder: str, target: str, trigger_now: bool = True,
                                max_files_per_trigger: int | None = None, interval: str = "1 minute") -> StreamingQuery:
    """Running per-day invoice, credit note, delivery and rejected-attempt counts.

    A streaming aggregation per invoice date (state: one row per date) in
    update mode; every batch logs the new totals of the dates it touched.
    """
    inv = table_stream(spark, source_folder, "invoices", _stored_schema(spark, source_folder, "invoices"), max_files_per_trigger)
    events = js.get(js.parse("returned_delivery_data"), "$.Events", "array<variant>")
    rejected = F.size(F.filter(events, lambda e: js.string_value(e, "$.Status") == "Rejected"))
    counts = inv.groupBy("invoice_date").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(F.col("is_credit_note"), 1)).alias("credit_notes"),
        F.count(F.when(F.col("confirmed_delivery_time").isNotNull(), 1)).alias("delivered"),
        F.sum(F.coalesce(F.when(events.isNotNull(), rejected), F.lit(0))).cast("bigint").alias("rejected_attempts"),
    )

    def write(df: DataFrame, batch_id: int) -> None:
        batches.write_batch_once(df, batch_id, f"{target}/totals")

    return _writer(counts, target, write, trigger_now, interval).outputMode("update").start()


def compact_daily_delivery_counts(spark: SparkSession, target: str) -> int | None:
    """Keep only the latest logged totals of each date in a compacted snapshot."""
    return batches.compact_log(spark, f"{target}/totals", _DAILY_SCHEMA, lambda log: batches.latest_batch_value(log, ["invoice_date"]))


def read_daily_delivery_counts(spark: SparkSession, target: str) -> DataFrame:
    """The latest logged totals of each invoice date."""
    return batches.latest_batch_value(batches.read_log(spark, f"{target}/totals", _DAILY_SCHEMA), ["invoice_date"])


def stream_daily_delivery_counts(spark: SparkSession, source, target: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the daily delivery counts at ``target`` up to date with the invoice stream."""
    target = target or sink.work_location(spark, "stream_daily_delivery_counts")
    _run(start_daily_delivery_counts(spark, source, target, True, max_files_per_trigger))
    return read_daily_delivery_counts(spark, target)


# --- supplier feed ingestion ------------------------------------------------------------------------

_INGESTED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("element_index", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("expected_delivery_date", T.DateType()),
    T.StructField("delivery_method_id", T.LongType()),
    T.StructField("supplier_reference", T.StringType()),
])


def start_feed_ingest(spark: SparkSession, source_folder: str, target: str, trigger_now: bool = True,
                      max_files_per_trigger: int | None = None, interval: str = "1 minute") -> StreamingQuery:
    """Ingest supplier feed documents as they arrive, once per document element.

    A repeated ``feed_id`` is dropped by streaming de-duplication (state
    keyed by feed id).  Each batch writes one row per element of readable
    documents to ``ingested`` and unreadable documents to ``quarantine``.
    """
    feed = table_stream(spark, source_folder, "purchase_feed", PURCHASE_FEED_SCHEMA, max_files_per_trigger)
    unique = feed.dropDuplicates(["feed_id"])
    cat = catalog(spark, source_folder)

    def write(df: DataFrame, batch_id: int) -> None:
        doc = js.parse("payload")
        readable = js.get(doc, "$.PurchaseOrders", "array<variant>").isNotNull()
        good = df.filter(readable)
        bad = df.filter(~F.coalesce(readable, F.lit(False))).select(
            "feed_id", "received_at", "source_system", "payload",
            F.when(doc.isNull(), F.lit("malformed")).otherwise(F.lit("no_orders")).alias("reason"),
        )
        elements = good.select(
            "feed_id", "received_at", F.posexplode(js.get(doc, "$.PurchaseOrders", "array<variant>")).alias("element_index", "e")
        )
        rows = element_fields(elements, cat).select(*[c.name for c in _INGESTED_SCHEMA.fields])
        batches.write_batch_once(rows, batch_id, f"{target}/ingested")
        batches.write_batch_once(bad, batch_id, f"{target}/quarantine")

    return _writer(unique, target, write, trigger_now, interval).outputMode("append").start()


_FEED_QUARANTINE_SCHEMA = T.StructType(list(PURCHASE_FEED_SCHEMA.fields) + [T.StructField("reason", T.StringType())])


def read_feed_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Feed documents set aside as unreadable ('malformed' or 'no_orders'), with the batch that saw them."""
    return batches.read_batches(spark, f"{target}/quarantine", _FEED_QUARANTINE_SCHEMA)


def read_ingested_feed(spark: SparkSession, target: str) -> DataFrame:
    """All ingested feed elements written so far."""
    return batches.read_batches(spark, f"{target}/ingested", _INGESTED_SCHEMA).drop("batch_id")


def stream_feed_ingest(spark: SparkSession, source, target: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the ingested feed elements at ``target`` up to date with the supplier feed stream."""
    target = target or sink.work_location(spark, "stream_feed_ingest")
    _run(start_feed_ingest(spark, source, target, True, max_files_per_trigger))
    return read_ingested_feed(spark, target)


# --- late deliveries from the order and invoice streams ---------------------------------------------

_LATE_SCHEMA = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("expected_delivery_date", T.DateType()),
    T.StructField("delivered_on", T.DateType()),
    T.StructField("days_late", T.IntegerType()),
])


def start_late_deliveries(spark: SparkSession, source_folder: str, target: str, trigger_now: bool = True,
                          max_files_per_trigger: int | None = None, interval: str = "1 minute") -> StreamingQuery:
    """Log an alert for each invoice delivered after its order's expected date, as soon as both have arrived.

    Orders and delivered invoices wait for each other in the state store,
    without a time limit, in the few columns that an alert needs; that state
    grows with both tables, so a long-lived stream should use the RocksDB
    state store.  An invoice that arrives again raises no second alert.
    """
    orders = table_stream(spark, source_folder, "sales_orders", _stored_schema(spark, source_folder, "sales_orders"), max_files_per_trigger)
    invoices = table_stream(spark, source_folder, "invoices", _stored_schema(spark, source_folder, "invoices"), max_files_per_trigger)
    promised = orders.filter("expected_delivery_date is not null").select("order_id", "customer_id", "expected_delivery_date")
    delivered = invoices.filter("order_id is not null and confirmed_delivery_time is not null").select(
        "invoice_id", "order_id", F.to_date("confirmed_delivery_time").alias("delivered_on")
    )
    late = (
        delivered.join(promised, "order_id")
        .filter("delivered_on > expected_delivery_date")
        .withColumn("days_late", F.datediff("delivered_on", "expected_delivery_date"))
        .select(*_LATE_SCHEMA.names)
        .dropDuplicates(["invoice_id"])
    )

    def write(df: DataFrame, batch_id: int) -> None:
        batches.write_batch_once(df, batch_id, f"{target}/alerts")

    return _writer(late, target, write, trigger_now, interval).outputMode("append").start()


def read_late_deliveries(spark: SparkSession, target: str) -> DataFrame:
    """All alerts raised so far."""
    return batches.read_batches(spark, f"{target}/alerts", _LATE_SCHEMA).drop("batch_id")


def stream_late_deliveries(spark: SparkSession, source, target: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the late delivery alerts at ``target`` up to date with the order and invoice streams."""
    target = target or sink.work_location(spark, "stream_late_deliveries")
    _run(start_late_deliveries(spark, source, target, True, max_files_per_trigger))
    return read_late_deliveries(spark, target)
