"""Streaming jobs: split input, stop part-way, restart, and compare with the batch answer."""

import shutil
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.plans.analytics import order_lines_latest_version
from ledgerline.plans.ingest import element_fields, feed_elements, unique_documents
from ledgerline.plans.model import current_order_lines, line_amount
from ledgerline.sources.catalog import catalog
from ledgerline.streaming import jobs

STATIC = ("sales_orders", "supplier_accounts")


def _split(src: str, dst: Path, table: str, order_by: str, parts: int, beside=STATIC) -> list[Path]:
    """Write ``table`` as ``parts`` files in arrival order; return them (not yet placed in the table folder)."""
    data = pq.read_table(f"{src}/{table}.parquet").to_pandas().sort_values(order_by, kind="stable")
    staged = dst / f"_staged_{table}"
    staged.mkdir(parents=True)
    files = []
    for i, chunk in enumerate(_chunks(data, parts)):
        f = staged / f"part-{i:03d}.parquet"
        schema = pq.read_schema(f"{src}/{table}.parquet")
        pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False), f)
        files.append(f)
    (dst / f"{table}.parquet").mkdir()
    for t in beside:
        shutil.copy(f"{src}/{t}.parquet", dst / f"{t}.parquet")
    return files


def _chunks(df, parts):
    size = -(-len(df) // parts)
    return [df.iloc[i:i + size] for i in range(0, len(df), size)]


def _arrive(files, dst: Path, table: str):
    for f in files:
        shutil.copy(f, dst / f"{table}.parquet" / f.name)


def _bag(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def lines_stream(odd, workdir):
    dst = Path(workdir) / "in"
    files = _split(odd, dst, "order_lines", "last_edited_when", 4)
    return dst, files


def test_upsert_resumes_and_matches_latest_version(spark, odd, workdir, lines_stream):
    dst, files = lines_stream
    target = str(Path(workdir) / "t")
    _arrive(files[:2], dst, "order_lines")
    jobs.stream_order_lines_upsert(spark, str(dst), target=target, max_files_per_trigger=1)
    _arrive(files[2:], dst, "order_lines")
    got = jobs.stream_order_lines_upsert(spark, str(dst), target=target, max_files_per_trigger=1)
    want = order_lines_latest_version(spark, odd, target=str(Path(workdir) / "w"))
    assert _bag(got) == _bag(want)
    again = jobs.stream_order_lines_upsert(spark, str(dst), target=target)
    assert _bag(again) == _bag(want)


def test_item_daily_revenue_matches_batch(spark, odd, workdir, lines_stream):
    dst, files = lines_stream
    target = str(Path(workdir) / "t")
    _arrive(files[:1], dst, "order_lines")
    jobs.stream_item_daily_revenue(spark, str(dst), target=target, max_files_per_trigger=1)
    _arrive(files[1:], dst, "order_lines")
    got = jobs.stream_item_daily_revenue(spark, str(dst), target=target, max_files_per_trigger=1)
    cat = catalog(spark, odd)
    want = (
        current_order_lines(cat, "order_id", "stock_item_id", "quantity", "unit_price")
        .join(cat.table("sales_orders").select("order_id", "order_date"), "order_id")
        .groupBy("stock_item_id", "order_date")
        .agg(F.sum("quantity").cast("bigint").alias("units"), F.sum(line_amount()).cast("decimal(38,2)").alias("revenue"))
    )
    assert _bag(got) == _bag(want)


def test_revenue_keeps_a_batch_for_all_its_steps(spark, odd, workdir, monkeypatch):
    """Lines without an id and repeated lines, made up for the test, count as one line for each id."""
    cat, source = catalog(spark, odd), f"{workdir}/in"
    some = cat.table("order_lines").filter("order_line_id < 500")
    lines = some.union(some).union(some.filter("order_line_id < 9").withColumn("order_line_id", F.lit(None).cast("bigint")))
    lines.write.parquet(f"{source}/order_lines.parquet")
    cat.table("sales_orders").write.parquet(f"{source}/sales_orders.parquet")
    plans, write = [], jobs.batches.write_batch_once

    def recorded(df, *args, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, *args, **options)

    monkeypatch.setattr(jobs.batches, "write_batch_once", recorded)
    got = jobs.stream_item_daily_revenue(spark, source, target=f"{workdir}/t")
    latest = lines.groupBy("order_line_id").agg(
        F.max(F.struct("last_edited_when", "order_id", "stock_item_id", "quantity", "unit_price")).alias("v")
    ).select("v.*")
    want = latest.join(cat.table("sales_orders"), "order_id").groupBy("stock_item_id", "order_date").agg(
        F.sum("quantity").alias("units"), F.sum(line_amount()).cast("decimal(38,2)").alias("revenue")
    )
    assert _bag(got) == _bag(want) != []
    assert len(plans) >= 2 and all("InMemoryRelation" in plan for plan in plans)


def test_hourly_counts_match_batch(spark, odd, workdir, lines_stream):
    dst, files = lines_stream
    target = str(Path(workdir) / "t")
    _arrive(files[:3], dst, "order_lines")
    jobs.stream_hourly_line_counts(spark, str(dst), target=target, max_files_per_trigger=1)
    # the same rows delivered again, in a new file, must not count twice
    shutil.copy(files[0], dst / "order_lines.parquet" / "resent-000.parquet")
    _arrive(files[3:], dst, "order_lines")
    got = {r["hour_start"]: (r["line_events"], r["orders"]) for r in jobs.stream_hourly_line_counts(spark, str(dst), target=target).collect()}
    lines = pd.read_parquet(f"{odd}/order_lines.parquet").drop_duplicates(["order_line_id", "last_edited_when"])
    lines["hour"] = lines.last_edited_when.dt.floor("h")
    want = {h.to_pydatetime(): (len(g), g.order_id.nunique()) for h, g in lines.groupby("hour")}
    assert got == want


def test_daily_delivery_counts_match_batch(spark, odd, workdir):
    dst = Path(workdir) / "in"
    files = _split(odd, dst, "invoices", "last_edited_when", 3)
    target = str(Path(workdir) / "t")
    _arrive(files[:1], dst, "invoices")
    jobs.stream_daily_delivery_counts(spark, str(dst), target=target, max_files_per_trigger=1)
    _arrive(files[1:], dst, "invoices")
    got = {r["invoice_date"]: tuple(r)[1:] for r in jobs.stream_daily_delivery_counts(spark, str(dst), target=target).collect()}
    inv = pd.read_parquet(f"{odd}/invoices.parquet")
    import json

    def rejected(text):
        try:
            doc = json.loads(text)
        except (TypeError, ValueError):
            return 0
        ev = doc.get("Events") if isinstance(doc, dict) else None
        if not isinstance(ev, list):
            return 0
        return sum(1 for e in ev if isinstance(e, dict) and e.get("Status") == "Rejected")

    inv["rej"] = inv.returned_delivery_data.map(rejected)
    want = {}
    for d, g in inv.groupby("invoice_date"):
        want[d] = (len(g), int(g.is_credit_note.sum()), int(g.confirmed_delivery_time.notna().sum()), int(g.rej.sum()))
    assert got == want


def test_feed_ingest_exactly_once(spark, odd, workdir):
    dst = Path(workdir) / "in"
    files = _split(odd, dst, "purchase_feed", "received_at", 3)
    target = str(Path(workdir) / "t")
    _arrive(files[:2], dst, "purchase_feed")
    jobs.stream_feed_ingest(spark, str(dst), target=target, max_files_per_trigger=1)
    _arrive(files[2:], dst, "purchase_feed")
    shutil.copy(files[0], dst / "purchase_feed.parquet" / "resent-000.parquet")
    got = jobs.stream_feed_ingest(spark, str(dst), target=target, max_files_per_trigger=1)
    cat = catalog(spark, odd)
    want = element_fields(feed_elements(unique_documents(cat)), cat).select(*got.columns)
    assert _bag(got) == _bag(want)
    assert got.select("feed_id", "element_index").distinct().count() == got.count()
    set_aside = {r["feed_id"]: r["reason"] for r in jobs.read_feed_quarantine(spark, target).collect()}
    import json

    want = {}
    for fid, payload in pd.read_parquet(f"{odd}/purchase_feed.parquet").drop_duplicates("feed_id")[["feed_id", "payload"]].values:
        try:
            doc = json.loads(payload)
        except (TypeError, ValueError):
            want[fid] = "malformed"
            continue
        if not (isinstance(doc, dict) and isinstance(doc.get("PurchaseOrders"), list)):
            want[fid] = "no_orders"
    assert set_aside == want


def test_running_query_picks_up_new_files(spark, odd, workdir, lines_stream):
    dst, files = lines_stream
    target = str(Path(workdir) / "t")
    _arrive(files[:2], dst, "order_lines")
    query = jobs.start_order_lines_upsert(spark, str(dst), target, trigger_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        _arrive(files[2:], dst, "order_lines")
        query.processAllAvailable()
    finally:
        query.stop()
    want = order_lines_latest_version(spark, odd, target=str(Path(workdir) / "w"))
    assert _bag(jobs.read_current_lines(spark, target)) == _bag(want)


def test_hourly_counts_of_a_running_query(spark, odd, workdir, lines_stream):
    dst, files = lines_stream
    _arrive(files, dst, "order_lines")
    target = str(Path(workdir) / "t")
    query = jobs.start_hourly_line_counts(spark, str(dst), target)
    query.awaitTermination()
    got = {r["hour_start"]: r["line_events"] for r in jobs.read_hourly_line_counts(spark, target).collect()}
    lines = pd.read_parquet(f"{odd}/order_lines.parquet").drop_duplicates(["order_line_id", "last_edited_when"])
    assert sum(got.values()) == len(lines)


def test_compaction_keeps_results(spark, odd, workdir, lines_stream):
    dst, files = lines_stream
    rev, hours, cur = (str(Path(workdir) / n) for n in ("rev", "hours", "cur"))
    _arrive(files[:2], dst, "order_lines")
    jobs.stream_item_daily_revenue(spark, str(dst), target=rev, max_files_per_trigger=1)
    jobs.stream_hourly_line_counts(spark, str(dst), target=hours, max_files_per_trigger=1)
    jobs.stream_order_lines_upsert(spark, str(dst), target=cur, max_files_per_trigger=1)
    assert jobs.compact_item_daily_revenue(spark, rev) is not None
    assert jobs.compact_hourly_line_counts(spark, hours) is not None
    assert jobs.compact_current_lines(spark, cur) is not None
    _arrive(files[2:], dst, "order_lines")
    after_rev = _bag(jobs.stream_item_daily_revenue(spark, str(dst), target=rev, max_files_per_trigger=1))
    after_hours = _bag(jobs.stream_hourly_line_counts(spark, str(dst), target=hours))
    after_cur = _bag(jobs.stream_order_lines_upsert(spark, str(dst), target=cur))
    jobs.compact_item_daily_revenue(spark, rev)
    assert _bag(jobs.read_item_daily_revenue(spark, rev)) == after_rev
    fresh = str(Path(workdir) / "fresh")
    assert after_rev == _bag(jobs.stream_item_daily_revenue(spark, str(dst), target=fresh))
    assert after_hours == _bag(jobs.stream_hourly_line_counts(spark, str(dst), target=str(Path(workdir) / "fresh_h")))
    assert after_cur == _bag(order_lines_latest_version(spark, odd, target=str(Path(workdir) / "w")))


def test_late_deliveries_are_raised_once_whichever_side_comes_first(spark, odd, workdir):
    dst, target = Path(workdir) / "in", str(Path(workdir) / "t")
    orders = _split(odd, dst, "sales_orders", "order_date", 2, beside=())
    invoices = _split(odd, dst, "invoices", "invoice_id", 2, beside=())
    _arrive(orders[:1], dst, "sales_orders")
    _arrive(invoices[1:], dst, "invoices")
    first = _bag(jobs.stream_late_deliveries(spark, str(dst), target=target))
    _arrive(orders[1:], dst, "sales_orders")
    _arrive(invoices[:1], dst, "invoices")
    shutil.copy(invoices[0], dst / "invoices.parquet" / "sent-again.parquet")
    got = _bag(jobs.stream_late_deliveries(spark, str(dst), target=target))
    want = _bag(jobs.stream_late_deliveries(spark, odd))
    assert got == want and set(first) < set(got)
    assert _bag(jobs.stream_late_deliveries(spark, str(dst), target=target)) == got
