"""Feed ingestion, validation and de-duplication against plain-Python parsing of the feed."""

import datetime as dt
import decimal
import json
import re
import tempfile

import pandas as pd

from ledgerline.plans import ingest


def _doc(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def _int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v.strip()):
        return int(v.strip())
    return None


def _date(v):
    if isinstance(v, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None
    return None


def _feed(folder):
    feed = pd.read_parquet(f"{folder}/purchase_feed.parquet").drop_duplicates("feed_id")
    return feed.sort_values(["received_at", "feed_id"])


def test_ingest_purchase_orders_matches_python(spark, odd):
    got = {r["purchase_order_id"]: r.asDict() for r in ingest.ingest_purchase_orders(spark, odd, target=False).collect()}
    po = pd.read_parquet(f"{odd}/purchase_orders.parquet")
    sup = pd.read_parquet(f"{odd}/supplier_accounts.parquet")
    methods = {}
    for name, mid in zip(sup.delivery_method_name, sup.delivery_method_id):
        key = name.rstrip(" ").lower()
        methods[key] = min(mid, methods.get(key, mid))
    contact = dict(zip(sup.supplier_id, sup.primary_contact_person_id))
    editor = po.groupby("supplier_id").last_edited_by.min().to_dict()
    n = int(po.purchase_order_id.max())
    expected = {}
    for _, row in _feed(odd).iterrows():
        doc = _doc(row.payload)
        arr = doc.get("PurchaseOrders") if isinstance(doc, dict) else None
        if not isinstance(arr, list):
            continue
        for e in arr:
            n += 1
            e = e if isinstance(e, dict) else {}
            s = _int(e.get("Supplier"))
            m = e.get("DeliveryMethod")
            expected[n] = {
                "supplier_id": s,
                "order_date": _date(e.get("OrderDate")),
                "delivery_method_id": methods.get(m.rstrip(" ").lower()) if isinstance(m, str) else None,
                "contact_person_id": contact.get(s),
                "last_edited_by": editor.get(s),
            }
    assert set(got) == set(expected)
    for k, want in expected.items():
        for col, v in want.items():
            assert got[k][col] == v, (k, col)


def test_ingest_stock_items_matches_python(spark, odd):
    got = {r["stock_item_id"]: r.asDict() for r in ingest.ingest_stock_items(spark, odd, target=False).collect()}
    items = pd.read_parquet(f"{odd}/stock_items.parquet")
    n = int(items.stock_item_id.max())
    expected = {}
    for _, row in _feed(odd).iterrows():
        doc = _doc(row.payload)
        arr = doc.get("PurchaseOrders") if isinstance(doc, dict) else None
        if not isinstance(arr, list) or not arr:
            continue
        n += 1
        e = arr[0] if isinstance(arr[0], dict) else {}
        outer = e.get("OuterPackageId")
        price = e.get("UnitPrice")
        try:
            price = decimal.Decimal(price.strip()).quantize(decimal.Decimal("0.01")) if isinstance(price, str) else None
        except decimal.InvalidOperation:
            price = None
        expected[n] = {
            "stock_item_name": e.get("StockItemName"),
            "supplier_id": _int(e.get("Supplier")),
            "outer_package_id": outer[0] if isinstance(outer, list) and outer and isinstance(outer[0], int) else None,
            "unit_price": price,
            "last_edited_by": 7,
        }
    assert set(got) == set(expected)
    for k, want in expected.items():
        for col, v in want.items():
            assert got[k][col] == v, (k, col, got[k][col], v)
    assert {r["valid_to"] for r in got.values()} == {items.valid_to.max().to_pydatetime()}


DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
PRICE = re.compile(r"^[0-9]+(\.[0-9]+)?$")


def test_feed_quarantine_matches_python(spark, odd, workdir):
    got = {r["feed_id"]: r["reason"] for r in ingest.purchase_feed_quarantine(spark, odd, target=f"{workdir}/q").collect()}
    sup = pd.read_parquet(f"{odd}/supplier_accounts.parquet")
    ids = set(sup.supplier_id)
    names = {n.strip().lower() for n in sup.delivery_method_name}
    want = {}
    for _, row in _feed(odd).iterrows():
        doc = _doc(row.payload)
        if doc is None and (row.payload or "").strip() != "null":
            want[row.feed_id] = "malformed"
            continue
        arr = doc.get("PurchaseOrders") if isinstance(doc, dict) else None
        if not isinstance(arr, list) or not arr:
            want[row.feed_id] = "no_orders"
            continue
        els = [e if isinstance(e, dict) else {} for e in arr]

        def text(e, k):
            v = e.get(k)
            return str(v) if isinstance(v, (str, int, float)) and not isinstance(v, bool) else None

        if any(_int(e.get("Supplier")) not in ids for e in els):
            want[row.feed_id] = "bad_supplier"
        elif any(not DATE.match(text(e, k) or "") for e in els for k in ("OrderDate", "ExpectedDeliveryDate")):
            want[row.feed_id] = "bad_date"
        elif any((text(e, "DeliveryMethod") or "\0").strip().lower() not in names for e in els):
            want[row.feed_id] = "bad_method"
        elif any(not PRICE.match(text(e, "UnitPrice") or "") for e in els):
            want[row.feed_id] = "bad_price"
    assert got == want


def test_feed_dedup_counts(spark, odd):
    out = ingest.purchase_feed_dedup(spark, odd)
    feed = pd.read_parquet(f"{odd}/purchase_feed.parquet")
    assert out.count() == feed.payload.nunique()
    assert out.agg({"copies": "sum"}).first()[0] == feed.drop_duplicates("feed_id").shape[0]


def test_ingestion_rerun_appends_nothing(spark, sf001, workdir):
    po, si = f"{workdir}/po", f"{workdir}/si"
    a = ingest.ingest_purchase_orders(spark, sf001, target=po).count()
    b = ingest.ingest_stock_items(spark, sf001, target=si).count()
    assert ingest.ingest_purchase_orders(spark, sf001, target=po).count() == a > 0
    assert ingest.ingest_stock_items(spark, sf001, target=si).count() == b > 0


def test_deliveries_in_parts_are_ingested_once(spark, sf001, workdir):
    from ledgerline.sources.catalog import Catalog

    feed = spark.read.parquet(f"{sf001}/purchase_feed.parquet")
    halves = [Catalog(spark, sf001).with_table("purchase_feed", feed.filter(feed.feed_id % 2 == k)) for k in (0, 1)]
    for job, key in ((ingest.ingest_purchase_orders, "purchase_order_id"), (ingest.ingest_stock_items, "stock_item_id")):
        whole = job(spark, sf001, target=False).select(key, "supplier_id").toPandas()
        for order in (halves, halves[::-1]):
            target = tempfile.mkdtemp(dir=workdir)
            for part in [*order, sf001]:
                got = job(spark, part, target=target)
            got = got.select(key, "supplier_id").toPandas()
            assert sorted(got[key]) == sorted(whole[key])
            assert sorted(got.supplier_id.dropna()) == sorted(whole.supplier_id.dropna())


def test_only_clean_documents_reach_ingestion(spark, odd):
    from ledgerline.sources.catalog import Catalog

    clean = ingest.clean_feed(spark, odd)
    bad = {r[0] for r in ingest.feed_check_reasons(spark, odd).filter("reason is not null").select("feed_id").collect()}
    assert bad and bad.isdisjoint(r[0] for r in clean.select("feed_id").collect())
    got = ingest.ingest_purchase_orders(spark, Catalog(spark, odd).with_table("purchase_feed", clean), target=False)
    assert got.count() == ingest.feed_elements(clean).count() > 0
    assert got.filter("supplier_id is null or order_date is null").isEmpty()
