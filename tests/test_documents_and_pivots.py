"""JSON and XML jobs checked against plain-Python parsing of the same tables."""

import json
import re
import xml.etree.ElementTree as ET
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from ledgerline.functions import json as js
from ledgerline.plans import analytics, documents, pivots
from ledgerline.sources.catalog import catalog


def _rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def test_pivots_agree(spark, sf001):
    by_group = {r["stock_group_name"]: r for r in _rows(pivots.group_by_year_pivot(spark, sf001))}
    by_year = _rows(pivots.year_by_group_pivot(spark, sf001))
    assert by_year, "expected years with sales"
    for row in by_year:
        for name, qty in row.items():
            if name == "year":
                continue
            expected = by_group.get(name, {}).get(str(row["year"]))
            assert qty == expected, (row["year"], name)


def test_group_by_year_pivot_is_a_view(spark, sf001):
    pivots.group_by_year_pivot(spark, sf001)
    assert spark.table("group_by_year_pivot").count() > 0


def test_pivot_json_round_trip(spark, sf001):
    doc = json.loads(pivots.pivot_json_export(spark, sf001).first()["document"])
    pivot = _rows(pivots.year_by_group_pivot(spark, sf001))
    assert [d["year"] for d in doc] == sorted(r["year"] for r in pivot)
    for d, r in zip(doc, sorted(pivot, key=lambda r: r["year"])):
        assert d["StockGroup"] == {k: (v or 0) for k, v in r.items() if k != "year"}


def test_pivot_xml_round_trip(spark, sf001):
    root = ET.fromstring(pivots.pivot_xml_export(spark, sf001).first()["document"])
    assert root.tag == "StockGroupQuantity"
    pivot = sorted(_rows(pivots.year_by_group_pivot(spark, sf001)), key=lambda r: r["year"])
    years = root.findall("ReportYear")
    assert [int(y.get("Year")) for y in years] == [r["year"] for r in pivot]
    for y, r in zip(years, pivot):
        groups = y.find("StockGroups")
        names = [k for k in r if k != "year"]
        assert [c.tag for c in groups] == [pivots.xml_element_name(n) for n in names]
        assert [int(c.text) for c in groups] == [r[n] or 0 for n in names]


def test_xml_element_names():
    assert pivots.xml_element_name("Toys & Games") == "ToysGames"
    assert pivots.xml_element_name("Seasonal Décor") == "SeasonalDécor"
    assert pivots.xml_element_name("Kitchen-Ware") == "Kitchen-Ware"


def test_pivot_writes_document(spark, sf001, workdir):
    out = str(Path(workdir) / "doc")
    pivots.pivot_json_export(spark, sf001, path=out)
    text = "".join(p.read_text() for p in Path(out).glob("part-*"))
    assert json.loads(text)


def test_stock_group_name_list(spark, odd):
    got = pivots.stock_group_name_list(spark, odd).first()["group_list"]
    names = pd.read_parquet(f"{odd}/stock_item_groups.parquet")["stock_group_name"].dropna().unique()
    ordered = sorted(names, key=lambda s: (s.lower(), s))
    assert got == ", ".join("[" + n.replace("]", "]]") + "]" for n in ordered)


def _loads(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def test_stock_item_custom_fields_matches_python(spark, odd):
    got = {r["stock_item_id"]: r for r in _rows(documents.stock_item_custom_fields(spark, odd))}
    items = pd.read_parquet(f"{odd}/stock_items.parquet")
    for sid, cf in zip(items["stock_item_id"], items["custom_fields"]):
        doc = _loads(cf) if cf is not None else None
        r = got[sid]
        assert r["parse_ok"] == (cf is not None and doc is not None or (cf is not None and cf.strip() == "null"))
        d = doc if isinstance(doc, dict) else {}
        country = d.get("CountryOfManufacture")
        assert r["country_of_manufacture"] == (country if isinstance(country, str) else None)
        tags = d.get("Tags")
        if isinstance(tags, list) and all(isinstance(t, str) for t in tags):
            assert r["tags"] == tags
        elif tags is None:
            assert r["tags"] is None
        age = d.get("MinimumAge")
        if isinstance(age, str) and re.fullmatch(r"\s*[0-9]+\s*", age):
            assert r["minimum_age"] == int(age)
        elif age is None or isinstance(age, (dict, list)):
            assert r["minimum_age"] is None


ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$")


def _log_reason(text):
    doc = _loads(text)
    if text is None:
        return None
    if doc is None and text.strip() != "null":
        return "malformed"
    events = doc.get("Events") if isinstance(doc, dict) else None
    if not isinstance(events, list) or not events:
        return "no_events"
    for e in events:
        if not isinstance(e, dict) or e.get("Event") is None or e.get("EventTime") is None:
            return "bad_event"
        t = e["EventTime"]
        if not isinstance(t, str) or not ISO.match(t):
            return "bad_event"
        drv = e.get("DriverID")
        if drv is not None and not (isinstance(drv, int) and not isinstance(drv, bool)) and not (
            isinstance(drv, str) and drv.isdigit() and drv.isascii()
        ):
            return "bad_event"
    return None


def test_delivery_log_quarantine_matches_python(spark, odd, workdir):
    target = str(Path(workdir) / "logs")
    got = {r["invoice_id"]: r["reason"] for r in documents.delivery_log_quarantine(spark, odd, target=target).collect()}
    inv = pd.read_parquet(f"{odd}/invoices.parquet")
    want = {}
    for iid, text in zip(inv["invoice_id"], inv["returned_delivery_data"]):
        reason = _log_reason(text)
        if reason:
            want[iid] = reason
    assert got == want
    written = spark.read.parquet(f"{target}/version=00000001")
    clean = written.filter("outcome = 'clean'").count()
    assert clean + len(got) == inv["returned_delivery_data"].notna().sum() < len(inv)
    again = {r["invoice_id"]: r["reason"] for r in documents.delivery_log_quarantine(spark, odd, target=target).collect()}
    assert again == got


def test_delivery_events_shred_positions(spark, odd):
    ev = documents.delivery_events_shred(spark, odd)
    per_invoice = ev.groupBy("invoice_id").agg({"event_index": "max", "*": "count"}).collect()
    for r in per_invoice:
        assert r["max(event_index)"] + 1 == r["count(1)"]


def test_delivery_documents_content(spark, sf001):
    docs = {r["id"]: r for r in _rows(documents.delivery_documents(spark, sf001, customer_id=1))}
    inv = pd.read_parquet(f"{sf001}/invoices.parquet")
    mine = inv[(inv.customer_id == 1) & inv.confirmed_delivery_time.notna()]
    assert set(docs) == set(mine.invoice_id)
    lines = pd.read_parquet(f"{sf001}/order_lines.parquet")
    lines = lines.sort_values("last_edited_when").drop_duplicates("order_line_id", keep="last")
    for _, row in mine.head(25).iterrows():
        value = json.loads(docs[row.invoice_id]["value"])
        assert isinstance(value, list) and len(value) == 1
        d = value[0]
        assert d["InvoiceID"] == row.invoice_id and d["CustomerID"] == 1
        assert "InternalComments" not in d  # NULL members are left out
        log = _loads(row.returned_delivery_data)
        if isinstance(log, dict) and isinstance(log.get("Events"), list) and log["Events"]:
            got_events = d["ReturnedDeliveryData"]["Events"]
            assert [e.get("Event") for e in got_events] == [e.get("Event") for e in log["Events"]]
            assert d["ReturnedDeliveryData"].get("DReceivedBy") == log.get("ReceivedBy")
        expected_lines = sorted(lines[lines.order_id == row.order_id].order_line_id.tolist())
        assert [ln["OrderLineID"] for ln in d.get("InvoiceLines", [])] == expected_lines
        assert docs[row.invoice_id]["date"] == row.confirmed_delivery_time.date()


def test_delivery_documents_load_rejects_known_ids(spark, sf001, workdir):
    target = str(Path(workdir) / "docs")
    first = documents.delivery_documents_load(spark, sf001, target=target, customer_id=1).count()
    again = documents.delivery_documents_load(spark, sf001, target=target, customer_id=1)
    assert again.count() == first
    assert again.select("id").distinct().count() == first


def test_driver_daily_workload_matches_python(spark, sf001):
    got = {(r["driver_id"], r["day"]): r for r in _rows(analytics.driver_daily_workload(spark, sf001))}
    ev = documents.delivery_events_shred(spark, sf001).toPandas()
    ev = ev[ev.driver_id.notna() & ev.event_time.notna()]
    ev["day"] = ev.event_time.dt.date
    for (drv, day), g in ev.groupby(["driver_id", "day"]):
        r = got[(int(drv), day)]
        assert r["attempts"] == int((g.event == "DeliveryAttempt").sum())
        assert r["delivered"] == int((g.status == "Delivered").sum())
        assert r["rejected"] == int((g.status == "Rejected").sum())
        assert r["invoices"] == g.invoice_id.nunique()
    assert len(got) == ev.groupby(["driver_id", "day"]).ngroups


def test_sql_function_equals_dataframe_job(spark, odd):
    from ledgerline.plans import reports

    a = sorted(tuple(r) for r in reports.invoice_order_totals(spark, odd).collect())
    b = sorted(tuple(r) for r in reports.invoice_order_totals_sql(spark, odd).collect())
    assert a == b


def test_log_checks_on_made_up_logs(spark):
    # Made-up delivery logs for the test, one per rule.
    logs = [
        (1, '{"Events":[{"Event":"R","EventTime":"2015-01-01T07:00:00","DriverID":null}]}'),
        (2, '{"Events":[{"Event":"R","EventTime":"2015-01-01T07:00:00","DriverID":"12"}]}'),
        (3, '{"Events":[{"Event":"R","EventTime":"2015-01-01T07:00:00","DriverID":"1x"}]}'),
        (4, '{"Events":[{"Event":"R","EventTime":"01/02/2015"}]}'),
        (5, '{"Events":[]}'),
        (6, '{"Events":[{"Event":"R"'),
        (7, None),
        (8, '{"Events":[{"EventTime":"2015-01-01T07:00:00"}]}'),
        (9, '{"Events":[{"Event":"R","EventTime":"2015-01-01T07:00:00","DriverID":4.5}]}'),
    ]
    inv = spark.createDataFrame(logs, "invoice_id bigint, returned_delivery_data string")
    got = {r["invoice_id"]: r["reason"] for r in documents.delivery_log_reasons(spark, {"invoices": inv}).collect()}
    assert got == {1: None, 2: None, 3: "bad_event", 4: "bad_event", 5: "no_events", 6: "malformed", 7: None, 8: "bad_event", 9: "bad_event"}


def test_each_log_is_parsed_once_for_all_checks(spark, odd):
    plan = {name: df._jdf.queryExecution().optimizedPlan().toString().lower() for name, df in (
        ("parsed", spark.read.parquet(f"{odd}/invoices.parquet").select(js.parse("returned_delivery_data"))),
        ("checked", documents.delivery_log_reasons(spark, odd).select("reason")),
    )}
    assert plan["checked"].count("parsejson") == plan["parsed"].count("parsejson") > 0


def test_delivery_without_events_keeps_its_confirmation(spark, sf001):
    """A made-up log that confirms a delivery and lists no events."""
    cat = catalog(spark, sf001)
    log = F.lit('{"Events": [], "DeliveredWhen": "2015-01-02T03:04:05", "ReceivedBy": "Made Up"}')
    some = cat.with_table("invoices", cat.table("invoices").withColumn("returned_delivery_data", log))
    value = json.loads(documents.delivery_documents(spark, some).first()["value"])[0]
    assert value["ReturnedDeliveryData"] == {"DeliveredWhen": "2015-01-02T03:04:05", "DReceivedBy": "Made Up"}
