"""JSON and XML files: valid for other readers, complete, and true to the character."""

import gzip
import json
import xml.etree.ElementTree as ET
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import exports, operations
from ledgerline.sinks import documents as files
from ledgerline.sources.catalog import catalog

SCHEMA = "id bigint, s string, t string, l array<struct<a:int,d:decimal(38,2),x:string>>, w timestamp_ntz"


@pytest.fixture()
def odd_text(spark):
    """Made-up texts that lose characters in a careless export."""
    rows = [
        (1, " a  b\n c\r\nd\re ", "", [(1, Decimal("1.20"), " x")]),
        (2, None, 'é é & <b> "q" ]]>', None),
        (3, "\U0001f600\\", "\t", None),
        (4, "   ", "\n", [(2, None, ""), (3, Decimal("0.00"), None)]),
        (5, "null", "  lead", None),
    ]
    return spark.createDataFrame([(*r, None) for r in rows], SCHEMA)


def test_text_comes_back_to_the_character(spark, odd_text, workdir):
    files.write_json_arrays(odd_text, f"{workdir}/json", "id", rows_per_file=2)
    files.write_xml(odd_text, f"{workdir}/xml", "id", "rows", "row", rows_per_file=2)
    want = sorted(map(tuple, odd_text.collect()))
    assert sorted(map(tuple, files.read_json_arrays(spark, f"{workdir}/json", odd_text.schema).collect())) == want
    assert sorted(map(tuple, files.read_xml(spark, f"{workdir}/xml", "row", odd_text.schema).collect())) == want


def test_no_rows_give_an_empty_array(spark, odd_text, workdir):
    files.write_json_arrays(odd_text.limit(0), f"{workdir}/json", "id")
    assert [json.loads(p.read_text()) for p in Path(workdir).rglob("*.txt")] == [[]]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_invoice_export(spark, request, folder, workdir):
    source = request.getfixturevalue(folder)
    got = exports.invoice_file_export(spark, source, workdir)
    lines = operations.invoice_lines_from_order_lines(spark, source).select("invoice_id", *exports.LINE_COLUMNS)
    invoices = catalog(spark, source).table("invoices").select("invoice_id", "customer_id", "invoice_date", "comments")
    want = invoices.join(lines, "invoice_id", "left")
    assert got.schema.simpleString() == want.schema.simpleString()
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    objects = [o for p in Path(workdir, "json").rglob("*.txt") for o in json.loads(p.read_text())]
    elements = [e for p in Path(workdir, "xml").glob("*.xml") for e in ET.parse(p).getroot().findall("invoice")]
    ids = sorted(r[0] for r in invoices.select("invoice_id").collect())
    assert sorted(o["invoice_id"] for o in objects) == sorted(int(e.findtext("invoice_id")) for e in elements) == ids


def test_compressed_export_holds_the_same_in_less_room(spark, sf001, workdir):
    plain = exports.invoice_file_export(spark, sf001, f"{workdir}/plain")
    small = exports.invoice_file_export(spark, sf001, f"{workdir}/small", compression="gzip")
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    for kind, ending, parse in (("json", "txt", json.loads), ("xml", "xml", lambda text: [ET.tostring(e) for e in ET.fromstring(text)])):
        files_of = {name: list(Path(workdir, name, kind).rglob(f"*.{ending}{gz}")) for name, gz in (("plain", ""), ("small", ".gz"))}
        want = [o for p in files_of["plain"] for o in parse(p.read_text())]
        got = [o for p in files_of["small"] for o in parse(gzip.decompress(p.read_bytes()).decode())]
        assert want and sorted(map(str, got)) == sorted(map(str, want))
        assert sum(p.stat().st_size for p in files_of["small"]) * 5 < sum(p.stat().st_size for p in files_of["plain"])


def test_json_files_are_parsed_once(spark, sf001, workdir):
    result = exports.invoice_file_export(spark, sf001, workdir)
    assert result.inputFiles() and all(f.endswith(".parquet") for f in result.inputFiles())


def test_xml_without_a_key_is_written_from_the_partitions_as_they_are(spark, odd_text, workdir, monkeypatch):
    whole = odd_text.coalesce(1)
    monkeypatch.setattr(type(whole), "count", lambda self: pytest.fail("no count is needed"))
    files.write_xml(whole, f"{workdir}/xml", None, "rows", "row", rows_per_file=2)
    found = [[e.findtext("id") for e in ET.parse(p).getroot()] for p in Path(workdir, "xml").glob("*.xml")]
    assert sorted(found) == [["1", "2"], ["3", "4"], ["5"]]


@pytest.mark.parametrize("kept", ["true", "false"])
def test_repeated_and_empty_invoices(spark, sf001, workdir, kept):
    cat = catalog(spark, sf001)
    few = cat.table("invoices").filter(f"invoice_id <= 20 and {kept}")
    without_ids = few.filter("invoice_id <= 2").withColumns({c: F.lit(None).cast(few.schema[c].dataType) for c in ("invoice_id", "comments")})
    source = cat.with_table("invoices", few.union(few.filter("invoice_id <= 5")).union(without_ids))
    lines = operations.invoice_lines_from_order_lines(spark, source).select("invoice_id", *exports.LINE_COLUMNS)
    want = source.table("invoices").select("invoice_id", "customer_id", "invoice_date", "comments").join(lines, "invoice_id", "left")
    got = sorted(map(tuple, exports.invoice_file_export(spark, source, workdir).collect()), key=str)
    assert got == sorted(map(tuple, want.collect()), key=str) and bool(got) == (kept == "true")


def test_files_that_differ_are_an_error(spark, sf001, workdir, monkeypatch):
    monkeypatch.setattr(files, "write_xml", lambda df, path, *_, **__: df.limit(3).write.format("xml").options(rootTag="r", rowTag="invoice").save(path))
    with pytest.raises(exports.ExportMismatch):
        exports.invoice_file_export(spark, sf001, workdir)
