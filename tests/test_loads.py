"""Loads: repeatable, resumable, and all-or-nothing."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import analytics, loads
from ledgerline.sinks import tables as sink


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_repeated_date_changes_nothing(spark, sf001, workdir):
    t1 = str(Path(workdir) / "a")
    t2 = str(Path(workdir) / "b")
    once = loads.daily_order_load(spark, sf001, ["2014-07-01", "2015-03-02"], target=t1)
    twice = loads.daily_order_load(spark, sf001, ["2014-07-01", "2015-03-02", "2014-07-01", "2015-03-02"], target=t2)
    assert _bag(once) == _bag(twice)
    assert once.count() > 0


def test_date_without_orders_adds_nothing(spark, sf001, workdir):
    target = str(Path(workdir) / "t")
    assert loads.daily_order_load(spark, sf001, ["1990-01-01"], target=target).count() == 0


def test_failed_append_leaves_target_unchanged(spark, sf001, workdir):
    target = str(Path(workdir) / "t")
    loads.daily_order_load(spark, sf001, ["2014-07-01"], target=target)
    before = _bag(loads.read_orders(spark, target))
    bad = loads.orders_rows(loads.catalog(spark, sf001), F.col("order_date") == F.lit("2015-03-02").cast("date"))
    bad = bad.withColumn("order_total", F.when(F.col("order_id") > 0, F.raise_error(F.lit("boom"))).cast("int"))
    with pytest.raises(Exception):
        sink.write_load(bad, target)
    assert _bag(loads.read_orders(spark, target)) == before


def test_backfill_resumes_after_a_stop(spark, sf001, workdir):
    full = str(Path(workdir) / "full")
    part = str(Path(workdir) / "part")
    whole = loads.order_load_backfill(spark, sf001, target=full)
    loads.daily_order_load(spark, sf001, ["2014-07-01"], target=part)
    rows = loads.orders_rows(loads.catalog(spark, sf001), F.col("order_date") > F.lit("2015-01-01").cast("date"))
    with pytest.raises(Exception):
        sink.write_load(rows.withColumn("order_total", F.raise_error(F.lit("stopped")).cast("int")), part)
    assert 0 < loads.read_orders(spark, part).count() < whole.count()
    resumed = loads.order_load_backfill(spark, sf001, target=part)
    assert _bag(resumed) == _bag(whole)
    assert resumed.select("order_id").distinct().count() == resumed.count()


def test_window_reload_replaces_and_is_repeatable(spark, sf001, workdir):
    target = str(Path(workdir) / "w")
    first = _bag(loads.order_window_reload(spark, sf001, "2014-07-01", target=target))
    other = _bag(loads.order_window_reload(spark, sf001, "2015-03-02", target=target))
    assert set(first).isdisjoint(other)
    again = _bag(loads.order_window_reload(spark, sf001, "2014-07-01", target=target))
    assert again == first


def test_window_includes_both_ends(spark, sf001, workdir):
    got = loads.order_window_reload(spark, sf001, "2014-07-01", target=str(Path(workdir) / "w"))
    days = {r[0].date().isoformat() for r in got.select("order_date").distinct().collect()}
    assert min(days) >= "2014-07-01" and max(days) <= "2014-07-08"


def test_snapshot_rebuild(spark, sf001, workdir):
    target = str(Path(workdir) / "s")
    a = loads.stock_item_snapshot(spark, sf001, target=target)
    b = loads.stock_item_snapshot(spark, sf001, target=target)
    assert a.count() == b.count() == spark.read.parquet(f"{sf001}/stock_items.parquet").count()
    assert len(a.columns) == 21


def test_merge_is_idempotent_and_equals_latest_version(spark, odd, workdir):
    target = str(Path(workdir) / "m")
    merged = _bag(analytics.order_lines_merge(spark, odd, target=target))
    latest = _bag(analytics.order_lines_latest_version(spark, odd, target=str(Path(workdir) / "l")))
    assert merged == latest
    assert _bag(analytics.order_lines_merge(spark, odd, target=target)) == merged


def test_merge_out_of_order_increments(spark, odd):
    lines = spark.read.parquet(f"{odd}/order_lines.parquet").select(*analytics.ORDER_LINE_COLUMNS)
    days = sorted(r[0] for r in lines.select(F.to_date("last_edited_when")).distinct().collect())
    late = lines.filter(F.to_date("last_edited_when") >= F.lit(days[len(days) // 2]))
    early = lines.filter(F.to_date("last_edited_when") < F.lit(days[len(days) // 2]))
    empty = spark.createDataFrame([], lines.schema)
    forward = analytics.merge_increment(analytics.merge_increment(empty, early), late)
    backward = analytics.merge_increment(analytics.merge_increment(empty, late), early)
    again = analytics.merge_increment(backward, late)
    assert _bag(forward) == _bag(backward) == _bag(again)


def test_reports_read_a_maintained_current_lines_table(spark, odd, workdir):
    from ledgerline.plans import reports
    from ledgerline.sources.catalog import Catalog

    current = analytics.order_lines_latest_version(spark, odd, target=str(Path(workdir) / "cur"))
    base = Catalog(spark, odd)
    with_current = base.with_table("order_lines_current", current)
    assert with_current.given("order_lines_current") and not base.given("order_lines_current")
    for job in (reports.invoice_order_totals, reports.sales_by_origin, reports.group_stock_balance):
        assert _bag(job(spark, with_current)) == _bag(job(spark, base))


def test_repeated_date_can_be_an_error(spark, sf001, workdir):
    target = str(Path(workdir) / "e")
    loads.daily_order_load(spark, sf001, ["2014-07-01"], target=target)
    with pytest.raises(loads.DateAlreadyLoaded):
        loads.daily_order_load(spark, sf001, ["2014-07-01"], target=target, on_existing="error")


def test_discount_divisor(spark, sf001):
    from ledgerline.plans import reports

    tenth = {r[0]: r[1] for r in reports.discount_loss(spark, sf001).collect()}
    hundredth = {r[0]: r[1] for r in reports.discount_loss(spark, sf001, divisor=100).collect()}
    assert tenth.keys() == hundredth.keys()
    assert all(abs(tenth[k] - 10 * hundredth[k]) < 1e-9 * max(1.0, abs(tenth[k])) for k in tenth if tenth[k] is not None)


def test_window_reload_can_keep_later_rows(spark, sf001, workdir):
    target = str(Path(workdir) / "k")
    later = _bag(loads.order_window_reload(spark, sf001, "2015-03-02", target=target))
    first = _bag(loads.order_window_reload(spark, sf001, "2014-07-01", target=str(Path(workdir) / "alone")))
    both = _bag(loads.order_window_reload(spark, sf001, "2014-07-01", target=target, keep_later=True))
    assert sorted(first + later, key=lambda t: tuple(str(x) for x in t)) == sorted(both, key=lambda t: tuple(str(x) for x in t))


def test_failed_rebuild_keeps_previous_snapshot(spark, sf001, workdir):
    target = str(Path(workdir) / "snap")
    first = _bag(loads.stock_item_snapshot(spark, sf001, target=target))
    rows = loads.stock_item_snapshot_rows(spark, sf001)
    broken = rows.withColumn("shelf_life", F.when(F.col("stock_item_id") > 0, F.raise_error(F.lit("boom"))).cast("int"))
    with pytest.raises(Exception):
        sink.publish_snapshot(broken, target)
    assert sink.snapshot_versions(spark, target) == [1]
    assert _bag(sink.read_snapshot(spark, target, rows.schema)) == first
    again = _bag(loads.stock_item_snapshot(spark, sf001, target=target))
    assert again == first and sink.snapshot_versions(spark, target)[-1] > 1


def test_loads_and_reloads_share_one_target(spark, sf001, workdir):
    orders = spark.read.parquet(f"{sf001}/sales_orders.parquet").toPandas()
    per_day = orders.groupby("order_date").size().to_dict()
    held = {}
    for kind, day in loads.DEFAULT_CALLS:
        start = loads.dates.as_date(day)
        if kind == "reload":
            held = {d: n for d, n in per_day.items() if 0 <= (d - start).days <= 7}
        elif start in per_day:
            held[start] = per_day[start]
    got = loads.shared_orders_target(spark, sf001, target=str(Path(workdir) / "shared")).toPandas()
    assert {d.date(): n for d, n in got.groupby("order_date").size().items()} == held
    assert got.order_id.is_unique and (got.order_total == [held[d.date()] for d in got.order_date]).all()


def test_uncommitted_load_counts_for_nothing(spark, sf001, workdir):
    target = Path(workdir) / "u"
    whole = _bag(loads.daily_order_load(spark, sf001, ["2014-07-01"], target=str(target)))
    (folder,) = target.glob("version=*/load=*")
    (folder / "_SUCCESS").unlink()  # as if the write had stopped before its end
    assert loads.read_orders(spark, str(target)).count() == 0
    assert _bag(loads.daily_order_load(spark, sf001, ["2014-07-01"], target=str(target))) == whole


def test_merge_takes_the_rest_of_a_day_seen_before(spark, odd, workdir):
    from ledgerline.sources.catalog import Catalog

    lines = spark.read.parquet(f"{odd}/order_lines.parquet")
    target = str(Path(workdir) / "m")
    morning = Catalog(spark, odd).with_table("order_lines", lines.filter(F.hour("last_edited_when") < 12))
    analytics.order_lines_merge(spark, morning, target=target)
    merged = _bag(analytics.order_lines_merge(spark, odd, target=target))
    assert merged == _bag(analytics.order_lines_latest_version(spark, odd, target=str(Path(workdir) / "l")))
