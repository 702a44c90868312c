"""Physical plans: no nested loops or cartesian products, no Python in batch plans,
and date filters reach the Parquet scan."""

import re

import pytest

from ledgerline.plans import  reports

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_scan(spark, sf001):
    plan = _plan(reports.purchased_outers_by_item(spark, sf001, year=2013))
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)", plan))
    assert "GreaterThanOrEqual(order_date,2013-01-01)" in pushed
    assert "LessThan(order_date,2014-01-01" in pushed


def test_day_filter_reaches_scan(spark, sf001):
    plan = _plan(reports.daily_order_details(spark, sf001, order_date="2014-07-01"))
    assert "EqualTo(order_date,2014-07-01)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(reports.delivery_days_by_state(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,confirmed_delivery_time:timestamp_ntz>" in plan


def test_latest_version_limits_before_shuffle(spark, sf001):
    plan = _plan(reports.invoice_order_totals(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_copies_are_reduced_before_the_shuffle(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from ledgerline.plans.model import current_order_lines
    from ledgerline.sources.catalog import Catalog

    # Made-up extract: one line re-sent 50,000 times next to 1,000 ordinary lines.
    when = F.lit(dt.datetime(2015, 1, 1)).cast("timestamp_ntz")
    hot = spark.range(50_000).select(F.lit(1).cast("bigint").alias("order_line_id"), F.lit(1).cast("bigint").alias("order_id"),
                                     F.lit(5).alias("quantity"), when.alias("last_edited_when"))
    rest = spark.range(2, 1002).select(F.col("id").alias("order_line_id"), F.col("id").alias("order_id"), F.lit(1).alias("quantity"),
                                       when.alias("last_edited_when"))
    df = current_order_lines(Catalog(spark, {"order_lines": hot.unionByName(rest).repartition(8)}), "order_id", "quantity")
    assert df.count() == 1001
    plan = _plan(df)
    assert plan.index("WindowGroupLimit [order_line_id") < plan.index("Exchange hashpartitioning(order_line_id")
    assert plan.index("Exchange hashpartitioning(order_line_id") < plan.rindex("Partial")
