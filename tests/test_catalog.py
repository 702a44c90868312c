"""The table catalog: folder and DataFrame sources, replacement and presence."""

import pytest

from ledgerline.sources.catalog import Catalog, catalog, spread_for_cpu


def test_folder_and_mapping_sources(spark, sf001):
    folder = Catalog(spark, sf001)
    cities = folder.table("cities")
    assert cities.count() > 0
    mapped = Catalog(spark, {"cities": cities})
    assert mapped.table("cities").count() == cities.count()
    assert catalog(spark, mapped) is mapped
    with pytest.raises(KeyError):
        mapped.table("people")


def test_with_table_replaces_one_table_only(spark, sf001):
    base = Catalog(spark, sf001)
    small = base.table("cities").limit(3)
    other = base.with_table("cities", small)
    assert other.table("cities").count() == 3
    assert base.table("cities").count() > 3
    assert other.table("people").count() == base.table("people").count()


def test_has(spark, sf001):
    base = Catalog(spark, sf001)
    assert not base.given("order_lines_current")
    assert Catalog(spark, {"x": spark.range(1)}).given("x")


def test_spread_for_cpu_only_when_few_partitions(spark):
    few = spark.range(100).coalesce(1)
    many = spark.range(1000).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread_for_cpu(few).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert spread_for_cpu(many) is many


def test_preview_is_a_top_n(spark, sf001):
    base = Catalog(spark, sf001)
    rows = base.preview("cities", 5).collect()
    assert [r["city_id"] for r in rows] == sorted(r["city_id"] for r in base.table("cities").collect())[:5]
    plan = base.preview("people", 3, ["person_id"])._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
