"""Named tables and permanent views, read by another session."""

from pyspark.sql import functions as F

from ledgerline.plans import documents, loads, pivots, publishing
from ledgerline.sources.catalog import catalog


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_reporting_schema_holds_what_its_queries_return(spark, sf001, workdir):
    got = publishing.publish_reporting_schema(spark, sf001, location=workdir)
    other = spark.newSession()
    want = {
        "ods.orders": loads.order_load_backfill(spark, sf001),
        "ods.stock_item": loads.stock_item_snapshot(spark, sf001),
        "ods.confirmed_delivery_json": documents.delivery_documents(spark, sf001),
        "sales.quantity_sold_by_group_2013_2017": pivots.group_by_year_pivot(spark, sf001, view_name=None),
        "sales.stock_quantity_by_group_year": pivots.year_by_group_pivot(spark, sf001, view_name=None),
    }
    for name, rows in want.items():
        found = other.table(name)
        assert found.columns == rows.columns and _bag(found) == _bag(rows), name
    listed = {f"{r.schema_name}.{r.object_name}": (r.is_view, r.column_count, r.row_count) for r in got.collect()}
    assert listed == {n: (n.startswith("sales"), len(r.columns), r.count()) for n, r in want.items()}
    assert _bag(publishing.publish_reporting_schema(spark, sf001, location=workdir)) == _bag(got)

    # Other contents replace these, and objects without rows are listed too.
    cat = catalog(spark, sf001)
    fewer = cat.with_table("sales_orders", cat.table("sales_orders").limit(0)).with_table("invoices", cat.table("invoices").limit(0))
    counts = {r.object_name: r.row_count for r in publishing.publish_reporting_schema(spark, fewer, location=workdir).collect()}
    assert counts["orders"] == counts["confirmed_delivery_json"] == counts["stock_quantity_by_group_year"] == 0 < counts["stock_item"]


def test_pivot_with_thousands_of_groups(spark):
    groups = spark.range(5000).select(F.col("id").alias("stock_item_id"), F.col("id").alias("stock_group_id"), F.format_string("Group `%d`.x", "id").alias("stock_group_name"))
    orders = spark.sql("SELECT 1L order_id, DATE'2014-01-01' order_date")
    lines = spark.range(0, 5000, 2).select(F.col("id").alias("order_line_id"), F.lit(1).cast("bigint").alias("order_id"), F.col("id").alias("stock_item_id"),
                                           F.lit(3).alias("quantity"), F.lit("2014-01-01").cast("timestamp_ntz").alias("last_edited_when"))
    row = pivots.year_by_group_pivot(spark, {"stock_item_groups": groups, "sales_orders": orders, "order_lines": lines}, view_name=None).first()
    assert len(row) == 5001 and row["Group `4`.x"] == 3 and row["Group `5`.x"] is None and sum(v or 0 for v in row[1:]) == 7500
