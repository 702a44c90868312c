"""Publishing results under names that every session on the catalog can query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import documents, loads, pivots
from ledgerline.sinks import tables as sink
from ledgerline.sinks.catalog_tables import publish_table, publish_view, quoted
from ledgerline.sources.catalog import catalog

OBJECTS = (
    ("ods", "orders"),
    ("ods", "stock_item"),
    ("ods", "confirmed_delivery_json"),
    ("sales", "quantity_sold_by_group_2013_2017"),
    ("sales", "stock_quantity_by_group_year"),
)
#: What both pivot views read: units sold per stock group and year, and the groups that sold nothing.
GROUP_SALES = "ods.group_sales"
GROUP_SALES_SCHEMA = "stock_group_name string, year int, quantity bigint"

STOCK_ITEM_SCHEMA = (
    "stock_item_id bigint, stock_item_name string, supplier_id bigint, color_id bigint, unit_package_id bigint, outer_package_id bigint, "
    "brand string, size string, lead_time_days int, quantity_per_outer int, is_chiller_stock boolean, barcode string, tax_rate decimal(18,3), "
    "unit_price decimal(18,2), recommended_retail_price decimal(18,2), typical_weight_per_unit decimal(18,3), marketing_comments string, "
    "internal_comments string, country_of_manufacture string, range string, shelf_life int"
)


def _group_by_year(years) -> str:
    columns = ", ".join(f"sum(quantity) FILTER (WHERE year = {y}) AS `{y}`" for y in years)
    return f"SELECT stock_group_name, {columns} FROM {GROUP_SALES} WHERE year IS NOT NULL GROUP BY stock_group_name"


def _year_by_group(years, names: list[str]) -> str:
    literals = ["'" + n.replace("\\", "\\\\").replace("'", "\\'") + "'" for n in names]
    columns = "".join(f", sum(quantity) FILTER (WHERE stock_group_name = {v}) AS {quoted(n)}" for v, n in zip(literals, names))
    return f"SELECT year{columns} FROM {GROUP_SALES} WHERE year IN ({', '.join(map(str, years))}) GROUP BY year"


def publish_reporting_schema(spark: SparkSession, source, years=pivots.DEFAULT_YEARS, customer_id: int = 1, location: str | None = None) -> DataFrame:
    """Publish the orders, stock items and delivery documents as tables and both group pivots as permanent views.

    A further run replaces the contents.  Returns one row for each object as another session finds it by name, with its
    number of columns and rows.  ``location`` is a folder for new schemas, by default the catalog's warehouse.
    """
    cat = catalog(spark, source)
    places = {schema: f"{location}/{schema}" if location else None for schema in ("ods", "sales")}

    def table(name: str, rows: DataFrame, columns: str) -> None:
        publish_table(rows, "ods", name, columns, places["ods"])

    table("orders", loads.order_load_backfill(spark, cat), loads.ORDERS_SCHEMA)
    table("stock_item", loads.stock_item_snapshot_rows(spark, cat), STOCK_ITEM_SCHEMA)
    delivered = documents.delivery_documents(spark, cat, customer_id)
    sink.check_constraints(delivered, key=["id"], not_null=["id", "date", "value"])
    table("confirmed_delivery_json", delivered, documents.DOCUMENTS_SCHEMA.replace(" not null", ""))
    table("group_sales", pivots.group_sales(cat).withColumn("year", F.col("year").cast("int")), GROUP_SALES_SCHEMA)

    publish_view(spark, *OBJECTS[3], _group_by_year(years), places["sales"])
    publish_view(spark, *OBJECTS[4], _year_by_group(years, pivots.group_names(cat)), places["sales"])

    other, listed = spark.newSession(), []
    for schema, name in OBJECTS:
        found = other.table(f"{schema}.{name}")
        is_view = other.catalog.getTable(f"{schema}.{name}").tableType == "VIEW"
        listed.append((schema, name, is_view, len(found.columns), found.count()))
    return spark.createDataFrame(listed, "schema_name string, object_name string, is_view boolean, column_count int, row_count bigint")
