"""Basket analysis, customer scoring and contact graphs.

Itemsets are counted level by level (Apriori): an itemset can only be
frequent if all its subsets are, so each level joins only baskets reduced to
the frequent items of the level below.  The frequent-item and frequent-pair
tables shrink with the support threshold; they carry no broadcast hint, so
adaptive execution broadcasts them only once their measured size is small.
Pairs are formed inside an order by a self-join on the order id; adaptive
execution splits an oversized order's partition across tasks.  Contact
components use the logarithmic-round algorithm in
:mod:`ledgerline.operators.components`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import dates
from ledgerline.operators.components import connected_components
from ledgerline.operators.keys import assign_consecutive_keys
from ledgerline.plans.model import current_order_lines, line_amount
from ledgerline.sinks.tables import checkpoint_root
from ledgerline.sources.catalog import catalog


def baskets(cat) -> DataFrame:
    """Distinct (order_id, stock_item_id) over current order lines, hash-partitioned by order.

    Partitioning by the order once serves both the de-duplication and the
    pairing self-join on the order id, so neither shuffles again.
    """
    lines = current_order_lines(cat, "order_id", "stock_item_id").select("order_id", "stock_item_id")
    return lines.repartition("order_id").distinct()


def _pairs_in_baskets(b: DataFrame) -> DataFrame:
    """(order_id, a, b) for every two distinct items a < b of the same basket."""
    left = b.select("order_id", F.col("stock_item_id").alias("a"))
    right = b.select("order_id", F.col("stock_item_id").alias("b"))
    return left.join(right, "order_id").filter(F.col("a") < F.col("b"))


def item_co_purchase_pairs(spark: SparkSession, source, min_orders: int = 50) -> DataFrame:
    """Unordered item pairs bought together in at least ``min_orders`` orders.

    Items in fewer than ``min_orders`` orders cannot be in such a pair, so
    baskets are first reduced to the items that reach the threshold.  The
    baskets are materialised once (checkpoint) because both the item counts
    and the pairing read them.
    """
    cat = catalog(spark, source)
    checkpoint_root(spark)
    b = baskets(cat).checkpoint()
    frequent = b.groupBy("stock_item_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders)
    kept = b.join(frequent.select("stock_item_id"), "stock_item_id", "left_semi")
    return (
        _pairs_in_baskets(kept)
        .groupBy(F.col("a").alias("item_a"), F.col("b").alias("item_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )


def _itemset_levels(cat, min_support: float):
    """(L1, L2, L3, number of baskets) for itemsets of one, two and three items."""
    checkpoint_root(cat.spark)
    b = baskets(cat).checkpoint()
    n = b.select("order_id").distinct().count()
    need = max(1, math.ceil(min_support * n - 1e-9))
    l1 = b.groupBy("stock_item_id").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= need)
    kept = b.join(l1.select("stock_item_id"), "stock_item_id", "left_semi")
    pairs = _pairs_in_baskets(kept)
    l2 = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders")).filter(F.col("orders") >= need)
    frequent_pairs = pairs.join(l2.select("a", "b"), ["a", "b"], "left_semi")
    x = frequent_pairs.alias("x")
    y = frequent_pairs.alias("y")
    triples = (
        x.join(y, (F.col("x.order_id") == F.col("y.order_id")) & (F.col("x.a") == F.col("y.a")) & (F.col("x.b") < F.col("y.b")))
        .select(F.col("x.order_id").alias("order_id"), F.col("x.a").alias("a"), F.col("x.b").alias("b"), F.col("y.b").alias("c"))
    )
    closing = l2.select(F.col("a").alias("b"), F.col("b").alias("c"))
    l3 = (
        triples.join(closing, ["b", "c"], "left_semi")
        .groupBy("a", "b", "c")
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= need)
    )
    return l1, l2, l3, n


def basket_frequent_itemsets(spark: SparkSession, source, min_support: float = 0.002) -> DataFrame:
    """Itemsets of one to three items found in at least ``min_support`` of all orders."""
    cat = catalog(spark, source)
    checkpoint_root(spark)
    l1, l2, l3, n = _itemset_levels(cat, min_support)
    sets = (
        l1.select(F.array("stock_item_id").alias("items"), "orders")
        .unionByName(l2.select(F.array("a", "b").alias("items"), "orders"))
        .unionByName(l3.select(F.array("a", "b", "c").alias("items"), "orders"))
    )
    return sets.select(
        F.col("items").cast("array<bigint>"), "orders", (F.col("orders") / F.lit(float(n))).alias("support")
    )


def item_association_rules(spark: SparkSession, source, min_support: float = 0.002, min_confidence: float = 0.1) -> DataFrame:
    """Rules a -> b from frequent pairs, with confidence and lift, kept at ``min_confidence`` or more."""
    cat = catalog(spark, source)
    l1, l2, _, n = _itemset_levels(cat, min_support)
    single = l1.select("stock_item_id", F.col("orders").alias("n_item"))
    both_ways = l2.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "orders").unionByName(
        l2.select(F.col("b").alias("antecedent"), F.col("a").alias("consequent"), "orders")
    )
    rules = (
        both_ways.join(single.withColumnRenamed("stock_item_id", "antecedent").withColumnRenamed("n_item", "n_ante"), "antecedent")
        .join(single.withColumnRenamed("stock_item_id", "consequent").withColumnRenamed("n_item", "n_cons"), "consequent")
        .select(
            "antecedent",
            "consequent",
            "orders",
            (F.col("orders") / F.col("n_ante")).alias("confidence"),
            (F.col("orders") / F.col("n_ante") / (F.col("n_cons") / F.lit(float(n)))).alias("lift"),
        )
    )
    return rules.filter(F.col("confidence") >= min_confidence)


def customer_rfm_segments(spark: SparkSession, source, as_of="2016-05-31") -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per customer, by position in each ordering.

    A customer at 1-based position p of n scores 1 + floor(5 (p - 1) / n).
    Positions come from a distributed range numbering, not a global window.
    """
    cat = catalog(spark, source)
    checkpoint_root(spark)
    orders = cat.table("sales_orders").select("order_id", "customer_id", "order_date")
    money = (
        current_order_lines(cat, "order_id", "quantity", "unit_price")
        .groupBy("order_id")
        .agg(F.sum(line_amount()).alias("amount"))
    )
    per_customer = (
        orders.join(money, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(dates.as_date(as_of)), F.max("order_date")).cast("int").alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
        )
        .checkpoint()
    )
    n = per_customer.count()

    def score(df: DataFrame, order_cols, name: str) -> DataFrame:
        numbered = assign_consecutive_keys(df, order_cols, 0, key="__p")
        return numbered.withColumn(name, (F.expr(f"(5 * (__p - 1)) div {max(n, 1)}") + 1).cast("int")).drop("__p")

    by_recency = per_customer.select("customer_id", (-F.col("recency_days")).alias("__neg_recency"))
    r = score(by_recency, ["__neg_recency", "customer_id"], "r_score").select("customer_id", "r_score")
    f = score(per_customer.select("customer_id", "frequency"), ["frequency", "customer_id"], "f_score").select("customer_id", "f_score")
    m = score(per_customer.select("customer_id", "monetary"), ["monetary", "customer_id"], "m_score").select("customer_id", "m_score")
    return per_customer.join(r, "customer_id").join(f, "customer_id").join(m, "customer_id").select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score"
    )


def contact_company_components(spark: SparkSession, source) -> DataFrame:
    """Customers and suppliers grouped into components linked by shared contact persons.

    Two contacts of one company are linked; components of that person graph
    come from :func:`ledgerline.operators.components.connected_components`
    (logarithmic rounds, checkpointed).  A company joins its contacts'
    component; its ``component_id`` is the smallest person id there, and a
    company without contacts forms its own component with no persons.
    """
    cat = catalog(spark, source)
    checkpoint_root(spark)

    def links_of(table: str, kind: str, key: str) -> DataFrame:
        return cat.table(table).select(
            F.lit(kind).alias("kind"),
            F.col(key).alias("company_id"),
            F.col("primary_contact_person_id").alias("p1"),
            F.col("alternate_contact_person_id").alias("p2"),
        )

    links = links_of("customer_accounts", "customer", "customer_id").unionByName(
        links_of("supplier_accounts", "supplier", "supplier_id")
    )
    contacts = links.select("kind", "company_id", F.explode(F.array("p1", "p2")).alias("person_id")).filter(
        F.col("person_id").isNotNull()
    )
    persons = contacts.select(F.col("person_id").alias("u"), F.col("person_id").alias("v"))
    pairs = links.filter(F.col("p1").isNotNull() & F.col("p2").isNotNull()).select(F.col("p1").alias("u"), F.col("p2").alias("v"))
    labels = connected_components(pairs.unionByName(persons)).select(
        F.col("node").alias("person_id"), F.col("component").alias("component_id")
    )
    company_label = contacts.join(labels, "person_id").groupBy("kind", "company_id").agg(F.min("component_id").alias("component_id"))
    person_count = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("persons"))
    companies = links.select("kind", "company_id").distinct()
    labelled = companies.join(company_label, ["kind", "company_id"], "left")
    sizes = labelled.filter(F.col("component_id").isNotNull()).groupBy("component_id").agg(F.count(F.lit(1)).alias("companies"))
    return (
        labelled.join(person_count, "component_id", "left")
        .join(sizes, "component_id", "left")
        .select(
            "kind",
            "company_id",
            "component_id",
            F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons"),
            F.coalesce("companies", F.lit(1)).cast("bigint").alias("companies"),
        )
    )
