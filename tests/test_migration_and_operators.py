"""Migration rules, key assignment, constraint checks and the shared operators."""

import datetime as dt
import random
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.intervals import interval_join
from ledgerline.operators.keys import assign_consecutive_keys
from ledgerline.operators.versions import latest_per_key
from ledgerline.plans import analytics, migration
from ledgerline.sinks import tables as sink
from ledgerline.sinks.commits import TableGroup


def test_person_keys_are_consecutive_and_split_independent(spark, odd):
    got = migration.person_key_assignment(spark, odd)
    rows = got.collect()
    ids = sorted(r["person_id"] for r in rows)
    keys = {r["person_id"]: r["new_person_id"] for r in rows}
    assert sorted(keys.values()) == list(range(3262, 3262 + len(rows)))
    assert [keys[i] for i in ids] == sorted(keys.values())
    people = spark.read.parquet(f"{odd}/people.parquet").repartition(7)
    again = migration.person_key_assignment(spark, {"people": people})
    assert {r["person_id"]: r["new_person_id"] for r in again.collect()} == keys


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-10**6, max_value=10**6), unique=True, max_size=300), st.integers(1, 9))
def test_consecutive_keys_any_partitioning(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "k bigint").repartition(parts)
    out = assign_consecutive_keys(df, ["k"], 100, key="n", num_partitions=parts).collect()
    mapping = {r["k"]: r["n"] for r in out}
    assert [mapping[v] for v in sorted(values)] == list(range(101, 101 + len(values)))


def _people_sources(spark):
    # Made-up second-database rows for the test: one person without a middle
    # name, one with two phone numbers, one without a password row.
    person = spark.createDataFrame(
        [(1, "Ann", "B", "Cole"), (2, "Dan", None, "Eve"), (3, "Fay", "G", "Hill"), (4, "Ivy", "J", "Kerr")],
        "business_entity_id bigint, first_name string, middle_name string, last_name string",
    )
    email = spark.createDataFrame([(i, f"p{i}@example.com") for i in range(1, 5)], "business_entity_id bigint, email_address string")
    phone = spark.createDataFrame([(1, "111"), (2, "222"), (3, "333"), (3, "334"), (4, "444")],
                                  "business_entity_id bigint, phone_number string")
    password = spark.createDataFrame([(1, "s1", "h1"), (2, "s2", "h2"), (3, "s3", "h3")],
                                     "business_entity_id bigint, password_salt string, password_hash string")
    return person, email, phone, password


def test_migrate_people_rules(spark):
    person, email, phone, password = _people_sources(spark)
    rows = migration.migrate_people(spark, person, email, phone, password, key_offset=3261, as_of="2020-01-01 00:00:00").collect()
    assert len(rows) == 4
    by_key = {r["person_id"]: r for r in rows}
    assert sorted(by_key) == [3262, 3263, 3264, 3265]
    assert by_key[3262]["full_name"] == "Ann BCole"
    assert by_key[3263]["full_name"] == "Dan  Eve"
    assert [by_key[3264]["phone_number"], by_key[3265]["phone_number"]] == ["333", "334"]
    assert bytes(by_key[3262]["hashed_password"]) == b"s1"
    assert by_key[3262]["valid_to"] == migration.open_valid_to()
    assert by_key[3262]["valid_from"] == dt.datetime(2020, 1, 1)
    spaced = migration.migrate_people(spark, person, email, phone, password, full_name_rule="spaced").collect()
    assert {r["full_name"] for r in spaced} >= {"Ann B Cole", "Dan Eve"}


def test_people_violations(spark):
    # Made-up people rows that break the target's rules.
    df = spark.createDataFrame(
        [(1, "x" * 51, "A", None, "1" * 21, None, None), (1, "ok", None, None, None, None, None), (2, "fine", "F", "l", "1", "2", "e")],
        "person_id bigint, full_name string, preferred_name string, logon_name string, phone_number string, "
        "fax_number string, email_address string",
    )
    got = {(r["person_id"], r["rule"]) for r in migration.people_violations(df).collect()}
    assert got == {(1, "duplicate_key"), (1, "full_name_too_long"), (1, "phone_too_long"), (1, "preferred_name_null")}


def test_load_people_blocks_on_violation(spark, workdir):
    df = spark.createDataFrame([(1, None, "A")], "person_id bigint, full_name string, preferred_name string")
    try:
        migration.load_people(df, f"{workdir}/p")
        raise AssertionError("expected a violation")
    except sink.ConstraintViolation:
        pass
    assert not sink.exists(spark, f"{workdir}/p")


def test_people_target_validation_runs(spark, odd):
    out = migration.people_target_validation(spark, odd)
    assert out.columns == ["person_id", "rule"]
    assert out.count() == out.distinct().count()


def test_migrate_products_drops_unmatched(spark):
    # Made-up products: one without subcategory, one without vendor, one with two vendors.
    product = spark.createDataFrame(
        [(1, "A", "red", 9.5, "S", dt.datetime(2020, 1, 1), 10), (2, "B", None, 1.0, None, dt.datetime(2020, 1, 2), None),
         (3, "C", "blue", 2.0, "M", dt.datetime(2020, 1, 3), 10)],
        "product_id bigint, name string, color string, list_price double, size string, modified_date timestamp_ntz, "
        "product_subcategory_id bigint",
    )
    sub = spark.createDataFrame([(10,)], "product_subcategory_id bigint")
    vendor = spark.createDataFrame([(1, 100, 5.0), (1, 101, 6.0), (2, 100, 1.0)],
                                   "product_id bigint, business_entity_id bigint, last_receipt_cost double")
    rows = migration.migrate_products(spark, product, sub, vendor).collect()
    assert sorted((r["stock_item_name"], r["supplier_id"]) for r in rows) == [("A", 100), ("A", 101)]


def test_loaded_products_and_those_left_out_are_committed_together(spark, workdir):
    # Made-up products: two complete ones, one without a subcategory, one without a vendor, one without either.
    day = dt.datetime(2020, 1, 1)
    product = spark.createDataFrame(
        [(n, f" {n} ", None, Decimal("9.50"), "S", day, group) for n, group in ((2, 10), (1, 10), (3, None), (4, 10), (5, 11))],
        "product_id bigint, name string, color string, list_price decimal(18,2), size string, modified_date timestamp_ntz, product_subcategory_id bigint",
    )
    sub = spark.createDataFrame([(10,), (10,)], "product_subcategory_id bigint")
    vendor = spark.createDataFrame([(1, 101, None), (1, 100, Decimal("5.00")), (2, 100, None), (3, 100, None)], "product_id bigint, business_entity_id bigint, last_receipt_cost decimal(18,2)")
    for _ in range(2):
        items = migration.load_migrated_products(spark, product, sub, vendor, key_offset=50, target=workdir)
    assert sorted((r.stock_item_id, r.stock_item_name, r.supplier_id) for r in items.collect()) == [(51, " 1 ", 100), (52, " 1 ", 101), (53, " 2 ", 100)]
    left_out = TableGroup(spark, workdir, migration.PRODUCT_TARGET).read("left_out").collect()
    assert sorted(map(tuple, left_out)) == [(3, "no_subcategory"), (4, "no_vendor"), (5, "no_subcategory")]


def test_latest_per_key_brute_force(spark):
    rnd = random.Random(5)
    data = [(rnd.randint(1, 30), rnd.randint(1, 1000) * 1000 + i, rnd.randint(0, 9)) for i in range(400)]
    df = spark.createDataFrame(data, "k int, v bigint, x int")
    got = {r["k"]: (r["v"], r["x"]) for r in latest_per_key(df, ["k"], "v").collect()}
    want = {}
    for k, v, x in data:
        if k not in want or v > want[k][0]:
            want[k] = (v, x)
    assert got == want


def test_interval_join_brute_force(spark):
    rnd = random.Random(3)
    base = dt.date(2015, 1, 1)
    points = [(i, base + dt.timedelta(days=rnd.randint(0, 400))) for i in range(300)]
    ivals = []
    for j in range(12):
        a = base + dt.timedelta(days=rnd.randint(0, 380))
        ivals.append((j, a, a + dt.timedelta(days=rnd.randint(0, 90))))
    p = spark.createDataFrame(points, "id int, d date")
    iv = spark.createDataFrame(ivals, "j int, lo date, hi date")
    got = sorted((r["id"], r["j"]) for r in interval_join(p, "d", iv, "lo", "hi").collect())
    want = sorted((i, j) for i, d in points for j, lo, hi in ivals if lo <= d <= hi)
    assert got == want


def test_long_intervals_cost_two_rows_and_keys_may_be_null(spark):
    rnd = random.Random(5)
    base, end = dt.date(1969, 12, 1), dt.date(9999, 12, 31)
    days = [base + dt.timedelta(days=rnd.randint(0, 20000)) for _ in range(200)] + [None, dt.date(1, 1, 1), end]
    points = [(i, d, rnd.choice([None, 1, 2])) for i, d in enumerate(days)]
    starts = [base + dt.timedelta(days=rnd.randint(0, 20000)) for _ in range(40)]
    ivals = [(j, a, end if j % 3 else a + dt.timedelta(days=rnd.randint(-3, 800)), rnd.choice([None, 1, 2])) for j, a in enumerate(starts)]
    ivals += [(90, dt.date(1, 1, 1), end, 1), (91, None, end, 1), (92, base, None, 1)]
    p = spark.createDataFrame(points, "id int, d date, k int")
    iv = spark.createDataFrame(ivals, "j int, lo date, hi date, of int")
    joined = interval_join(p, "d", iv, "lo", "hi", on={"k": "of"})
    want = sorted((i, j) for i, d, k in points for j, lo, hi, of in ivals if k == of and None not in (d, lo, hi) and lo <= d <= hi)
    assert sorted((r["id"], r["j"]) for r in joined.collect()) == want
    assert joined.columns == ["id", "d", "k", "j", "lo", "hi", "of"]
    assert interval_join(p, "d", iv.limit(0), "lo", "hi").count() == 0


def test_backorder_chains_brute_force(spark):
    # Made-up orders: a chain 1->2->3, a self reference, a cycle 5->6->5, a tail into it, a missing target.
    pairs = [(1, 2), (2, 3), (3, None), (4, 4), (5, 6), (6, 5), (7, 5), (8, 99)]
    orders = spark.createDataFrame(pairs, "order_id bigint, backorder_order_id bigint")
    got = {r["order_id"]: (r["final_order_id"], r["steps"]) for r in analytics.backorder_chains(spark, {"sales_orders": orders}).collect()}
    nxt = {o: b for o, b in pairs}
    want = {}
    for o, b in pairs:
        if b is None:
            continue
        seen, cur, steps = {o}, o, 0
        while nxt.get(cur) is not None and nxt[cur] in nxt and nxt[cur] not in seen:
            cur = nxt[cur]
            seen.add(cur)
            steps += 1
        want[o] = (cur, steps)
    assert got == want
    assert got[1] == (3, 2) and got[4] == (4, 0) and got[7] == (6, 2) and got[8] == (8, 0)


def test_constraint_violations_generic(spark):
    df = spark.createDataFrame([(1, "ab"), (1, None), (2, "abcdef")], "id bigint, name string")
    got = sorted(tuple(r) for r in sink.constraint_violations(df, key=["id"], not_null=["name"], max_lengths={"name": 3}).collect())
    assert got == [(1, "duplicate_key"), (1, "name_null"), (2, "name_too_long")]


def test_current_lines_of_orders_matches_full_reduction(spark, odd):
    from ledgerline.plans.model import current_lines_of_orders, current_order_lines
    from ledgerline.sources.catalog import catalog

    cat = catalog(spark, odd)
    some = cat.table("sales_orders").filter(F.col("order_date").between("2014-07-01", "2014-07-31")).select("order_id")
    fast = sorted(tuple(r) for r in current_lines_of_orders(cat, some, "quantity").collect())
    full = current_order_lines(cat, "order_id", "quantity").join(some, "order_id", "left_semi")
    assert fast == sorted(tuple(r) for r in full.select("order_line_id", "order_id", "quantity").collect())


def test_dimension_broadcast_only_when_small(spark, sf001):
    from ledgerline.sources.catalog import Catalog

    cat = Catalog(spark, sf001)
    assert cat.is_small("cities")
    assert not cat.is_small("order_lines", max_rows=1000)
    assert not cat.is_small("order_lines", max_bytes=1000)
    small = cat.dim(cat.table("cities").select("city_id"), "cities")
    big = cat.dim(cat.table("order_lines").select("order_id"), "order_lines", max_rows=10)
    joined = cat.table("customer_accounts").join(small, F.col("delivery_city_id") == F.col("city_id"))
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert "ResolvedHint (strategy=broadcast)" not in big._jdf.queryExecution().analyzed().toString()


def test_rank_within_matches_window_rank(spark):
    from pyspark.sql import Window

    from ledgerline.operators.keys import rank_within

    rnd = random.Random(11)
    # One group holds most rows, with many ties.
    rows = [(("big" if rnd.random() < 0.7 else f"g{rnd.randint(1, 5)}"), rnd.randint(0, 20), i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(6)
    got = {r["id"]: r["rk"] for r in rank_within(df, "g", "v", "id", name="rk").collect()}
    want = {r["id"]: r["rk"] for r in df.withColumn("rk", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc()))).collect()}
    assert got == want


def test_connected_components_long_chain_and_brute_force(spark):
    from ledgerline.operators.components import connected_components

    rnd = random.Random(4)
    # A long path (diameter 300), a few random clusters and a self loop.
    edges = [(i, i + 1) for i in range(1000, 1300)]
    edges += [(rnd.randint(0, 200), rnd.randint(0, 200)) for _ in range(150)]
    edges += [(5000, 5000)]
    df = spark.createDataFrame(edges, "u bigint, v bigint")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in parent}


def test_broadcast_if_bounded(spark):
    from ledgerline.operators.bounded import broadcast_if_bounded

    small = spark.range(10)
    big = spark.range(1000)
    hinted = broadcast_if_bounded(small, max_rows=10)._jdf.queryExecution().analyzed().toString()
    plain = broadcast_if_bounded(big, max_rows=10)._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in plain.lower()


def test_a_million_consecutive_keys(spark):
    rows = spark.range(1_000_000).selectExpr("id * 7919 % 1000003 as k", "cast(id as string) as extra", "rand(3) as noise")
    keyed = assign_consecutive_keys(rows, ["k"], 10)
    low, high, n = keyed.selectExpr("min(new_key)", "max(new_key)", "count(distinct new_key)").first()
    assert (low, high, n) == (11, 1_000_010, 1_000_000)
