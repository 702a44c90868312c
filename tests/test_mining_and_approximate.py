"""Basket, scoring, graph and approximate jobs against brute force in plain Python."""

import itertools
import math
from collections import Counter, defaultdict

import pandas as pd

from ledgerline.plans import approximate, mining


def _current_lines(folder):
    lines = pd.read_parquet(f"{folder}/order_lines.parquet")
    return lines.sort_values("last_edited_when").drop_duplicates("order_line_id", keep="last")


def _baskets(folder):
    lines = _current_lines(folder)
    return {o: set(g.stock_item_id) for o, g in lines.groupby("order_id")}


def test_co_purchase_pairs_brute_force(spark, odd):
    got = {(r["item_a"], r["item_b"]): r["orders"] for r in mining.item_co_purchase_pairs(spark, odd, min_orders=5).collect()}
    counts = Counter()
    for items in _baskets(odd).values():
        for a, b in itertools.combinations(sorted(items), 2):
            counts[(a, b)] += 1
    assert got == {k: v for k, v in counts.items() if v >= 5}


def test_frequent_itemsets_brute_force(spark, odd):
    support = 0.004
    got = {tuple(r["items"]): (r["orders"], r["support"]) for r in mining.basket_frequent_itemsets(spark, odd, support).collect()}
    baskets = _baskets(odd)
    n = len(baskets)
    counts = Counter()
    for items in baskets.values():
        for size in (1, 2, 3):
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] += 1
    want = {k: v for k, v in counts.items() if v >= support * n - 1e-9}
    assert {k: v[0] for k, v in got.items()} == want
    for items, (orders, sup) in got.items():
        assert math.isclose(sup, orders / n)
        for size in range(1, len(items)):
            for sub in itertools.combinations(items, size):
                assert got[sub][0] >= orders


def test_association_rules_brute_force(spark, odd):
    support, confidence = 0.004, 0.1
    rules = {(r["antecedent"], r["consequent"]): r for r in mining.item_association_rules(spark, odd, support, confidence).collect()}
    sets = {tuple(r["items"]): r["orders"] for r in mining.basket_frequent_itemsets(spark, odd, support).collect()}
    n = len(_baskets(odd))
    want = {}
    for items, orders in sets.items():
        if len(items) != 2:
            continue
        for a, b in (items, items[::-1]):
            conf = orders / sets[(a,)]
            if conf >= confidence:
                want[(a, b)] = (conf, conf / (sets[(b,)] / n))
    assert set(rules) == set(want)
    for k, (conf, lift) in want.items():
        assert math.isclose(rules[k]["confidence"], conf) and math.isclose(rules[k]["lift"], lift)


def test_rfm_scores_brute_force(spark, odd):
    got = {r["customer_id"]: r for r in mining.customer_rfm_segments(spark, odd).collect()}
    orders = pd.read_parquet(f"{odd}/sales_orders.parquet")
    lines = _current_lines(odd)
    lines = lines.assign(amount=lines.quantity.astype("float64") * lines.unit_price.astype("float64"))
    amount = lines.groupby("order_id").amount.sum(min_count=1)
    orders = orders.assign(amount=orders.order_id.map(amount))
    per = orders.groupby("customer_id").agg(last=("order_date", "max"), frequency=("order_id", "count"), monetary=("amount", "sum"))
    per["recency"] = (pd.Timestamp("2016-05-31") - pd.to_datetime(per["last"])).dt.days
    n = len(per)
    assert set(got) == set(per.index)

    def scores(order):
        return {cid: 1 + (5 * p) // n for p, cid in enumerate(order)}

    ids = list(per.index)
    r = scores(sorted(ids, key=lambda c: (-per.recency[c], c)))
    f = scores(sorted(ids, key=lambda c: (per.frequency[c], c)))
    for cid in ids:
        assert got[cid]["recency_days"] == per.recency[cid]
        assert got[cid]["r_score"] == r[cid]
        assert got[cid]["f_score"] == f[cid]
        assert abs(float(got[cid]["monetary"]) - per.monetary[cid]) < 0.01
        assert 1 <= got[cid]["m_score"] <= 5


def test_components_brute_force(spark, odd):
    got = {(r["kind"], r["company_id"]): r for r in mining.contact_company_components(spark, odd).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    companies = []
    for kind, table, key in (("customer", "customer_accounts", "customer_id"), ("supplier", "supplier_accounts", "supplier_id")):
        df = pd.read_parquet(f"{odd}/{table}.parquet")
        for _, row in df.iterrows():
            node = (kind, row[key])
            companies.append(node)
            find(node)
            for col in ("primary_contact_person_id", "alternate_contact_person_id"):
                if pd.notna(row[col]):
                    pid = ("person", int(row[col]))
                    parent[find(node)] = find(pid)
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    assert set(got) == set(companies)
    for node in companies:
        group = members[find(node)]
        persons = [p[1] for p in group if p[0] == "person"]
        r = got[node]
        assert r["component_id"] == (min(persons) if persons else None)
        assert r["persons"] == len(persons)
        assert r["companies"] == len([g for g in group if g[0] != "person"])


def test_distinct_buyers_within_bounds(spark, sf001):
    got = {(r["stock_item_id"], r["month"]): r["buyers"] for r in approximate.approx_distinct_buyers_by_item_month(spark, sf001).collect()}
    lines = pd.read_parquet(f"{sf001}/order_lines.parquet")[["order_id", "stock_item_id"]]
    orders = pd.read_parquet(f"{sf001}/sales_orders.parquet")[["order_id", "customer_id", "order_date"]]
    j = lines.merge(orders, on="order_id")
    j["month"] = pd.to_datetime(j.order_date).dt.to_period("M").dt.start_time.dt.date
    exact = j.groupby(["stock_item_id", "month"]).customer_id.nunique()
    assert len(got) == len(exact)
    for key, n in exact.items():
        est = got[key]
        assert est == n if n <= 10 else abs(est - n) <= 0.05 * n


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_quantiles_within_rank_error(spark, odd):
    got = {r["stock_group_name"]: r for r in approximate.approx_quantity_quantiles_by_group(spark, odd).collect()}
    lines = _current_lines(odd)
    groups = pd.read_parquet(f"{odd}/stock_item_groups.parquet").drop_duplicates(["stock_item_id", "stock_group_id"])
    j = lines.merge(groups, on="stock_item_id")
    for name, g in j.groupby("stock_group_name"):
        r = got[name]
        assert r["p50"] <= r["p90"] <= r["p99"]
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(g.quantity.tolist(), r[col], q), (name, col)


def test_median_delivery_days_within_rank_error(spark, odd):
    from ledgerline.plans.reports import _customer_state, _delivered_invoice_days
    from ledgerline.sources.catalog import catalog

    cat = catalog(spark, odd)
    days = _delivered_invoice_days(cat).join(_customer_state(cat), "customer_id").toPandas()
    got = {r["state_province_code"]: r["median_days"] for r in approximate.approx_median_delivery_days_by_state(spark, odd).collect()}
    for state, g in days.groupby("state_province_code"):
        assert _rank_ok(g.days.tolist(), got[state], 0.5), state


def test_top_items_by_country_conditions(spark, odd):
    k = 10
    got = approximate.approx_top_items_by_country(spark, odd, k=k).toPandas()
    lines = _current_lines(odd)
    orders = pd.read_parquet(f"{odd}/sales_orders.parquet")[["order_id", "customer_id"]]
    cust = pd.read_parquet(f"{odd}/customer_accounts.parquet")[["customer_id", "delivery_city_id"]]
    cities = pd.read_parquet(f"{odd}/cities.parquet")[["city_id", "country_name"]]
    j = lines.merge(orders, on="order_id").merge(cust, on="customer_id").merge(cities, left_on="delivery_city_id", right_on="city_id")
    for country, g in j.groupby("country_name"):
        units = g.groupby("stock_item_id").quantity.sum()
        total = units.sum()
        mine = got[got.country_name == country].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, len(mine) + 1)) and len(mine) <= k
        listed = set(mine.stock_item_id)
        assert set(units[units > total / k].index) <= listed
        kth = sorted(units, reverse=True)[min(k, len(units)) - 1]
        for _, r in mine.iterrows():
            assert abs(r.est_units - units[r.stock_item_id]) <= 0.001 * abs(total)
            assert units[r.stock_item_id] >= kth - 0.002 * abs(total)


def test_sample_sizes_and_repeatability(spark, odd):
    a = approximate.sample_orders_by_month(spark, odd, fraction=0.05, seed=7).toPandas()
    b = approximate.sample_orders_by_month(spark, odd, fraction=0.05, seed=7).toPandas()
    c = approximate.sample_orders_by_month(spark, odd, fraction=0.05, seed=8).toPandas()
    assert sorted(a.order_id) == sorted(b.order_id)
    assert sorted(a.order_id) != sorted(c.order_id)
    orders = pd.read_parquet(f"{odd}/sales_orders.parquet")
    orders["month"] = pd.to_datetime(orders.order_date).dt.to_period("M").dt.start_time.dt.date
    sizes = orders.groupby("month").order_id.count()
    drawn = a.groupby("month").order_id.count()
    for month, n in sizes.items():
        assert drawn.get(month, 0) == math.ceil(0.05 * n)
    assert a.order_id.is_unique


def test_sample_whole_months_when_fraction_is_one(spark, odd):
    got = approximate.sample_orders_by_month(spark, odd, fraction=1.0, seed=1)
    assert got.count() == pd.read_parquet(f"{odd}/sales_orders.parquet").shape[0]
