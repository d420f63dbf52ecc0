"""Operators checked against brute-force versions on small rows the tests build."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tallyhouse.operators.relational import add_revenue, attach, summarize_fact, summarize_revenue, total_by
from tallyhouse.plans import analytics as A
from tallyhouse.plans import reports as R
from tallyhouse.plans.star import Star


def _brute_next(rows):
    """Next time per group by sorting each group in Python; ties give the same time."""
    by_group = defaultdict(list)
    for g, t in rows:
        by_group[g].append(t)
    out = []
    for g, times in by_group.items():
        timed = sorted(t for t in times if t is not None)
        for i, t in enumerate(timed):
            out.append((g, t, timed[i + 1] if i + 1 < len(timed) else None))
        out += [(g, None, None)] * sum(t is None for t in times)
    return Counter(out)


def _tiny_star(spark):
    products = spark.createDataFrame(
        [("P1", 0.10), ("P2", 0.60), ("P2", 0.60)],  # P2 repeated on purpose
        "product_code string, product_price_sterling double",
    )
    stores = spark.createDataFrame(
        [("S1", "Local", "DE", "Offline"), ("S2", "Outlet", "DE", "Offline"), ("S3", "Web Portal", "GB", "Web")],
        "store_code string, store_type string, country_code string, location string",
    )
    orders = spark.createDataFrame(
        [("d1", "S1", "P1", 3), ("d2", "S2", "P2", 1), ("d3", "S9", "P1", 5), ("d4", "S3", "P9", 2)],
        "date_uuid string, store_code string, product_code string, product_quantity short",
    )
    return Star({}).replace(products=products, stores=stores, orders=orders)


def test_share_by_store_type_counts_repeated_dimension_rows(spark):
    got = [tuple(r) for r in R.sales_share_by_store_type(_tiny_star(spark)).collect()]
    # P2 appears twice in the product table, so its sale joins twice: 2 x 0.60.
    assert got == [("Outlet", 1.2, 80.0), ("Local", 0.3, 20.0)]


def test_attach_equals_row_level_join(spark):
    rng = random.Random(3)
    fact = spark.createDataFrame(
        [(rng.choice("abcd"), rng.choice("xyz"), rng.randrange(1, 9)) for _ in range(300)],
        "k string, p string, product_quantity int",
    )
    dim = spark.createDataFrame([("a", "A"), ("b", "B"), ("b", "B"), ("c", None), ("c", "C")], "k string, attr string")
    fast = total_by(attach(summarize_fact(fact, ["k", "p"]), dim, "k", ["attr"]), ["attr", "p"])
    slow = fact.join(dim, "k").groupBy("attr", "p").agg(
        F.count(F.lit(1)).alias("order_rows"), F.sum("product_quantity").alias("units")
    )
    key = ["attr", "p"]
    assert sorted(map(tuple, fast.select(*key, "order_rows", "units").collect()), key=str) == sorted(
        map(tuple, slow.select(*key, "order_rows", "units").collect()), key=str
    )


def test_revenue_is_exact(spark):
    fact = spark.createDataFrame([("P", 1)] * 10, "product_code string, product_quantity int")
    prices = spark.createDataFrame([("P", 0.1)], "product_code string, product_price_sterling double")
    revenue = total_by(add_revenue(summarize_fact(fact, ["product_code"]), prices), [])
    assert str(revenue.first()["revenue"]) == "1.00"


def test_priced_sales_equal_the_row_level_join(spark):
    rng = random.Random(5)
    fact = spark.createDataFrame(
        [(rng.choice("ab"), rng.choice(["x", "y", "z", "unknown", None]), rng.choice([None, 1, 2, 7])) for _ in range(300)],
        "k string, product_code string, product_quantity int",
    )
    prices = [("x", 0.1), ("x", 0.1), ("x", None), ("y", None), ("z", 12.34), (None, 1.0)]
    products = spark.createDataFrame(prices, "product_code string, product_price_sterling double")
    slow = fact.join(products, "product_code").groupBy("k").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.sum("product_quantity").alias("units"),
        F.count("product_quantity").alias("qty_rows"),
        F.sum(F.col("product_price_sterling").cast("decimal(18,2)") * F.col("product_quantity")).alias("revenue"),
    )
    assert sorted(summarize_revenue(fact, products, ["k"]).collect()) == sorted(slow.collect())


def test_time_between_sales_sorts_single_sale_years_first(spark):
    base = dt.datetime(2010, 5, 1)
    dates = spark.createDataFrame(
        [("2010", base), ("2010", base), ("2010", base + dt.timedelta(seconds=10)), ("2011", base.replace(year=2011))],
        "year string, purchase_datetime timestamp_ntz",
    )
    got = [tuple(r) for r in R.time_between_sales(Star({}).replace(dates=dates)).collect()]
    assert got == [
        ("2011", '"hours": , "minutes": , "seconds": , "milliseconds": '),
        ("2010", '"hours": 0, "minutes": 0, "seconds": 5, "milliseconds": 0'),
    ]


def _sales_star(spark, rows):
    orders = spark.createDataFrame(rows, "date_uuid string, user_uuid string, store_code string, product_code string, product_quantity short")
    dates = orders.select("date_uuid").distinct().select(
        "date_uuid", F.lit("2001").alias("year"), (F.abs(F.hash("date_uuid")) % 12 + 1).cast("string").alias("month")
    )
    stores = spark.createDataFrame([("S1", "Local"), ("S2", "Outlet")], "store_code string, store_type string")
    return Star({}).replace(orders=orders, dates=dates, stores=stores)


def test_estimates_stay_within_their_promises(spark):
    rng = random.Random(11)
    rows = []
    for i in range(6000):
        product = "HOT" if i % 3 == 0 else f"P{rng.randrange(0, 3000)}"
        qty = rng.choice([1, 1, 1, 2, 2, 3, 5, 8, 40])
        rows.append((f"d{i % 900}", f"u{rng.randrange(0, 5000)}", rng.choice(["S1", "S2"]), product, qty))
    star = _sales_star(spark, rows)

    exact = {(r["year"], r["month"]): r["buyers"] for r in A.distinct_buyers_by_month(star).collect()}
    approx = {(r["year"], r["month"]): r["buyers"] for r in A.approx_distinct_buyers_by_month(star).collect()}
    assert set(exact) == set(approx)
    within = sum(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert within >= 0.95 * len(exact) and all(approx[k] >= 1 for k in exact if exact[k] > 0)

    per_type = defaultdict(list)
    for _, _, store, _, qty in rows:
        per_type[{"S1": "Local", "S2": "Outlet"}[store]].append(qty)
    for r in A.approx_quantity_percentiles_by_store_type(star).collect():
        values = sorted(per_type[r["store_type"]])
        n = len(values)
        assert r["rows"] == n
        for name, frac in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            target = -(-int(frac * n * 1000) // 1000)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n

    units = Counter()
    for _, _, _, product, qty in rows:
        units[product] += qty
    total = sum(units.values())
    found = {r["product_code"]: r["units"] for r in A.approx_top_products_by_units(star).collect()}
    assert all(p in found for p, u in units.items() if u > 0.001 * total)
    assert all(units[p] >= 0.0005 * total and abs(u - units[p]) <= 0.0005 * total for p, u in found.items())


def test_attach_to_unique_keys_gives_the_same_rows_and_types(spark):
    fact = spark.createDataFrame([("a", 1), ("a", None), ("b", 2), ("x", 5), (None, 7)], "k string, product_quantity int")
    dim = spark.createDataFrame([("a", "one"), ("b", None), ("c", "three")], "k string, attr string")
    found = [attach(summarize_fact(fact, ["k"]), dim, "k", ["attr"], unique=unique) for unique in (False, True)]
    assert [f.dataType for f in found[0].schema] == [f.dataType for f in found[1].schema]
    assert sorted(found[0].collect()) == sorted(found[1].collect()) == [("a", "one", 2, 1, 1), ("b", None, 1, 2, 1)]
