"""Monthly sales, loads with quarantine, price history, cross-selling and grades on small rows that the tests build."""

from __future__ import annotations

import datetime
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.operators.grades import with_grade
from tallyhouse.plans import customers, forecast, monthly_sales, price_history
from tallyhouse.plans.quarantine import load_with_quarantine
from tallyhouse.plans.star import Star
from tallyhouse.plans.warehouse import published_star, star_root
from tallyhouse.sources.sinks import latest_version, read_version
from tallyhouse.sources.tables import read_table
from tests.sqlcompare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_monthly_sales_and_a_report_over_three_months(spark, request, folder, scratch):
    folder = request.getfixturevalue(folder)
    sales = monthly_sales.publish_sales_by_month(spark, folder, scratch)
    assert_same_rows(sales, folder, monthly_sales.PUBLISH_SALES_BY_MONTH_SQL)
    first, last = datetime.date(2005, 3, 9), datetime.date(2005, 5, 2)
    report = monthly_sales.sales_between(spark, folder, first, last, scratch)
    expected = sales.where("sale_month between date'2005-03-01' and date'2005-05-01'")
    assert report.count() == expected.count() > 0
    read = report.select(F.regexp_extract(F.input_file_name(), "sale_month=([^/]+)", 1)).distinct().collect()
    assert sorted(r[0] for r in read) == ["2005-03-01", "2005-04-01", "2005-05-01"]
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sale_month" in plan


def test_tables_without_faults_are_published_as_a_plain_load_would(spark, sf001, scratch):
    load_with_quarantine(spark, sf001, scratch)
    _, star = published_star(spark, star_root(spark, sf001, scratch))
    for name, df in Star.from_raw(spark, sf001).tables().items():
        assert df.exceptAll(star.table(name)).isEmpty() and star.table(name).exceptAll(df).isEmpty(), name


def test_a_load_without_faults_reads_and_cleans_each_row_once(spark, sf001, scratch):
    read = {name: spark.sparkContext.accumulator(0) for name in (S.RAW_ORDERS, S.RAW_DATES)}

    def counted(name):
        def count(batches, total=read[name]):
            for batch in batches:
                total.add(batch.num_rows)
                yield batch

        table = read_table(spark, sf001, name)
        return table.mapInArrow(count, table.schema)

    load_with_quarantine(spark, sf001, scratch, {name: counted(name) for name in read})
    assert {name: total.value for name, total in read.items()} == {name: read_table(spark, sf001, name).count() for name in read}


def test_deliveries_merge_into_a_price_history(spark, scratch):
    def deliver(day, *rows):
        delivery = spark.createDataFrame(rows, "product_code string, product_price_sterling double")
        history = price_history.merge_delivery(spark, "x", delivery, datetime.date(day, 1, 1), scratch)
        return sorted(((r[0], r[1].year, r[2] and r[2].year, r[3]) for r in history.collect()), key=str)

    deliver(2000, ("a", 1.0), ("b", 2.0), ("c", None), ("d", 4.0), ("d", 5.0), (None, 6.0))
    third = [("a", 1.0), ("b", 3.0), ("c", 1.5)]
    deliver(2001, ("a", 1.0), ("b", 3.0))
    found = deliver(2002, *third)
    assert found == [("a", 2000, None, 1.0), ("b", 2000, 2001, 2.0), ("b", 2001, None, 3.0), ("c", 2000, 2001, None), ("c", 2002, None, 1.5)]
    assert deliver(2002, *third) == found
    with pytest.raises(ValueError, match="older"):
        deliver(2001, ("a", 9.0))


def test_products_of_the_same_customers(spark, sf001, odd):
    for folder in (sf001, odd):
        found = customers.products_bought_by_same_customers(Star.from_raw(spark, folder))
        assert_same_rows(found, folder, customers.PRODUCTS_BOUGHT_BY_SAME_CUSTOMERS_SQL)


def test_pairs_of_a_customer_with_many_products_cross_blocks(spark):
    sold = [("u", f"p{i:03}") for i in range(25)] + [("v", "p001"), ("v", "p024"), ("v", None), (None, "p001")]
    pairs = customers.shared_buyers(spark.createDataFrame(sold, "user_uuid string, product_code string"), block=4)
    found = {(r[0], r[1]): r[2] for r in pairs.collect()}
    assert len(found) == 25 * 24 // 2
    assert found.pop(("p001", "p024")) == 2 and set(found.values()) == {1}


def test_pairs_of_a_product_with_many_buyers_are_split_and_moved_as_lists(spark):
    sold = [(f"u{i}", product) for i in range(30) for product in ("a", f"b{i % 7}", f"c{i % 4}")]
    pairs = customers.shared_buyers(spark.createDataFrame(sold, "user_uuid string, product_code string"), spread=4)
    expected = Counter()
    for i in range(30):
        expected.update([("a", f"b{i % 7}"), ("a", f"c{i % 4}"), (f"b{i % 7}", f"c{i % 4}")])
    assert Counter({(r["first"], r["second"]): r["shared_buyers"] for r in pairs.collect()}) == expected
    assert {r["first_buyers"] for r in pairs.where("first = 'a'").collect()} == {30}
    # Pairs are counted where the lists arrive: no row per pair is moved.
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    above_pairs = plan[: plan.index("Generate inline(arrays_zip")]
    assert "Exchange" not in above_pairs.split("== Initial Plan ==")[0]


def test_pairs_hold_products_by_number(spark):
    """Repeated sales, sales without a customer or product, and products that nobody bought change nothing."""
    sold = [("u", "a"), ("u", "a"), ("u", "b"), ("v", "b"), ("v", "a"), ("w", "b"), ("w", None), (None, "a"), (None, "c")]
    numbers = spark.createDataFrame([("a", 7), ("b", 9), ("c", 11)], "product_code string, number long")
    pairs = customers.shared_buyers(spark.createDataFrame(sold, "user_uuid string, product_code string"), numbers=numbers)
    assert [tuple(r) for r in pairs.collect()] == [(7, 9, 2, 2, 3)]


def test_customer_scores(spark, sf001):
    assert_same_rows(customers.score_customers(Star.from_raw(spark, sf001)), sf001, customers.SCORE_CUSTOMERS_SQL)


@pytest.mark.parametrize("values", [[None] * 3, [None, None, 5.5, 1.0, 1.0, None], [2.0], [], [float(i % 700) for i in range(2000)]])
def test_grades_match_their_definition(spark, values):
    random.Random(1).shuffle(values)
    key = lambda value: (value is not None, value or 0)
    expected = [(v, 1 + 5 * sum(key(o) < key(v) for o in values) // len(values)) for v in values]
    found = with_grade(spark.createDataFrame([(v,) for v in values], "v double"), "v", "grade").collect()
    assert Counter(map(tuple, found)) == Counter(expected)


def test_latest_version_replaces_the_last_one(spark, odd, scratch):
    for _ in range(2):
        rows = monthly_sales.publish_sales_by_month(spark, odd, scratch).count()
    root = f"{monthly_sales.warehouse_root(spark, odd, scratch)}/tables/{monthly_sales.TABLE}"
    assert read_version(spark, root, latest_version(spark, root), [monthly_sales.TABLE]).popitem()[1].count() == rows


def test_forecast_beats_last_year_and_ignores_the_months_it_is_tested_on(spark, data_root):
    star = Star.from_raw(spark, f"{data_root}/sf0.1")
    found = {(r[0], r[1]): (r[2], r[3]) for r in forecast.forecast_units_by_category(star).collect()}
    months = sorted({month for _, month in found})
    tested, coming = months[:12], months[12:]
    assert len(months) == 24 and len(found) == 24 * len({category for category, _ in found})
    assert all(found[key][0] is None for key in found if key[1] in coming)
    assert all(guess >= 0 for _, guess in found.values())
    sold = {(r[0], r[1]): r[2] for r in forecast.monthly_units(star).collect()}
    place = lambda month: month.year * 12 + month.month - 1
    errors = [
        (abs(guess - units), abs(sold.get((category, place(month) - 12), 0) - units))
        for (category, month), (units, guess) in found.items()
        if month in tested
    ]
    assert sum(own for own, _ in errors) <= sum(last_year for _, last_year in errors)
    changed = star.orders.join(star.dates.where(F.col("purchase_date") >= tested[0]).select("date_uuid", "time_period"), "date_uuid", "left")
    more = F.when(F.col("time_period").isNotNull(), F.lit(99).cast("short")).otherwise(F.col("product_quantity"))
    later = star.replace(orders=changed.withColumn("product_quantity", more).drop("time_period"))
    again = {(r[0], r[1]): r[3] for r in forecast.forecast_units_by_category(later).collect()}
    assert all(again[key] == found[key][1] for key in found if key[1] in tested)
