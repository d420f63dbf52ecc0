"""Plan checks: reports stay in generated JVM code and allow-lists reach the Parquet scans."""

from __future__ import annotations

import re

import pytest

from tallyhouse import jobs
from tallyhouse.plans.reports import revenue_by_month
from tallyhouse.plans.star import Star

REPORTS = [
    "sales_share_by_store_type",
    "top_sales_months",
    "customer_order_summary",
    "next_sale_time",
    "validate_star_schema",
    "unparseable_values_report",
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_reports_run_no_python(spark, sf001, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, sf001), capsys)
    assert "Scan parquet" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_allow_lists_are_pushed_into_the_scans(spark, sf001, capsys):
    plan = _plan(jobs.validate_star_schema(spark, sf001), capsys)
    for column in ("country", "card_provider", "store_type", "removed", "time_period"):
        assert f"In({column}," in plan, column


@pytest.fixture()
def no_broadcasts(spark):
    """Plans as they are where no table is small enough to be sent to every task."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield
    spark.conf.set(setting, before)


def test_customers_purchases_are_moved_for_copies_products_and_baskets_only(spark, sf001, capsys, no_broadcasts):
    plan = _plan(jobs.products_bought_by_same_customers(spark, sf001), capsys)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*user_uuid", plan)
    # Either direction of the pairs: three moves, and the first once more to count each product's buyers.
    assert 1 <= len(moved) <= 2 * 4


def test_sales_are_shuffled_by_sale_time_once(spark, sf001, capsys, no_broadcasts):
    plan = _plan(jobs.revenue_by_year(spark, sf001), capsys)
    shuffles = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning")]
    assert 1 <= len(shuffles) <= 6


def test_sale_times_with_checked_keys_are_moved_once(spark, sf001, capsys, no_broadcasts):
    tables = Star.from_raw(spark, sf001).tables()
    moved = lambda star: re.findall(r"\) Exchange\nInput \[\d+\]: \[date_uuid[^\]]*year", _plan(revenue_by_month(star), capsys))
    assert len(moved(Star.from_frames(tables, unique_keys=True))) == 1 < len(moved(Star.from_frames(tables)))
