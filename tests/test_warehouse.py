"""Publishing the warehouse all-or-nothing, and streaming loads that survive restarts."""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from tallyhouse import jobs
from tallyhouse import schemas as S
from tallyhouse.plans import warehouse
from tallyhouse.plans.star import Star
from tallyhouse.sources.sinks import latest_version
from tallyhouse.streaming import jobs as streams


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _copy_tables(source: str, target: str, skip=()) -> None:
    os.makedirs(target, exist_ok=True)
    for name in S.RAW_TABLES:
        if name not in skip:
            shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))


def test_build_publishes_all_tables_and_a_failed_build_keeps_the_last_one(spark, sf001, scratch):
    wh = os.path.join(scratch, "warehouse")
    counts = {r["table_name"]: r["row_count"] for r in warehouse.build_star_schema(spark, sf001, wh).collect()}
    expected = {name: df.count() for name, df in Star.from_raw(spark, sf001).tables().items()}
    assert counts == expected
    root = warehouse.star_root(spark, sf001, wh)
    good = latest_version(spark, root)

    # A source whose fact references a store the store table lacks must not publish.
    broken = os.path.join(scratch, "broken")
    _copy_tables(sf001, broken, skip=[S.RAW_STORES])
    stores = pq.read_table(os.path.join(sf001, f"{S.RAW_STORES}.parquet")).to_pandas()
    stores = stores[stores["store_type"] != "Web Portal"]
    stores.to_parquet(os.path.join(broken, f"{S.RAW_STORES}.parquet"), index=False)
    with pytest.raises(Exception, match="key violations"):
        warehouse.build_star_schema(spark, broken, wh)
    assert latest_version(spark, root) == good

    # A rerun over the same input publishes identical tables.
    before = _rows(warehouse.published_star(spark, root)[1].orders)
    warehouse.build_star_schema(spark, sf001, wh).collect()
    assert latest_version(spark, root) != good
    assert _rows(warehouse.published_star(spark, root)[1].orders) == before


def test_reports_run_over_the_published_schema(spark, sf001, scratch):
    wh = os.path.join(scratch, "warehouse")
    counts = {r["report_name"]: r["row_count"] for r in warehouse.run_business_reports(spark, sf001, wh).collect()}
    assert set(counts) == {
        "stores_by_country",
        "top_localities",
        "top_sales_months",
        "sales_by_channel",
        "sales_share_by_store_type",
        "top_sales_year_months",
        "staff_by_country",
        "country_sales_by_store_type",
        "time_between_sales",
    }
    assert counts["top_sales_months"] == 5 and counts["sales_by_channel"] == 2


def test_reports_price_sales_once_for_months_and_once_for_stores(spark, sf001, scratch, monkeypatch):
    from tallyhouse.plans import reports

    priced = []
    summarize = reports.summarize_revenue
    monkeypatch.setattr(reports, "summarize_revenue", lambda fact, products, keys: priced.append(keys) or summarize(fact, products, keys))
    warehouse.run_business_reports(spark, sf001, scratch)
    assert priced == [["date_uuid"], ["store_code"]]


def test_load_rerun_gives_the_same_table(spark, sf001, scratch):
    wh = os.path.join(scratch, "warehouse")
    first = _rows(warehouse.load_table(spark, sf001, S.DIM_USERS, wh))
    second = _rows(warehouse.load_table(spark, sf001, S.DIM_USERS, wh))
    assert first == second and len(first) > 0


def _land_in_two_parts(source: str, landing: str, name: str):
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    half = table.num_rows // 2
    folder = os.path.join(landing, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table.slice(0, half), os.path.join(folder, "part-0.parquet"))
    return table.slice(half), folder


def test_streamed_fact_survives_a_restart_without_loss_or_duplicates(spark, sf001, scratch):
    spark.conf.set("tallyhouse.warehouse.dir", os.path.join(scratch, "warehouse"))
    try:
        landing = os.path.join(scratch, "landing")
        rest, folder = _land_in_two_parts(sf001, landing, S.RAW_ORDERS)
        first = streams.stream_orders_into_fact(spark, landing).count()
        pq.write_table(rest, os.path.join(folder, "part-1.parquet"))
        streamed = streams.stream_orders_into_fact(spark, landing)
        again = streams.stream_orders_into_fact(spark, landing)
        batch = Star.from_raw(spark, sf001).orders
        assert 0 < first < streamed.count()
        assert _rows(streamed) == _rows(batch) == _rows(again)

        rest, folder = _land_in_two_parts(sf001, landing, S.RAW_DATES)
        streams.stream_daily_sale_counts(spark, landing)
        pq.write_table(rest, os.path.join(folder, "part-1.parquet"))
        daily = {r["window_start"]: r["sales"] for r in streams.stream_daily_sale_counts(spark, landing).collect()}
        dates = Star.from_raw(spark, sf001).dates
        expected = {r[0]: r[1] for r in dates.groupBy("purchase_date").count().collect()}
        assert daily == expected

        times = streams.stream_sale_times_into_dimension(spark, landing)
        assert _rows(times) == _rows(dates) == _rows(streams.stream_sale_times_into_dimension(spark, landing))
    finally:
        spark.conf.unset("tallyhouse.warehouse.dir")


def test_published_schema_is_queryable_by_name(spark, sf001, scratch):
    wh = os.path.join(scratch, "warehouse")
    warehouse.build_star_schema(spark, sf001, wh).collect()
    warehouse.register_published_views(spark, sf001, wh)
    web = spark.sql("SELECT location FROM dim_store_details WHERE store_type = 'Web Portal'").collect()
    assert [r[0] for r in web] == ["Web"]


def test_streamed_revenue_adds_each_batch_once(spark, sf001, scratch):
    spark.conf.set("tallyhouse.warehouse.dir", os.path.join(scratch, "warehouse"))
    try:
        landing = os.path.join(scratch, "landing")
        _copy_tables(sf001, landing, skip=[S.RAW_ORDERS])
        rest, folder = _land_in_two_parts(sf001, landing, S.RAW_ORDERS)
        first = streams.stream_revenue_by_store_type(spark, landing).agg(F.sum("order_rows")).first()[0]
        for part in range(3):
            size = rest.num_rows // 3 + 1
            pq.write_table(rest.slice(part * size, size), os.path.join(folder, f"part-{part + 1}.parquet"))
        streamed = _rows(streams.stream_revenue_by_store_type(spark, landing, files_per_trigger=1))
        assert streamed == _rows(streams.stream_revenue_by_store_type(spark, landing))
        batch = jobs.sales_share_by_store_type(spark, sf001).collect()
        assert {r[0]: r[3] for r in streamed} == {r["store_type"]: r["total_sales"] for r in batch}
        assert 0 < first < sum(r[1] for r in streamed) == pq.read_metadata(f"{sf001}/{S.RAW_ORDERS}.parquet").num_rows
    finally:
        spark.conf.unset("tallyhouse.warehouse.dir")


def test_reports_read_the_published_schema_on_request(spark, sf001, scratch):
    spark.conf.set("tallyhouse.warehouse.dir", os.path.join(scratch, "warehouse"))
    try:
        jobs.build_star_schema(spark, sf001).collect()
        for report in (jobs.revenue_by_year, jobs.revenue_by_store, jobs.users_by_country_and_join_year, jobs.cards_by_provider):
            published = report(spark, sf001, published=True)
            assert all(scratch in path for path in published.inputFiles())
            assert _rows(published) == _rows(report(spark, sf001))
    finally:
        spark.conf.unset("tallyhouse.warehouse.dir")


def test_a_value_too_long_for_its_column_stops_the_build(spark, sf001, scratch):
    stores = spark.read.parquet(f"{sf001}/{S.RAW_STORES}.parquet")
    # A made-up locality, longer than any column allows.
    long = stores.withColumn("locality", F.when(F.col("store_type") == "Outlet", F.lit("x" * 300)).otherwise(F.col("locality")))
    with pytest.raises(Exception, match="exceed their column length"):
        warehouse.build_star_schema(spark, sf001, os.path.join(scratch, "warehouse"), raw={S.RAW_STORES: long})


def test_quality_jobs_find_planted_faults(spark, sf001, scratch):
    landing = os.path.join(scratch, "landing")
    _copy_tables(sf001, landing, skip=[S.RAW_STORES])
    stores = pq.read_table(f"{sf001}/{S.RAW_STORES}.parquet").to_pandas()
    outlet = stores.index[stores["store_type"] == "Outlet"][0]
    code = stores.loc[outlet, "store_code"]
    # Faults made up for the test: a date nobody can read, a town too long, and a second row for one store.
    stores.loc[outlet, "locality"] = "y" * 300
    again = stores.loc[[outlet]]
    path = os.path.join(landing, f"{S.RAW_STORES}.parquet")
    pd.concat([stores, again]).to_parquet(path, index=False)
    assert [r["value"] for r in jobs.column_length_violations(spark, landing).collect()] == ["y" * 300]
    assert [r["key_value"] for r in jobs.validate_star_schema(spark, landing).collect()] == [code]
    stores.loc[outlet, "opening_date"] = "the day after"
    stores.to_parquet(path, index=False)
    found = jobs.unparseable_values_report(spark, landing).collect()
    assert [(r["table_name"], r["column_name"]) for r in found] == [(S.RAW_STORES, "opening_date")]
