"""Loads that start from PDF pages, API objects, CSV and JSON files end in the same tables as landed Parquet."""

from __future__ import annotations

import json
import os

import pytest

from tallyhouse import schemas as S
from tallyhouse.plans import warehouse

PREFIX = "https://api.example.test/prod/"


def test_star_schema_takes_single_tables_from_other_readers(spark, sf001, scratch):
    stores = spark.read.parquet(f"{sf001}/{S.RAW_STORES}.parquet")
    # A made-up store that no sale refers to.
    extra = stores.where("store_type = 'Local'").limit(1)
    extra = extra.replace({extra.first()["store_code"]: "ZZ-00000000"}, subset=["store_code"])
    counts = warehouse.build_star_schema(spark, sf001, os.path.join(scratch, "a")).collect()
    more = warehouse.build_star_schema(
        spark, sf001, os.path.join(scratch, "b"), raw={S.RAW_STORES: stores.unionByName(extra)}
    ).collect()
    assert {**dict(counts), S.DIM_STORES: dict(counts)[S.DIM_STORES] + 1} == dict(more)
