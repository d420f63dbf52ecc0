"""Every report with a reference statement returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import pytest
from tallyhouse.plans import cleaning as C
from tallyhouse.plans.star import Star

from .sqlcompare import assert_same_rows

CLEANED = {
    "dim_users": C.DIM_USERS_SQL,
    "dim_card_details": C.DIM_CARD_DETAILS_SQL,
    "dim_store_details": C.DIM_STORE_DETAILS_SQL,
    "dim_products": C.DIM_PRODUCTS_SQL,
    "orders_table": C.ORDERS_TABLE_SQL,
    "dim_date_times": C.DIM_DATE_TIMES_SQL,
}


@pytest.mark.parametrize("table", sorted(CLEANED))
def test_cleaned_table_matches_reference(spark, sf001, table):
    star = Star.from_raw(spark, sf001)
    assert_same_rows(star.tables()[table], sf001, CLEANED[table])
