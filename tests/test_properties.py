"""Properties: dirtying then cleaning restores values, and results do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.dates import MONTH_NAMES, parse_mixed_date
from tallyhouse.functions.text import canonical_uuid
from tallyhouse.plans import reports as R
from tallyhouse.plans.star import Star

FORMS = ["iso", "slash", "year_name", "name_year", "year_abbr", "abbr_year", "day_name", "us"]


def render(day: dt.date, form: str, pad: bool, upper: bool) -> str:
    """Writes a date in one of the accepted forms."""
    m = f"{day.month:02d}" if pad else str(day.month)
    d = f"{day.day:02d}" if pad else str(day.day)
    name = MONTH_NAMES[day.month - 1].capitalize()
    abbr = name[:3]
    if upper:
        name, abbr = name.upper(), abbr.upper()
    return {
        "iso": f"{day.year}-{m}-{d}",
        "slash": f"{day.year}/{m}/{d}",
        "year_name": f"{day.year} {name} {d}",
        "name_year": f"{name} {day.year} {d}",
        "year_abbr": f"{day.year} {abbr} {d}",
        "abbr_year": f"{abbr} {day.year} {d}",
        "day_name": f"{day.day} {name} {day.year}",
        "us": f"{m}/{d}/{day.year}",
    }[form]


dates = st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2099, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(dates, st.sampled_from(FORMS), st.booleans(), st.booleans()), min_size=1, max_size=200))
def test_any_accepted_form_parses_back_to_its_date(spark, cases):
    rows = [(render(day, form, pad, upper), day) for day, form, pad, upper in cases]
    df = spark.createDataFrame(rows, "text string, day date")
    bad = df.filter(~parse_mixed_date(F.col("text")).eqNullSafe(F.col("day"))).collect()
    assert bad == []


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.uuids(), st.booleans(), st.booleans(), st.booleans()), min_size=1, max_size=200))
def test_uuid_spellings_canonicalise(spark, cases):
    rows = []
    for value, upper, braces, hyphens in cases:
        text = str(value) if hyphens else value.hex
        text = text.upper() if upper else text
        rows.append(("{" + text + "}" if braces else text, str(value)))
    df = spark.createDataFrame(rows, "text string, canonical string")
    assert df.filter(~canonical_uuid(F.col("text")).eqNullSafe(F.col("canonical"))).count() == 0


def test_reports_do_not_depend_on_partitioning(spark, sf001):
    star = Star.from_raw(spark, sf001)
    spread = star.replace(orders=star.orders.repartition(13), dates=star.dates.repartition(5, "year"))
    for report in (R.sales_share_by_store_type, R.top_sales_year_months, R.time_between_sales, R.sales_by_channel):
        assert sorted(map(tuple, report(star).collect()), key=str) == sorted(map(tuple, report(spread).collect()), key=str)



@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(min_value=0, max_value=2**63 - 1), st.integers(min_value=0, max_value=4), st.integers(min_value=0, max_value=3)),
        min_size=1,
        max_size=200,
    )
)
def test_dirty_card_numbers_clean_back_to_the_number(spark, cases):
    from tallyhouse.functions.text import whole_number_text

    rows = [("?" * marks + "0" * zeros + str(number), str(number)) for number, marks, zeros in cases]
    df = spark.createDataFrame(rows, "dirty string, clean string")
    assert df.filter(~whole_number_text(F.col("dirty")).eqNullSafe(F.col("clean"))).count() == 0
