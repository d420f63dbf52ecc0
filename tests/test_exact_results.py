"""Results worked out by hand for values where rounding, casts or row order once mattered."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tallyhouse.functions.money import percentage
from tallyhouse.functions.text import decimal_number, parse_currency
from tallyhouse.plans import cleaning


def test_percentage_rounds_once(spark):
    rows = [("12.344999996", "100", 12.34), ("12.345", "100", 12.35), ("-12.345", "100", -12.35), ("1", "3", 33.33), ("1", "0", None)]
    frame = spark.createDataFrame(rows, "part string, whole string, expected double")
    part, whole = F.col("part").cast("decimal(20,9)"), F.col("whole").cast("decimal(20,9)")
    for row in frame.select(percentage(part, whole).alias("got"), "expected").collect():
        assert row["got"] == row["expected"]


@pytest.mark.parametrize("text", ["12.5f", "3D", "NaN", "Infinity", "0x1p3", "1e3", "", ".", "1.2.3"])
def test_only_plain_decimals_are_numbers(spark, text):
    frame = spark.createDataFrame([(text,)], "text string")
    assert tuple(frame.select(decimal_number(F.col("text")), parse_currency(F.concat(F.lit("£"), "text"))).first()) == (None, None)


def test_plain_decimals_are_read(spark):
    frame = spark.createDataFrame([("12.50",), ("-0.7",), (".5",), ("3",)], "text string")
    assert [row[0] for row in frame.select(decimal_number(F.col("text"))).collect()] == [12.5, -0.7, 0.5, 3.0]


def _sale_times(spark, parts):
    rows = [(*p, "10:00:00", "Morning", f"0000000{i}-0000-0000-0000-000000000000") for i, p in enumerate(parts)]
    return spark.createDataFrame(rows, "year string, month string, day string, timestamp string, time_period string, date_uuid string")


def test_unreadable_date_part_fails_even_beside_a_null(spark):
    bad = _sale_times(spark, [(None, "xx", "3")])
    with pytest.raises(Exception, match="unreadable whole number in month: 'xx'"):
        cleaning.clean_dates(bad).select("month").collect()


def test_mean_weight_does_not_depend_on_partitions(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/products.parquet")
    filled = [
        {row[0] for row in cleaning.clean_products(raw.repartition(n)).select("weight_kg").collect()} for n in (1, 7, 16)
    ]
    assert filled[0] == filled[1] == filled[2]
