"""Edge cases of the column functions and the six cleaning transforms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.functions.dates import parse_mixed_date
from tallyhouse.functions.money import format_duration
from tallyhouse.functions.text import canonical_uuid, whole_number_text
from tallyhouse.functions.weights import weight_class, weight_kg
from tallyhouse.plans import cleaning


def _one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


WEIGHTS = [
    ("1.6kg", 1.6, "Light"),
    ("500g", 0.5, "Light"),
    ("250ml", 0.25, "Light"),
    ("75g .", 0.075, "Light"),
    ("0kg", 0.0, "Light"),
    ("2k", 2.0, "Mid_Sized"),
    ("-2kg", 2.0, "Mid_Sized"),
    (".5kg", 5.0, "Mid_Sized"),
    ("12 x 100g", 12.0, "Mid_Sized"),
    ("16oz", 16.0, "Mid_Sized"),
    ("40kg", 40.0, "Heavy"),
    ("140kg", 140.0, "Truck_Required"),
    ("500G", 500.0, "Truck_Required"),
    ("12x100g", None, None),
    ("1,5kg", None, None),
    ("heavy", None, None),
    ("", None, None),
    (None, None, None),
]


def test_weights_convert_to_kilograms_and_classes(spark):
    got = _one_column(spark, [w for w, _, _ in WEIGHTS], lambda c: F.struct(weight_kg(c), weight_class(weight_kg(c))))
    for (text, kg, label), (value, klass) in zip(WEIGHTS, got):
        assert (value is None and kg is None) or value == pytest.approx(kg), text
        assert klass == label, text


def test_mixed_dates(spark):
    july_4 = ["2001-07-04", "2001-7-4", "2001/7/4", "2001 July 04", "July 2001 04", "Jul 2001 4", "2001 Jul 04",
              "4 July 2001", "07/04/2001", "2001 july 4"]
    assert _one_column(spark, july_4, parse_mixed_date) == [dt.date(2001, 7, 4)] * len(july_4)
    assert _one_column(spark, ["13/04/2001"], parse_mixed_date) == [None]  # month first: no 13th month
    bad = ["2001-02-30", "NULL", "July 2001", "4 Jul 2001", "2001-07", " 2001-07-04", "Sept 2001 04"]
    assert _one_column(spark, bad + [None], parse_mixed_date) == [None] * (len(bad) + 1)


def test_uuids_are_canonical_or_null(spark):
    values = [
        "E365689E-C8CD-4E43-8B77-6E46463764DE",
        "{e365689e-c8cd-4e43-8b77-6e46463764de}",
        "e365689ec8cd4e438b776e46463764de",
        "e365689e-c8cd-4e43-8b77-6e46463764d",
        "e365689e-c8cd-4e43-8b77-6e46463764dg",
        "e365689e-c8cd-4e43-8b776-e46463764de",
        None,
    ]
    canonical = "e365689e-c8cd-4e43-8b77-6e46463764de"
    assert _one_column(spark, values, canonical_uuid) == [canonical] * 3 + [None] * 4


def test_card_numbers(spark):
    values = ["??4000000000000011", "0604000000001", "9" * 19, "4x00", "?", "9223372036854775807"]
    assert _one_column(spark, values, whole_number_text) == [
        "4000000000000011",
        "604000000001",
        None,
        None,
        None,
        "9223372036854775807",
    ]


def test_duration_text(spark):
    values = ["8232.6", "59.5", "0", None]
    got = _one_column(spark, values, lambda c: format_duration(c.cast("decimal(20,6)")))
    assert got == [
        '"hours": 2, "minutes": 17, "seconds": 13, "milliseconds": 600',
        '"hours": 0, "minutes": 0, "seconds": 60, "milliseconds": 500',
        '"hours": 0, "minutes": 0, "seconds": 0, "milliseconds": 0',
        '"hours": , "minutes": , "seconds": , "milliseconds": ',
    ]


def _raw(spark, table, rows):
    return spark.createDataFrame(rows, S.RAW_SCHEMAS[table])


def test_users_keep_served_countries_only(spark):
    uuid = "E365689E-C8CD-4E43-8B77-6E46463764DE"
    base = [None, "Ann", "Lee", "1999-03-07", None, "a@b.c", "1 Road", None, "GB", "01", "March 1999 07", uuid]
    rows = []
    for i, country in enumerate(["United Kingdom", "germany", "NULL", None, "United States "]):
        row = list(base)
        row[0] = i
        row[7] = country
        rows.append(tuple(row))
    clean = cleaning.clean_users(_raw(spark, S.RAW_USERS, rows)).collect()
    assert len(clean) == 1
    assert clean[0]["user_uuid"] == uuid.lower()
    assert clean[0]["date_of_birth"] == dt.date(1999, 3, 7)
    assert clean[0]["join_date"] == dt.date(1999, 3, 7)


def test_unreadable_value_in_a_kept_row_fails_the_load(spark):
    row = (1, "Ann", "Lee", "1999-02-30", None, None, None, "Germany", "DE", None, None, "e365689e-c8cd-4e43-8b77-6e46463764de")
    with pytest.raises(PySparkException, match="unreadable date"):
        cleaning.clean_users(_raw(spark, S.RAW_USERS, [row])).collect()
    junk = (2, None, None, "garbage", None, None, None, "X9Q7ZK2M4B", None, None, "garbage", "not-a-uuid")
    assert cleaning.clean_users(_raw(spark, S.RAW_USERS, [junk])).count() == 0


def test_stores_keep_the_web_store_and_repair_staff_typos(spark):
    web = (0, "N/A", "N/A", None, "N/A", "WEB-7720431Q", "325", "2010-06-12", "Web Portal", "N/A", "GB", "Europe")
    shop = (1, "1 High St", "-1.5", None, "Leeds", "AB-00000001", "3n9", "July 2001 04", "Local", "53.8", "GB", "eeEurope")
    junk = (2, "X", "X", None, "X", "X", "X", "X", "X9Q7ZK2M4B", "X", "X", "X")
    rows = {r["store_code"]: r for r in cleaning.clean_stores(_raw(spark, S.RAW_STORES, [web, shop, junk])).collect()}
    assert set(rows) == {"WEB-7720431Q", "AB-00000001"}
    assert rows["WEB-7720431Q"]["address"] is None and rows["WEB-7720431Q"]["longitude"] is None
    assert rows["WEB-7720431Q"]["location"] == "Web" and rows["AB-00000001"]["location"] == "Offline"
    assert rows["AB-00000001"]["staff_numbers"] == 39 and rows["AB-00000001"]["continent"] == "eeEurope"
    bad = (3, None, "1.0", None, None, "CD-1", "4x2", None, "Outlet", "2.0", "DE", "Europe")
    with pytest.raises(PySparkException, match="staff number"):
        cleaning.clean_stores(_raw(spark, S.RAW_STORES, [bad])).collect()


def _product(i, price, weight, removed, code="ab-00000001"):
    return (i, "Thing", price, weight, "pantry", "0000000000001", "2001-07-04", "3F0AD571-8F06-484E-969E-552C86AC2088", removed, code)


def test_products_impute_missing_weights_from_kept_rows(spark):
    rows = [
        _product(0, "£1.00", "0kg", "Still_avaliable", "ab-1"),
        _product(1, "2.50", "6kg", "Still_available", "ab-2"),
        _product(2, "£3.00", None, "Removed", "ab-3"),
        _product(3, "£4.00", "900kg", "removed", "ab-4"),
    ]
    out = {r["product_code"]: r for r in cleaning.clean_products(_raw(spark, S.RAW_PRODUCTS, rows)).collect()}
    assert set(out) == {"AB-1", "AB-2", "AB-3"}
    assert [out[c]["weight_kg"] for c in ("AB-1", "AB-2", "AB-3")] == [0.0, 6.0, 3.0]
    assert [out[c]["still_available"] for c in ("AB-1", "AB-2", "AB-3")] == [True, True, False]
    assert out["AB-2"]["product_price_sterling"] == 2.5
    assert out["AB-3"]["weight_class"] == "Mid_Sized" and out["AB-1"]["weight_class"] == "Light"
    assert out["AB-1"]["uuid"] == "3f0ad571-8f06-484e-969e-552c86ac2088"
    with pytest.raises(PySparkException, match="price"):
        cleaning.clean_products(_raw(spark, S.RAW_PRODUCTS, [_product(9, "£1,299.00", "1kg", "Removed")])).collect()


def test_orders_keep_every_row_and_check_quantity_range(spark):
    row = (0, 0, "A" * 8 + "-AAAA-AAAA-AAAA-" + "A" * 12, None, None, None, 604000000001, "WEB-1", "ab-1", None, 32767)
    out = cleaning.clean_orders(_raw(spark, S.RAW_ORDERS, [row, row])).collect()
    assert len(out) == 2
    assert out[0]["date_uuid"] == "a" * 8 + "-aaaa-aaaa-aaaa-" + "a" * 12
    assert out[0]["user_uuid"] is None and out[0]["card_number"] == "604000000001"
    assert out[0]["product_code"] == "AB-1" and out[0]["product_quantity"] == 32767
    too_many = row[:-1] + (32768,)
    with pytest.raises(PySparkException, match="quantity"):
        cleaning.clean_orders(_raw(spark, S.RAW_ORDERS, [too_many])).collect()


def test_sale_times_unpad_parts_and_build_timestamps(spark):
    rows = [
        ("09:05:00", "03", "2001", "07", "Morning", "D-1"),
        ("9:05:00", "3", "2001", "7", "Morning", "D-2"),
        ("09:05:00", "03", "2001", "07", "Lunch", "D-3"),
    ]
    out = cleaning.clean_dates(_raw(spark, S.RAW_DATES, rows)).orderBy("date_uuid").collect()
    assert len(out) == 2
    for r in out:
        assert (r["year"], r["month"], r["day"]) == ("2001", "3", "7")
        assert r["purchase_date"] == dt.datetime(2001, 3, 7)
        assert r["purchase_datetime"] == dt.datetime(2001, 3, 7, 9, 5)
    assert out[0]["date_uuid"] == "d-1"
    with pytest.raises(PySparkException, match="sale date"):
        cleaning.clean_dates(_raw(spark, S.RAW_DATES, [("09:05:00", "02", "2001", "30", "Evening", "x")])).collect()
    with pytest.raises(PySparkException, match="time of day"):
        cleaning.clean_dates(_raw(spark, S.RAW_DATES, [("25:05:00", "02", "2001", "3", "Evening", "x")])).collect()


def test_checked_casts_narrow_types_and_fail_on_bad_values(spark):
    from tallyhouse.operators.typing import cast_checked

    df = spark.createDataFrame([("32767", "2.5", "x"), (None, None, "y")], "qty string, price string, keep string")
    out = cast_checked(df, {"qty": "short", "price": "double"})
    assert out.schema.simpleString() == "struct<qty:smallint,price:double,keep:string>"
    assert [tuple(r) for r in out.collect()] == [(32767, 2.5, "x"), (None, None, "y")]
    too_big = spark.createDataFrame([("32768",)], "qty string")
    with pytest.raises(PySparkException, match="smallint value in qty"):
        cast_checked(too_big, {"qty": "smallint"}).collect()
