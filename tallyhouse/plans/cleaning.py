"""Cleaning the six raw tables into the typed tables of the star schema.

Each table has three parts:

* an allow-list (``keep_*``) that drops junk rows, repeated page headers and
  NULL rows in one filter, pushed down to the scan;
* a list of conversions (``*_conversions``): raw text, its converted value,
  and what it is. A non-NULL input whose conversion is NULL is unreadable;
* the cleaning itself (``clean_*``): one projection converts every column
  and the next checks the results, raising an error that names the first
  unreadable value it meets. Each conversion runs once per value, and a bad
  value fails the job in the same pass over the data.

``carry`` names further columns that pass through cleaning unchanged. With
:data:`UNREADABLE` among them, an unreadable value becomes NULL instead of an
error, and that column tells which rows have one.

Cleaning is row-local: it never shuffles, except for the products' mean
weight, a one-row scalar subquery.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas as S
from tallyhouse.functions.dates import date_from_parts, integer_text, parse_mixed_date, timestamp_from_parts
from tallyhouse.functions.text import (
    canonical_uuid,
    decimal_number,
    fail_if_unreadable,
    null_if_equals,
    parse_currency,
    replace_values,
    small_integer,
    whole_number_text,
)
from tallyhouse.functions.weights import KILO_FACTORS, weight_class, weight_kg

# Known typos in store staff counts and the numbers they stand for.
STAFF_TYPOS = {"J78": "78", "30e": "30", "80R": "80", "A97": "97", "3n9": "39"}
# Misspelling of the availability flag and its repair.
AVAILABILITY_MISSPELLING = ("Still_avaliable", "Still_available")
# Text the store API writes for a missing value.
STORE_MISSING = "N/A"
# Whether a row has a value that cannot be converted; only made when ``carry`` names it.
UNREADABLE = "_unreadable"


@dataclass(frozen=True)
class Conversion:
    """One typed conversion of a raw column."""

    column: str
    raw: Column
    parsed: Column
    what: str

    @property
    def staged(self) -> str:
        return f"_converted_{self.column}"

    def checked(self) -> Column:
        """The converted value, failing the job where the raw value was unreadable."""
        return fail_if_unreadable(F.col(self.staged), self.raw, f"{self.what} in {self.column}")


def _convert(
    kept: DataFrame, conversions: list[Conversion], carry: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, Column]]:
    """Adds every conversion as a column, then its checked value.

    Two projections keep each conversion evaluated once per row: the check
    reads the converted column twice, and Spark does not inline a costly
    expression into a projection that would evaluate it twice.
    """
    staged = kept.withColumns({c.staged: c.parsed for c in conversions})
    if UNREADABLE in carry:
        failed = [c.raw.isNotNull() & F.col(c.staged).isNull() for c in conversions]
        checked = staged.withColumn(UNREADABLE, reduce(lambda a, b: a | b, failed))
    else:
        checked = staged.withColumns({c.staged: c.checked() for c in conversions})
    return checked, {c.column: F.col(c.staged) for c in conversions}


# ----------------------------------------------------------------- users


def is_real_user(countries=S.USER_COUNTRIES) -> Column:
    return F.col("country").isin(list(countries))


def keep_users(raw: DataFrame, countries=S.USER_COUNTRIES) -> DataFrame:
    return raw.filter(is_real_user(countries))


def user_conversions() -> list[Conversion]:
    return [
        Conversion("user_uuid", F.col("user_uuid"), canonical_uuid(F.col("user_uuid")), "UUID"),
        Conversion("date_of_birth", F.col("date_of_birth"), parse_mixed_date(F.col("date_of_birth")), "date"),
        Conversion("join_date", F.col("join_date"), parse_mixed_date(F.col("join_date")), "date"),
    ]


def clean_users(raw: DataFrame, countries=S.USER_COUNTRIES, carry: Sequence[str] = ()) -> DataFrame:
    """Customers of the three served countries, with canonical UUIDs and real dates."""
    kept, conv = _convert(keep_users(raw, countries), user_conversions(), carry)
    return kept.select(
        conv["user_uuid"].alias("user_uuid"),
        "first_name",
        "last_name",
        conv["date_of_birth"].alias("date_of_birth"),
        "company",
        "email_address",
        "address",
        "country",
        "country_code",
        "phone_number",
        conv["join_date"].alias("join_date"),
        *carry,
    )


# ----------------------------------------------------------------- cards


def is_real_card(providers=S.CARD_PROVIDERS) -> Column:
    return F.col("card_provider").isin(list(providers))


def keep_cards(raw: DataFrame, providers=S.CARD_PROVIDERS) -> DataFrame:
    return raw.filter(is_real_card(providers))


def card_conversions() -> list[Conversion]:
    return [
        Conversion("card_number", F.col("card_number"), whole_number_text(F.col("card_number"), "?"), "card number"),
        Conversion(
            "date_payment_confirmed",
            F.col("date_payment_confirmed"),
            parse_mixed_date(F.col("date_payment_confirmed")),
            "date",
        ),
    ]


def clean_cards(raw: DataFrame, providers=S.CARD_PROVIDERS, carry: Sequence[str] = ()) -> DataFrame:
    """Card rows of known providers; numbers lose stray '?' and leading zeros."""
    kept, conv = _convert(keep_cards(raw, providers), card_conversions(), carry)
    return kept.select(
        conv["card_number"].alias("card_number"),
        "expiry_date",
        "card_provider",
        conv["date_payment_confirmed"].alias("date_payment_confirmed"),
        *carry,
    )


# ----------------------------------------------------------------- stores


def is_real_store(store_types=S.STORE_TYPES) -> Column:
    return F.col("store_type").isin(list(store_types))


def keep_stores(raw: DataFrame, store_types=S.STORE_TYPES) -> DataFrame:
    return raw.filter(is_real_store(store_types))


def _store_text(name: str) -> Column:
    return null_if_equals(F.col(name), STORE_MISSING)


def store_conversions(typos=STAFF_TYPOS) -> list[Conversion]:
    staff = _store_text("staff_numbers")
    return [
        Conversion("longitude", _store_text("longitude"), decimal_number(_store_text("longitude")), "coordinate"),
        Conversion("latitude", _store_text("latitude"), decimal_number(_store_text("latitude")), "coordinate"),
        Conversion("staff_numbers", staff, small_integer(replace_values(staff, typos)), "staff number"),
        Conversion("opening_date", _store_text("opening_date"), parse_mixed_date(_store_text("opening_date")), "date"),
    ]


def clean_stores(raw: DataFrame, store_types=S.STORE_TYPES, typos=STAFF_TYPOS, carry: Sequence[str] = ()) -> DataFrame:
    """Stores of known types, 'N/A' as NULL, typed numbers and dates, and the sales channel."""
    kept, conv = _convert(keep_stores(raw, store_types), store_conversions(typos), carry)
    store_type = _store_text("store_type")
    return kept.select(
        _store_text("store_code").alias("store_code"),
        _store_text("address").alias("address"),
        conv["longitude"].alias("longitude"),
        _store_text("locality").alias("locality"),
        conv["staff_numbers"].alias("staff_numbers"),
        conv["opening_date"].alias("opening_date"),
        store_type.alias("store_type"),
        conv["latitude"].alias("latitude"),
        _store_text("country_code").alias("country_code"),
        _store_text("continent").alias("continent"),
        sales_channel(store_type).alias("location"),
        *carry,
    )


def sales_channel(store_type: Column) -> Column:
    """'Web' for the web store's type, 'Offline' for physical types, else NULL."""
    return F.when(store_type == F.lit(S.WEB_STORE_TYPE), F.lit("Web")).when(
        store_type.isin(list(S.PHYSICAL_STORE_TYPES)), F.lit("Offline")
    )


# ----------------------------------------------------------------- products


def repaired_availability(removed: Column) -> Column:
    wrong, right = AVAILABILITY_MISSPELLING
    return F.replace(removed, F.lit(wrong), F.lit(right))


def is_real_product(availability=S.PRODUCT_AVAILABILITY) -> Column:
    """Rows whose repaired availability is allowed.

    Written as a plain list of raw values (each allowed value, plus the
    misspelling of the one it repairs to), so the filter pushes into the
    Parquet scan; it keeps exactly the rows whose repaired value is allowed.
    """
    wrong, right = AVAILABILITY_MISSPELLING
    raw_values = list(availability) + ([wrong] if right in availability else [])
    return F.col("removed").isin(raw_values)


def keep_products(raw: DataFrame, availability=S.PRODUCT_AVAILABILITY) -> DataFrame:
    return raw.filter(is_real_product(availability))


def product_conversions() -> list[Conversion]:
    return [
        Conversion("product_price", F.col("product_price"), parse_currency(F.col("product_price")), "price"),
        Conversion("date_added", F.col("date_added"), parse_mixed_date(F.col("date_added")), "date"),
    ]


def clean_products_unfilled(
    raw: DataFrame, factors=KILO_FACTORS, availability=S.PRODUCT_AVAILABILITY, carry: Sequence[str] = ()
) -> DataFrame:
    """Available and removed products, with NULL for a weight that cannot be read."""
    kept, conv = _convert(keep_products(raw, availability), product_conversions(), carry)
    kept = kept.withColumn("_weight_kg", weight_kg(F.col("weight"), factors))
    return kept.select(
        F.upper("product_code").alias("product_code"),
        "product_name",
        conv["product_price"].alias("product_price_sterling"),
        F.col("_weight_kg").alias("weight_kg"),
        "category",
        "ean",
        conv["date_added"].alias("date_added"),
        F.lower("uuid").alias("uuid"),
        (repaired_availability(F.col("removed")) == F.lit("Still_available")).alias("still_available"),
        weight_class(F.col("_weight_kg")).alias("weight_class"),
        *carry,
    )


def fill_weights(products: DataFrame) -> DataFrame:
    """Gives products without a weight the mean of the others; the mean is a one-row scalar subquery, so no join."""
    # Summed as a decimal, so the mean doesn't depend on the order of the rows.
    mean_weight = products.agg(F.avg(F.col("weight_kg").cast("decimal(28,12)")).cast("double")).scalar()
    filled = products.withColumn("weight_kg", F.coalesce("weight_kg", mean_weight))
    return filled.withColumn("weight_class", weight_class(F.col("weight_kg")))


def clean_products(raw: DataFrame, factors=KILO_FACTORS, availability=S.PRODUCT_AVAILABILITY) -> DataFrame:
    """Available and removed products, prices in pounds and weights in kilograms.

    A weight that cannot be read takes the mean of the readable weights of the
    kept rows.
    """
    return fill_weights(clean_products_unfilled(raw, factors, availability))


# ----------------------------------------------------------------- orders


def order_conversions() -> list[Conversion]:
    qty = F.col("product_quantity")
    return [
        Conversion("date_uuid", F.col("date_uuid"), canonical_uuid(F.col("date_uuid")), "UUID"),
        Conversion("user_uuid", F.col("user_uuid"), canonical_uuid(F.col("user_uuid")), "UUID"),
        Conversion(
            "product_quantity",
            qty,
            F.when(qty.between(-32768, 32767), qty.cast("short")),
            "quantity",
        ),
    ]


def clean_orders(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The sales fact: every row kept, keys normalised to match the dimensions."""
    kept, conv = _convert(raw, order_conversions(), carry)
    return kept.select(
        conv["date_uuid"].alias("date_uuid"),
        conv["user_uuid"].alias("user_uuid"),
        F.col("card_number").cast("string").alias("card_number"),
        "store_code",
        F.upper("product_code").alias("product_code"),
        conv["product_quantity"].alias("product_quantity"),
        *carry,
    )


# ----------------------------------------------------------------- sale times


def is_real_sale_time(periods=S.TIME_PERIODS) -> Column:
    return F.col("time_period").isin(list(periods))


def keep_dates(raw: DataFrame, periods=S.TIME_PERIODS) -> DataFrame:
    return raw.filter(is_real_sale_time(periods))


def _sale_date() -> Column:
    return date_from_parts(F.col("year"), F.col("month"), F.col("day"))


def _sale_date_text() -> Column:
    """The date as written, where all its parts are whole numbers."""
    text = F.concat(F.col("year"), F.lit("-"), F.col("month"), F.lit("-"), F.col("day"))
    return F.when(F.concat(*[integer_text(F.col(part)) for part in DATE_PARTS]).isNotNull(), text)


DATE_PARTS = ("year", "month", "day")
_DAY_ZERO = datetime.date(2000, 1, 1)


def _time_of_day() -> Column:
    """The time of day as a timestamp on a fixed day."""
    return timestamp_from_parts(F.lit(_DAY_ZERO), F.col("timestamp"))


def date_conversions() -> list[Conversion]:
    return [
        *[Conversion(part, F.col(part), integer_text(F.col(part)), "whole number") for part in DATE_PARTS],
        Conversion("purchase_date", _sale_date_text(), _sale_date(), "sale date"),
        Conversion("timestamp", F.col("timestamp"), _time_of_day(), "time of day"),
    ]


def clean_dates(raw: DataFrame, periods=S.TIME_PERIODS, carry: Sequence[str] = ()) -> DataFrame:
    """Sale times of real rows, with unpadded date parts and full wall-clock timestamps."""
    kept, conv = _convert(keep_dates(raw, periods), date_conversions(), carry)
    sale_day = conv["purchase_date"].cast("timestamp_ntz")
    since_midnight = F.timestamp_diff("MICROSECOND", F.lit(_DAY_ZERO).cast("timestamp_ntz"), conv["timestamp"])
    return kept.select(
        F.lower("date_uuid").alias("date_uuid"),
        "timestamp",
        conv["month"].alias("month"),
        conv["year"].alias("year"),
        conv["day"].alias("day"),
        "time_period",
        sale_day.alias("purchase_date"),
        F.timestamp_add("MICROSECOND", since_midnight, sale_day).alias("purchase_datetime"),
        *carry,
    )


# ----------------------------------------------------------------- registry

# Row filter of each raw table's allow-list; the sales fact keeps every row.
KEEP_CONDITIONS = {
    S.RAW_USERS: is_real_user,
    S.RAW_CARDS: is_real_card,
    S.RAW_STORES: is_real_store,
    S.RAW_PRODUCTS: is_real_product,
    S.RAW_ORDERS: lambda: F.lit(True),
    S.RAW_DATES: is_real_sale_time,
}

CONVERSIONS = {
    S.RAW_USERS: user_conversions,
    S.RAW_CARDS: card_conversions,
    S.RAW_STORES: store_conversions,
    S.RAW_PRODUCTS: product_conversions,
    S.RAW_ORDERS: order_conversions,
    S.RAW_DATES: date_conversions,
}

CLEANERS = {
    S.DIM_USERS: clean_users,
    S.DIM_CARDS: clean_cards,
    S.DIM_STORES: clean_stores,
    S.DIM_PRODUCTS: clean_products,
    S.FACT_ORDERS: clean_orders,
    S.DIM_DATES: clean_dates,
}


# ----------------------------------------------------------------- reference SQL
# The cleaned tables restated in DuckDB SQL over the raw tables, registered
# under their own names. Tests compare the Spark cleaning with them, and the
# report statements build on them through ``with_star``.

SQL_DATE_FORMATS = "['%Y-%m-%d', '%Y/%m/%d', '%Y %B %d', '%B %Y %d', '%Y %b %d', '%b %Y %d', '%d %B %Y', '%m/%d/%Y']"


def _sql_date(expr: str) -> str:
    return f"try_strptime({expr}, {SQL_DATE_FORMATS})::DATE"


def sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


DIM_USERS_SQL = f"""
SELECT lower(user_uuid) AS user_uuid, first_name, last_name,
       {_sql_date('date_of_birth')} AS date_of_birth,
       company, email_address, address, country, country_code, phone_number,
       {_sql_date('join_date')} AS join_date
FROM legacy_users
WHERE country IN ({sql_list(S.USER_COUNTRIES)})
"""

DIM_CARD_DETAILS_SQL = f"""
SELECT CAST(CAST(replace(card_number, '?', '') AS BIGINT) AS VARCHAR) AS card_number,
       expiry_date, card_provider,
       {_sql_date('date_payment_confirmed')} AS date_payment_confirmed
FROM card_details
WHERE card_provider IN ({sql_list(S.CARD_PROVIDERS)})
"""

DIM_STORE_DETAILS_SQL = f"""
SELECT NULLIF(store_code, 'N/A') AS store_code,
       NULLIF(address, 'N/A') AS address,
       CAST(NULLIF(longitude, 'N/A') AS DOUBLE) AS longitude,
       NULLIF(locality, 'N/A') AS locality,
       CAST(CASE staff_numbers WHEN 'J78' THEN '78' WHEN '30e' THEN '30' WHEN '80R' THEN '80'
                               WHEN 'A97' THEN '97' WHEN '3n9' THEN '39' ELSE staff_numbers END AS SMALLINT)
           AS staff_numbers,
       {_sql_date("NULLIF(opening_date, 'N/A')")} AS opening_date,
       store_type,
       CAST(NULLIF(latitude, 'N/A') AS DOUBLE) AS latitude,
       NULLIF(country_code, 'N/A') AS country_code,
       NULLIF(continent, 'N/A') AS continent,
       CASE WHEN store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS location
FROM store_details
WHERE store_type IN ({sql_list(S.STORE_TYPES)})
"""

DIM_PRODUCTS_SQL = rf"""
WITH kept AS (
    SELECT *,
           replace(removed, 'Still_avaliable', 'Still_available') AS availability,
           TRY_CAST(regexp_extract(weight, '(\d+.\d+|\d+)', 1) AS DOUBLE)
             * CASE regexp_extract(weight, '[A-Za-z]+')
                 WHEN 'g' THEN 0.001::DOUBLE WHEN 'ml' THEN 0.001::DOUBLE ELSE 1.0::DOUBLE END AS raw_kg
    FROM products
    WHERE replace(removed, 'Still_avaliable', 'Still_available') IN ('Still_available', 'Removed')
), filled AS (
    SELECT *, coalesce(raw_kg, avg(raw_kg) OVER ()) AS kg FROM kept
)
SELECT upper(product_code) AS product_code, product_name,
       CAST(replace(product_price, '£', '') AS DOUBLE) AS product_price_sterling,
       kg AS weight_kg, category, ean,
       {_sql_date('date_added')} AS date_added,
       lower(uuid) AS uuid,
       availability = 'Still_available' AS still_available,
       CASE WHEN kg >= 0 AND kg < 2 THEN 'Light'
            WHEN kg >= 2 AND kg < 40 THEN 'Mid_Sized'
            WHEN kg >= 40 AND kg < 140 THEN 'Heavy'
            WHEN kg >= 140 THEN 'Truck_Required' END AS weight_class
FROM filled
"""

ORDERS_TABLE_SQL = """
SELECT lower(date_uuid) AS date_uuid, lower(user_uuid) AS user_uuid,
       CAST(card_number AS VARCHAR) AS card_number, store_code,
       upper(product_code) AS product_code,
       CAST(product_quantity AS SMALLINT) AS product_quantity
FROM orders_table
"""

DIM_DATE_TIMES_SQL = f"""
SELECT lower(date_uuid) AS date_uuid, "timestamp",
       CAST(CAST(month AS INTEGER) AS VARCHAR) AS month,
       CAST(CAST(year AS INTEGER) AS VARCHAR) AS year,
       CAST(CAST(day AS INTEGER) AS VARCHAR) AS day,
       time_period,
       CAST(make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS TIMESTAMP)
           AS purchase_date,
       make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER))
           + CAST("timestamp" AS TIME) AS purchase_datetime
FROM date_details
WHERE time_period IN ({sql_list(S.TIME_PERIODS)})
"""

# The cleaned star schema as common table expressions; the fact is named
# ``fact_orders`` so that it does not shadow the raw ``orders_table``.
STAR_SQL_CTES = f"""
dim_users AS ({DIM_USERS_SQL}),
dim_card_details AS ({DIM_CARD_DETAILS_SQL}),
dim_store_details AS ({DIM_STORE_DETAILS_SQL}),
dim_products AS ({DIM_PRODUCTS_SQL}),
fact_orders AS ({ORDERS_TABLE_SQL}),
dim_date_times AS ({DIM_DATE_TIMES_SQL})
"""


def with_star(select: str) -> str:
    """A statement over the cleaned star schema."""
    return f"WITH {STAR_SQL_CTES}\n{select}"
