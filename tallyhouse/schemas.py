"""Table names, valid-value domains, length bounds and keys of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw input tables, as the extract step lands them.
RAW_USERS = "legacy_users"
RAW_CARDS = "card_details"
RAW_STORES = "store_details"
RAW_PRODUCTS = "products"
RAW_ORDERS = "orders_table"
RAW_DATES = "date_details"
RAW_TABLES = (RAW_USERS, RAW_CARDS, RAW_STORES, RAW_PRODUCTS, RAW_ORDERS, RAW_DATES)

# Warehouse tables of the star schema.
DIM_USERS = "dim_users"
DIM_CARDS = "dim_card_details"
DIM_STORES = "dim_store_details"
DIM_PRODUCTS = "dim_products"
FACT_ORDERS = "orders_table"
DIM_DATES = "dim_date_times"
STAR_TABLES = (DIM_USERS, DIM_CARDS, DIM_STORES, DIM_PRODUCTS, FACT_ORDERS, DIM_DATES)

# Raw table each warehouse table is cleaned from.
SOURCE_OF = {
    DIM_USERS: RAW_USERS,
    DIM_CARDS: RAW_CARDS,
    DIM_STORES: RAW_STORES,
    DIM_PRODUCTS: RAW_PRODUCTS,
    FACT_ORDERS: RAW_ORDERS,
    DIM_DATES: RAW_DATES,
}

# Allow-lists: one column per raw table decides whether a row is real.
# Countries of real customers.
USER_COUNTRIES = ("United Kingdom", "Germany", "United States")
# Card providers that appear on real card rows.
CARD_PROVIDERS = (
    "American Express",
    "Diners Club / Carte Blanche",
    "Discover",
    "JCB 15 digit",
    "JCB 16 digit",
    "Maestro",
    "Mastercard",
    "VISA 13 digit",
    "VISA 16 digit",
    "VISA 19 digit",
)
# Physical store types, then the web store's type.
PHYSICAL_STORE_TYPES = ("Local", "Super Store", "Mall Kiosk", "Outlet")
WEB_STORE_TYPE = "Web Portal"
STORE_TYPES = PHYSICAL_STORE_TYPES + (WEB_STORE_TYPE,)
# Product availability, after the misspelling is repaired.
PRODUCT_AVAILABILITY = ("Still_available", "Removed")
# Parts of the day a sale can fall in.
TIME_PERIODS = ("Evening", "Morning", "Late_Hours", "Midday")

# Declared text lengths of warehouse columns, in characters.
LENGTH_BOUNDS = {
    FACT_ORDERS: {"card_number": 19, "store_code": 12, "product_code": 11},
    DIM_USERS: {"first_name": 255, "last_name": 255, "country_code": 3},
    DIM_STORES: {
        "locality": 255,
        "store_code": 12,
        "store_type": 255,
        "country_code": 2,
        "continent": 255,
    },
    DIM_PRODUCTS: {"ean": 17, "product_code": 11, "weight_class": 14},
    DIM_DATES: {"month": 2, "year": 4, "day": 2, "time_period": 10},
    DIM_CARDS: {"card_number": 19, "expiry_date": 5},
}

# Primary key of each dimension; the fact references each by the same name.
PRIMARY_KEYS = {
    DIM_USERS: "user_uuid",
    DIM_CARDS: "card_number",
    DIM_STORES: "store_code",
    DIM_PRODUCTS: "product_code",
    DIM_DATES: "date_uuid",
}

# Final column types of the star schema, in column order.
STAR_SCHEMAS = {
    DIM_USERS: T.StructType(
        [
            T.StructField("user_uuid", T.StringType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("date_of_birth", T.DateType()),
            T.StructField("company", T.StringType()),
            T.StructField("email_address", T.StringType()),
            T.StructField("address", T.StringType()),
            T.StructField("country", T.StringType()),
            T.StructField("country_code", T.StringType()),
            T.StructField("phone_number", T.StringType()),
            T.StructField("join_date", T.DateType()),
        ]
    ),
    DIM_CARDS: T.StructType(
        [
            T.StructField("card_number", T.StringType()),
            T.StructField("expiry_date", T.StringType()),
            T.StructField("card_provider", T.StringType()),
            T.StructField("date_payment_confirmed", T.DateType()),
        ]
    ),
    DIM_STORES: T.StructType(
        [
            T.StructField("store_code", T.StringType()),
            T.StructField("address", T.StringType()),
            T.StructField("longitude", T.DoubleType()),
            T.StructField("locality", T.StringType()),
            T.StructField("staff_numbers", T.ShortType()),
            T.StructField("opening_date", T.DateType()),
            T.StructField("store_type", T.StringType()),
            T.StructField("latitude", T.DoubleType()),
            T.StructField("country_code", T.StringType()),
            T.StructField("continent", T.StringType()),
            T.StructField("location", T.StringType()),
        ]
    ),
    DIM_PRODUCTS: T.StructType(
        [
            T.StructField("product_code", T.StringType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("product_price_sterling", T.DoubleType()),
            T.StructField("weight_kg", T.DoubleType()),
            T.StructField("category", T.StringType()),
            T.StructField("ean", T.StringType()),
            T.StructField("date_added", T.DateType()),
            T.StructField("uuid", T.StringType()),
            T.StructField("still_available", T.BooleanType()),
            T.StructField("weight_class", T.StringType()),
        ]
    ),
    FACT_ORDERS: T.StructType(
        [
            T.StructField("date_uuid", T.StringType()),
            T.StructField("user_uuid", T.StringType()),
            T.StructField("card_number", T.StringType()),
            T.StructField("store_code", T.StringType()),
            T.StructField("product_code", T.StringType()),
            T.StructField("product_quantity", T.ShortType()),
        ]
    ),
    DIM_DATES: T.StructType(
        [
            T.StructField("date_uuid", T.StringType()),
            T.StructField("timestamp", T.StringType()),
            T.StructField("month", T.StringType()),
            T.StructField("year", T.StringType()),
            T.StructField("day", T.StringType()),
            T.StructField("time_period", T.StringType()),
            T.StructField("purchase_date", T.TimestampNTZType()),
            T.StructField("purchase_datetime", T.TimestampNTZType()),
        ]
    ),
}

# Raw input schemas, as landed by the extract step (all text unless noted).
_S = T.StringType()
_L = T.LongType()
RAW_SCHEMAS = {
    RAW_USERS: T.StructType(
        [T.StructField("index", _L)]
        + [
            T.StructField(n, _S)
            for n in (
                "first_name",
                "last_name",
                "date_of_birth",
                "company",
                "email_address",
                "address",
                "country",
                "country_code",
                "phone_number",
                "join_date",
                "user_uuid",
            )
        ]
    ),
    RAW_CARDS: T.StructType(
        [T.StructField(n, _S) for n in ("card_number", "expiry_date", "card_provider", "date_payment_confirmed")]
    ),
    RAW_STORES: T.StructType(
        [T.StructField("index", _L)]
        + [
            T.StructField(n, _S)
            for n in (
                "address",
                "longitude",
                "lat",
                "locality",
                "store_code",
                "staff_numbers",
                "opening_date",
                "store_type",
                "latitude",
                "country_code",
                "continent",
            )
        ]
    ),
    RAW_PRODUCTS: T.StructType(
        [T.StructField("unnamed_0", _L)]
        + [
            T.StructField(n, _S)
            for n in (
                "product_name",
                "product_price",
                "weight",
                "category",
                "ean",
                "date_added",
                "uuid",
                "removed",
                "product_code",
            )
        ]
    ),
    RAW_ORDERS: T.StructType(
        [
            T.StructField("level_0", _L),
            T.StructField("index", _L),
            T.StructField("date_uuid", _S),
            T.StructField("first_name", _S),
            T.StructField("last_name", _S),
            T.StructField("user_uuid", _S),
            T.StructField("card_number", _L),
            T.StructField("store_code", _S),
            T.StructField("product_code", _S),
            T.StructField("unnamed_1", _S),
            T.StructField("product_quantity", _L),
        ]
    ),
    RAW_DATES: T.StructType(
        [T.StructField(n, _S) for n in ("timestamp", "month", "year", "day", "time_period", "date_uuid")]
    ),
}
