"""A history of product prices, merged from successive deliveries of the product file.

The product dimension holds today's price only. The history has one row per
product and price: from the delivery that brought it (``valid_from``) to the one
that changed it or lacked the product (``valid_to``, exclusive; NULL while it
holds), so past sales keep the price of their day.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import exact_price, money
from tallyhouse.operators.relational import ORDER_ROWS, UNITS, attach, summarize_fact, total_by
from tallyhouse.plans.star import Star
from tallyhouse.plans.warehouse import warehouse_root
from tallyhouse.sources.sinks import NothingPublished, latest_version, read_version, write_and_publish

TABLE = "product_prices"
PRICE = "product_price_sterling"
SCHEMA = f"product_code string, valid_from date, valid_to date, {PRICE} double"


def merged(history: DataFrame, delivery: DataFrame, day: datetime.date) -> DataFrame:
    """``history`` with the prices that ``delivery`` brought on ``day``.

    Rows of ``delivery`` without a code, or with a code that several rows have,
    are left out. A delivery that is merged again changes nothing.
    """
    known = delivery.where(F.col("product_code").isNotNull()).groupBy("product_code")
    known = known.agg(F.count("*").alias("rows"), F.first(PRICE).alias("price")).where("rows = 1")
    current = F.col("valid_to").isNull()
    met = history.where(current).join(known, "product_code", "full")
    same = F.col("valid_from").isNotNull() & F.col("rows").isNotNull() & F.col(PRICE).eqNullSafe(F.col("price"))
    today = F.lit(day)
    # An open version is kept or closed, and a new one begins where the price isn't the same.
    old = F.struct("valid_from", F.when(~same, today).alias("valid_to"), PRICE)
    new = F.struct(today.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.col("price").alias(PRICE))
    versions = F.array(F.when(F.col("valid_from").isNotNull(), old), F.when(F.col("rows").isNotNull() & ~same, new))
    changed = met.select("product_code", F.explode(F.array_compact(versions)).alias("version")).select("product_code", "version.*")
    return history.where(~current).unionByName(changed)


def merge_delivery(
    spark: SparkSession, source_dir: str, delivery: DataFrame, day: datetime.date, warehouse: str | None = None
) -> DataFrame:
    """Merges a delivery (``product_code``, ``product_price_sterling``) into the published history and returns it.

    Deliveries come in order of their days; one that is older than the latest change is refused.
    """
    root = f"{warehouse_root(spark, source_dir, warehouse)}/tables/{TABLE}"
    try:
        history = read_version(spark, root, latest_version(spark, root), [TABLE])[TABLE]
    except NothingPublished:
        history = spark.createDataFrame([], SCHEMA)
    latest = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0]
    if latest is not None and day < latest:
        raise ValueError(f"the delivery of {day} is older than the last change of prices on {latest}")
    _, written = write_and_publish(spark, root, {TABLE: merged(history, delivery, day)})
    return written[TABLE]


def sales_at_past_prices(history: DataFrame, star: Star) -> DataFrame:
    """Units sold of each product while each of its prices held, and what they came to."""
    per_sale = summarize_fact(star.orders, ["date_uuid", "product_code"])
    dated = attach(per_sale, star.dates, "date_uuid", ["purchase_date"])
    # One row per product and day, however often it sold.
    daily = total_by(dated, ["product_code", "purchase_date"]).select(
        F.col("product_code").alias("sold_code"), F.col("purchase_date").cast("date").alias("day"), UNITS
    )
    held = (F.col("product_code") == F.col("sold_code")) & (F.col("day") >= F.col("valid_from"))
    held &= F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))
    sold = history.join(daily, held, "left").groupBy("product_code", "valid_from", "valid_to", PRICE).agg(F.sum(UNITS).alias(UNITS))
    units = F.coalesce(UNITS, F.lit(0)).cast("long")
    return sold.select(
        "product_code", "valid_from", "valid_to", PRICE, units.alias("units"), money(exact_price(F.col(PRICE)) * units).alias("total_sales")
    )
