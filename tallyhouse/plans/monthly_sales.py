"""One wide sales table, stored by the month of the sale.

The fact has no date of its own, so each report by month or day joins it to the
sale times, a table as large. Here that join is done once. Reports over a range
of months then read the folders of those months only.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.cleaning import with_star
from tallyhouse.plans.star import Star
from tallyhouse.plans.warehouse import warehouse_root
from tallyhouse.session import apply_job_settings
from tallyhouse.sources.sinks import latest_version, read_version, write_and_publish

TABLE = "sales_by_month"


def wide_sales(star: Star) -> DataFrame:
    """Every sale with the columns of its sale time, store and product that reports group by.

    Sales without a match keep NULLs; a key that several dimension rows hold
    gives a row for each.
    """
    dates = star.dates.select("date_uuid", "purchase_date", "purchase_datetime")
    stores = star.stores.select("store_code", "store_type", "location", "country_code")
    products = star.products.select("product_code", "category", "product_price_sterling")
    joined = star.orders.join(stores, "store_code", "left").join(products, "product_code", "left").join(dates, "date_uuid", "left")
    return joined.select(
        F.trunc("purchase_date", "month").alias("sale_month"),
        "purchase_datetime",
        "user_uuid",
        "card_number",
        "store_code",
        "store_type",
        "location",
        "country_code",
        "product_code",
        "category",
        "product_quantity",
        (F.col("product_price_sterling") * F.col("product_quantity")).alias("sale_amount"),
    )


def _root(spark: SparkSession, source_dir: str, warehouse: str | None) -> str:
    return f"{warehouse_root(spark, source_dir, warehouse)}/tables/{TABLE}"


def publish_sales_by_month(spark: SparkSession, source_dir: str, warehouse: str | None = None, star: Star | None = None) -> DataFrame:
    """Builds the table from ``star`` (by default the raw tables), replaces its last version and returns it."""
    apply_job_settings(spark)
    sales = wide_sales(star or Star.from_raw(spark, source_dir))
    _, written = write_and_publish(spark, _root(spark, source_dir, warehouse), {TABLE: sales}, stored_by=["sale_month"])
    return written[TABLE].select(*sales.columns)


def sales_between(
    spark: SparkSession, source_dir: str, first: datetime.date, last: datetime.date, warehouse: str | None = None
) -> DataFrame:
    """The published sales of all months from that of ``first`` to that of ``last``; other months aren't read."""
    root = _root(spark, source_dir, warehouse)
    sales = read_version(spark, root, latest_version(spark, root), [TABLE])[TABLE]
    return sales.where(F.col("sale_month").between(first.replace(day=1), last))


PUBLISH_SALES_BY_MONTH_SQL = with_star("""
SELECT CAST(date_trunc('month', d.purchase_date) AS DATE) AS sale_month, d.purchase_datetime,
       o.user_uuid, o.card_number, o.store_code, s.store_type, s.location, s.country_code,
       o.product_code, p.category, o.product_quantity,
       p.product_price_sterling * o.product_quantity AS sale_amount
FROM fact_orders o
LEFT JOIN dim_date_times d ON d.date_uuid = o.date_uuid
LEFT JOIN dim_store_details s ON s.store_code = o.store_code
LEFT JOIN dim_products p ON p.product_code = o.product_code
""")
