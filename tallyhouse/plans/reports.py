"""The nine business reports over the star schema.

Each report is a function of a :class:`~tallyhouse.plans.star.Star` and
returns a DataFrame. Revenue is always the product's price times the units
sold, summed as an exact decimal and rounded to pennies at the end, halves
away from zero. Ties at a limit are broken by the group keys, ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import format_duration, money
from tallyhouse.operators.relational import (
    FACT_MEASURES,
    QTY_ROWS,
    REVENUE,
    UNITS,
    attach,
    share_of_total,
    summarize_fact,
    summarize_revenue,
    top_k,
    total_by,
)
from tallyhouse.operators.timeline import gap_span, mean_gap_exact
from tallyhouse.plans.cleaning import with_star
from tallyhouse.plans.star import Star

# Country whose store types the country report ranks by default.
DEFAULT_COUNTRY = "DE"
# Rows kept by the top-five reports.
TOP = 5


def stores_by_country(star: Star) -> DataFrame:
    """Stores per country code (the web store included), most first."""
    return (
        star.stores.groupBy("country_code")
        .agg(F.count("country_code").alias("total_num_stores"))
        .select(F.col("country_code").alias("country"), "total_num_stores")
        .orderBy(F.col("total_num_stores").desc(), F.col("country").asc())
    )


def top_localities(star: Star, k: int = TOP) -> DataFrame:
    """The ``k`` localities with the most stores."""
    counted = star.stores.groupBy("locality").agg(F.count("locality").alias("total_no_stores"))
    return top_k(counted, k, [F.col("total_no_stores").desc(), F.col("locality").asc_nulls_last()])


def dated_sales(star: Star, fact_keys: list[str], date_attrs: list[str]) -> DataFrame:
    """Sales reduced per sale and ``fact_keys``, with the sale-time attributes ``date_attrs`` attached.

    Both sides meet unique per key. Exact copies of a sale, however many,
    collapse map-side into one row per task before the shuffle, and repeated
    sale-time rows become a multiplier, never a repeated join match.
    """
    per_sale = summarize_fact(star.orders, ["date_uuid", *fact_keys])
    return attach(per_sale, star.dates, "date_uuid", date_attrs, unique=star.unique_keys)


def dated_revenue(star: Star, fact_keys: list[str], date_attrs: list[str]) -> DataFrame:
    """As :func:`dated_sales`, with the exact revenue: sales are priced before they are reduced."""
    per_sale = summarize_revenue(star.orders, star.products, ["date_uuid", *fact_keys])
    return attach(per_sale, star.dates, "date_uuid", date_attrs, (*FACT_MEASURES, REVENUE), star.unique_keys)


def revenue_by_date_parts(star: Star, parts: list[str]) -> DataFrame:
    """Order rows, units and exact revenue per ``parts`` of the sale-time dimension.

    Sales are reduced per ``date_uuid`` alone, so they meet their sale times
    where that shuffle left them.
    """
    return total_by(dated_revenue(star, [], parts), parts)


def revenue_by_month(star: Star) -> DataFrame:
    """Order rows, units and exact revenue per year and month."""
    parts = ["year", "month"]
    return star.summary("revenue_by_month", lambda: revenue_by_date_parts(star, parts))


def revenue_by_store_attrs(star: Star, attrs: list[str], store_filter=None) -> DataFrame:
    """Order rows, units and exact revenue per store ``attrs``; sales are priced, then reduced per store first."""
    per_store = star.summary("revenue_by_store", lambda: summarize_revenue(star.orders, star.products, ["store_code"]))
    stores = star.stores if store_filter is None else star.stores.filter(store_filter)
    return total_by(attach(per_store, stores, "store_code", attrs, (*FACT_MEASURES, REVENUE)), attrs)


def top_sales_months(star: Star, k: int = TOP) -> DataFrame:
    """The ``k`` calendar months with the most revenue, all years pooled."""
    monthly = total_by(revenue_by_month(star), ["month"])
    best = top_k(monthly, k, [F.col(REVENUE).desc(), F.col("month").asc()])
    return best.select(money(F.col(REVENUE)).alias("total_sales"), "month").orderBy(
        F.col("total_sales").desc(), F.col("month").asc()
    )


def sales_by_channel(star: Star) -> DataFrame:
    """Order rows and units sold through the web store against physical stores."""
    per_store = summarize_fact(star.orders, ["store_code"])
    channel = total_by(attach(per_store, star.stores, "store_code", ["location"]), ["location"])
    return channel.select(
        F.col(QTY_ROWS).alias("number_of_sales"),
        F.col(UNITS).alias("product_quantity_count"),
        "location",
    )


def sales_share_by_store_type(star: Star, places: int | None = 2) -> DataFrame:
    """Revenue per store type and its percentage of all revenue, most first.

    ``places=None`` leaves the percentage unrounded, as used for charts.
    """
    by_type = revenue_by_store_attrs(star, ["store_type"])
    return by_type.select(
        "store_type",
        money(F.col(REVENUE)).alias("total_sales"),
        share_of_total(REVENUE, places).alias("percentage_total"),
    ).orderBy(F.col("total_sales").desc(), F.col("store_type").asc())


def top_sales_year_months(star: Star, k: int = TOP) -> DataFrame:
    """The ``k`` year-and-month pairs with the most revenue."""
    monthly = revenue_by_month(star)
    best = top_k(monthly, k, [F.col(REVENUE).desc(), F.col("year").asc(), F.col("month").asc()])
    return best.select(money(F.col(REVENUE)).alias("total_sales"), "year", "month").orderBy(
        F.col("total_sales").desc(), F.col("year").asc(), F.col("month").asc()
    )


def staff_by_country(star: Star) -> DataFrame:
    """Total staff per store country code, most first (a group with no counts first)."""
    return (
        star.stores.groupBy("country_code")
        .agg(F.sum("staff_numbers").alias("total_staff_numbers"))
        .select("total_staff_numbers", "country_code")
        .orderBy(F.col("total_staff_numbers").desc_nulls_first(), F.col("country_code").asc())
    )


def country_sales_by_store_type(star: Star, country: str = DEFAULT_COUNTRY, k: int | None = TOP) -> DataFrame:
    """Revenue per store type among one country's stores, most first; ``k=None`` keeps every type."""
    by_type = revenue_by_store_attrs(star, ["store_type", "country_code"], F.col("country_code") == F.lit(country))
    order = [F.col(REVENUE).desc(), F.col("store_type").asc()]
    ranked = by_type if k is None else top_k(by_type, k, order)
    return ranked.select(money(F.col(REVENUE)).alias("total_sales"), "store_type", "country_code").orderBy(
        F.col("total_sales").desc(), F.col("store_type").asc()
    )


def time_between_sales(star: Star, k: int = TOP) -> DataFrame:
    """The ``k`` years with the longest mean time between consecutive sales.

    The mean of consecutive gaps is ``(latest - earliest) / (sales - 1)``, an
    aggregate, so no task ever has to sort a whole year of sales. A year
    with one sale has no mean and sorts first.
    """
    spans = gap_span(star.dates, ["year"], "purchase_datetime").withColumn(
        "_mean", mean_gap_exact(F.col("_span_us"), F.col("_timed"))
    )
    best = top_k(spans, k, [F.col("_mean").desc_nulls_first(), F.col("year").asc()])
    return best.select("year", format_duration(F.col("_mean") / F.lit(1000000)).alias("actual_time_taken"), "_mean").orderBy(
        F.col("_mean").desc_nulls_first(), F.col("year").asc()
    ).drop("_mean")


# Reports run, in order, by the report job over a published schema.
BUSINESS_REPORTS = {
    "stores_by_country": stores_by_country,
    "top_localities": top_localities,
    "top_sales_months": top_sales_months,
    "sales_by_channel": sales_by_channel,
    "sales_share_by_store_type": sales_share_by_store_type,
    "top_sales_year_months": top_sales_year_months,
    "staff_by_country": staff_by_country,
    "country_sales_by_store_type": country_sales_by_store_type,
    "time_between_sales": time_between_sales,
}


# ----------------------------------------------------------------- reference SQL
# Each report restated in DuckDB SQL over the cleaned tables, written the
# plain way (row-level joins, a window for the sale gaps). Tests compare the
# reports with them.

REVENUE_SQL = "CAST(p.product_price_sterling AS DECIMAL(18,2)) * o.product_quantity"

STORES_BY_COUNTRY_SQL = with_star("""
SELECT country_code AS country, COUNT(country_code) AS total_num_stores
FROM dim_store_details GROUP BY country_code
ORDER BY total_num_stores DESC, country
""")

TOP_LOCALITIES_SQL = with_star("""
SELECT locality, COUNT(locality) AS total_no_stores
FROM dim_store_details GROUP BY locality
ORDER BY total_no_stores DESC, locality ASC NULLS LAST LIMIT 5
""")

TOP_SALES_MONTHS_SQL = with_star(f"""
SELECT CAST(ROUND(SUM({REVENUE_SQL}), 2) AS DOUBLE) AS total_sales, d.month
FROM fact_orders o
JOIN dim_date_times d ON d.date_uuid = o.date_uuid
JOIN dim_products p ON p.product_code = o.product_code
GROUP BY d.month
ORDER BY SUM({REVENUE_SQL}) DESC, d.month LIMIT 5
""")

SALES_BY_CHANNEL_SQL = with_star("""
SELECT COUNT(o.product_quantity) AS number_of_sales,
       CAST(SUM(o.product_quantity) AS BIGINT) AS product_quantity_count,
       s.location
FROM fact_orders o JOIN dim_store_details s ON s.store_code = o.store_code
GROUP BY s.location
""")

SALES_SHARE_BY_STORE_TYPE_SQL = with_star(f"""
SELECT s.store_type,
       CAST(ROUND(SUM({REVENUE_SQL}), 2) AS DOUBLE) AS total_sales,
       CAST(ROUND(SUM({REVENUE_SQL}) * 100 / SUM(SUM({REVENUE_SQL})) OVER (), 2) AS DOUBLE) AS percentage_total
FROM fact_orders o
JOIN dim_store_details s ON s.store_code = o.store_code
JOIN dim_products p ON p.product_code = o.product_code
GROUP BY s.store_type
ORDER BY total_sales DESC, s.store_type
""")

SALES_SHARE_BY_STORE_TYPE_UNROUNDED_SQL = with_star(f"""
SELECT s.store_type,
       CAST(ROUND(SUM({REVENUE_SQL}), 2) AS DOUBLE) AS total_sales,
       CAST(SUM({REVENUE_SQL}) AS DOUBLE) * 100.0 / CAST(SUM(SUM({REVENUE_SQL})) OVER () AS DOUBLE) AS percentage_total
FROM fact_orders o
JOIN dim_store_details s ON s.store_code = o.store_code
JOIN dim_products p ON p.product_code = o.product_code
GROUP BY s.store_type
ORDER BY total_sales DESC, s.store_type
""")

TOP_SALES_YEAR_MONTHS_SQL = with_star(f"""
SELECT CAST(ROUND(SUM({REVENUE_SQL}), 2) AS DOUBLE) AS total_sales, d.year, d.month
FROM fact_orders o
JOIN dim_date_times d ON d.date_uuid = o.date_uuid
JOIN dim_products p ON p.product_code = o.product_code
GROUP BY d.year, d.month
ORDER BY SUM({REVENUE_SQL}) DESC, d.year, d.month LIMIT 5
""")

STAFF_BY_COUNTRY_SQL = with_star("""
SELECT CAST(SUM(staff_numbers) AS BIGINT) AS total_staff_numbers, country_code
FROM dim_store_details GROUP BY country_code
ORDER BY total_staff_numbers DESC NULLS FIRST, country_code
""")

_COUNTRY_SALES_SQL = f"""
SELECT CAST(ROUND(SUM({REVENUE_SQL}), 2) AS DOUBLE) AS total_sales, s.store_type, s.country_code
FROM fact_orders o
JOIN dim_store_details s ON s.store_code = o.store_code
JOIN dim_products p ON p.product_code = o.product_code
WHERE s.country_code = 'DE'
GROUP BY s.store_type, s.country_code
ORDER BY SUM({REVENUE_SQL}) DESC, s.store_type
"""

COUNTRY_SALES_BY_STORE_TYPE_SQL = with_star(_COUNTRY_SALES_SQL + " LIMIT 5")

COUNTRY_SALES_BY_STORE_TYPE_ALL_SQL = with_star(_COUNTRY_SALES_SQL)

TIME_BETWEEN_SALES_SQL = with_star("""
, gaps AS (
    SELECT year,
           epoch(LEAD(purchase_datetime) OVER (PARTITION BY year ORDER BY purchase_datetime))
             - epoch(purchase_datetime) AS gap
    FROM dim_date_times
), means AS (
    SELECT year, AVG(gap) AS m FROM gaps GROUP BY year
)
SELECT year,
       '"hours": ' || coalesce(CAST(CAST(FLOOR(m / 3600) AS BIGINT) AS VARCHAR), '')
       || ', "minutes": ' || coalesce(CAST(CAST(FLOOR((m % 3600) / 60) AS BIGINT) AS VARCHAR), '')
       || ', "seconds": ' || coalesce(CAST(CAST(ROUND(m % 60) AS BIGINT) AS VARCHAR), '')
       || ', "milliseconds": ' || coalesce(CAST(CAST(ROUND((m * 1000) % 1000) AS BIGINT) AS VARCHAR), '')
       AS actual_time_taken
FROM means
ORDER BY m DESC NULLS FIRST, year LIMIT 5
""")
