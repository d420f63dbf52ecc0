"""Stores compared with the stores around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.places import nearest_places
from tallyhouse.plans import analytics
from tallyhouse.plans.cleaning import with_star
from tallyhouse.plans.star import Star


def nearest_stores(star: Star, k: int = 5) -> DataFrame:
    """For every store with a place, the ``k`` nearest others and what both take."""
    single = star.stores.groupBy("store_code").agg(
        F.count("*").alias("rows"), F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude")
    )
    placed = single.where("rows = 1 AND store_code IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    near = nearest_places(placed.drop("rows"), "store_code", k)
    sales = analytics.revenue_per_staff_member(star).select("store_code", "total_sales")
    other = sales.select(F.col("store_code").alias("other_store_code"), F.col("total_sales").alias("other_total_sales"))
    return near.join(sales, "store_code").join(other, "other_store_code").select(
        "store_code", "rank", "other_store_code", "distance_km", "total_sales", "other_total_sales"
    )


NEAREST_STORES_SQL = with_star(f"""
, placed AS (
    SELECT store_code, any_value(latitude) AS latitude, any_value(longitude) AS longitude
    FROM dim_store_details WHERE store_code IS NOT NULL GROUP BY store_code
    HAVING COUNT(*) = 1 AND any_value(latitude) BETWEEN -90 AND 90 AND any_value(longitude) BETWEEN -180 AND 180
), apart AS (
    SELECT a.store_code, b.store_code AS other_store_code,
           2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
    FROM placed a JOIN placed b ON a.store_code <> b.store_code
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY store_code ORDER BY distance_km, other_store_code) AS rank FROM apart
), sales AS (SELECT store_code, total_sales FROM ({analytics.REVENUE_PER_STAFF_MEMBER_SQL}))
SELECT r.store_code, CAST(r.rank AS INTEGER) AS rank, r.other_store_code, r.distance_km,
       s.total_sales, o.total_sales AS other_total_sales
FROM ranked r JOIN sales s ON s.store_code = r.store_code JOIN sales o ON o.store_code = r.other_store_code
WHERE r.rank <= 5
""")
