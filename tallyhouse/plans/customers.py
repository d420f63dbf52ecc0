"""Reports that tell customers, and the products they buy, apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.grades import with_grade
from tallyhouse.operators.relational import rank_within
from tallyhouse.plans import analytics
from tallyhouse.plans.cleaning import with_star
from tallyhouse.plans.star import Star
from tallyhouse.session import shared_dir

# Products of one customer that are paired in one go.
PRODUCT_BLOCK = 200
# Buyers of one product whose other purchases are counted in one task.
BUYERS_PER_TASK = 100_000


def score_customers(star: Star) -> DataFrame:
    """Grades every customer from 1 to 5 by how recently, how often and how much they bought."""
    customers = analytics.customer_order_summary(star)
    # The grades go over the summary several times, so it is stored once.
    shared_dir(customers.sparkSession)
    customers = customers.checkpoint()
    scored = customers.select("user_uuid", "last_purchase", "order_rows", "total_sales")
    for column, score in (("last_purchase", "recency"), ("order_rows", "frequency"), ("total_sales", "monetary")):
        scored = with_grade(scored, column, f"{score}_score")
    return scored


def numbered_products(orders: DataFrame) -> DataFrame:
    """Every product sold, with a ``number`` that sorts as its code does. The numbers are stored, so they stay the same."""
    products = orders.select("product_code").where("product_code is not null").distinct().sort("product_code")
    shared_dir(products.sparkSession)
    return products.select("product_code", F.monotonically_increasing_id().alias("number")).checkpoint()


def shared_buyers(
    orders: DataFrame, block: int = PRODUCT_BLOCK, spread: int = BUYERS_PER_TASK, numbers: DataFrame | None = None
) -> DataFrame:
    """For every two products with a common buyer, ``first`` < ``second`` and how many buyers they share.

    ``first_buyers`` and ``second_buyers`` count the buyers of each. With ``numbers``
    (``product_code`` and ``number``), pairs hold products by number, which takes less
    room than their codes; sales are joined once for a product's number and its buyers.

    A customer's products are cut into blocks, and the pairs of blocks are dealt out
    before products are paired. So no task makes all pairs of a customer who bought
    very many products.

    A product then gets one list per customer of what else they bought, which is far
    less to move than a row for each pair. Lists of a product with more than
    ``spread`` buyers are split by the other product, over as many tasks as it takes.
    """
    bought = orders.where(F.col("user_uuid").isNotNull() & F.col("product_code").isNotNull())
    bought = bought.select("product_code", "user_uuid").distinct()
    buyers = bought.groupBy("product_code").agg(F.count("*").alias("buyers"))
    if numbers is not None:
        buyers = buyers.join(numbers, "product_code")
    code = F.col("product_code" if numbers is None else "number")
    product = F.struct(code.alias("product_code"), "buyers")
    baskets = bought.join(buyers, "product_code").groupBy("user_uuid").agg(F.array_sort(F.collect_list(product)).alias("products"))
    baskets = baskets.where(F.size("products") > 1)
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(block))
    blocks = baskets.select("products", F.explode(starts).alias("start"), starts.alias("starts"))
    blocks = blocks.select("products", "start", F.explode(F.filter("starts", lambda other: other >= F.col("start"))).alias("other"))
    dealt = blocks.select(
        F.slice("products", F.col("start"), F.lit(block)).alias("left"), F.slice("products", F.col("other"), F.lit(block)).alias("right")
    ).repartition("left", "right")

    ways = F.ceil(F.col("first_buyers") / spread)
    lists = dealt.select(F.inline("left").alias("first", "first_buyers"), "right")
    lists = lists.withColumn("way", F.explode(F.sequence(F.lit(0).cast("long"), ways - 1)))
    others = F.filter(
        "right",
        lambda other: (other["product_code"] > F.col("first")) & (F.pmod(F.xxhash64(other["product_code"]), ways) == F.col("way")),
    )
    lists = lists.select("first", "first_buyers", "way", others.alias("others")).where(F.size("others") > 0)
    lists = lists.select(
        "first", "first_buyers", "way", F.col("others.product_code").alias("second"), F.col("others.buyers").alias("second_buyers")
    ).repartition("first", "way")
    pairs = lists.select("first", "first_buyers", "way", F.inline(F.arrays_zip("second", "second_buyers")))
    counted = pairs.groupBy("first", "way", "second", "first_buyers", "second_buyers").agg(F.count("*").alias("shared_buyers"))
    return counted.select("first", "second", "shared_buyers", "first_buyers", "second_buyers")


def products_bought_by_same_customers(star: Star, k: int = 10) -> DataFrame:
    """For each product, the ``k`` others whose buyers overlap most with its own."""
    products = numbered_products(star.orders)
    pairs = shared_buyers(star.orders, numbers=products)
    shared = F.col("shared_buyers")
    similarity = shared / (F.col("first_buyers") + F.col("second_buyers") - shared)
    rated = pairs.select("first", "second", "shared_buyers", similarity.alias("similarity"))
    both = rated.select(F.col("first").alias("product"), F.col("second").alias("other_product"), "shared_buyers", "similarity").unionAll(
        rated.select("second", "first", "shared_buyers", "similarity")
    )
    ranked = rank_within(both, ["product"], [F.col("similarity").desc(), F.col("other_product")], k)
    for side in ("product", "other_product"):
        ranked = ranked.join(products.select(F.col("number").alias(side), F.col("product_code").alias(f"{side}_code")), side)
    return ranked.select("product_code", "rank", "other_product_code", "shared_buyers", "similarity")


PRODUCTS_BOUGHT_BY_SAME_CUSTOMERS_SQL = with_star("""
, bought AS (
    SELECT DISTINCT product_code, user_uuid FROM fact_orders WHERE user_uuid IS NOT NULL
), buyers AS (
    SELECT product_code, COUNT(*) AS n FROM bought GROUP BY product_code
), pairs AS (
    SELECT a.product_code, b.product_code AS other_product_code, COUNT(*) AS shared_buyers
    FROM bought a JOIN bought b ON a.user_uuid = b.user_uuid AND a.product_code <> b.product_code
    GROUP BY ALL
), rated AS (
    SELECT p.*, shared_buyers / (x.n + y.n - shared_buyers) AS similarity
    FROM pairs p JOIN buyers x ON x.product_code = p.product_code JOIN buyers y ON y.product_code = p.other_product_code
)
SELECT product_code,
       CAST(ROW_NUMBER() OVER (PARTITION BY product_code ORDER BY similarity DESC, other_product_code) AS INTEGER) AS rank,
       other_product_code, shared_buyers, similarity
FROM rated QUALIFY rank <= 10
""")

SCORE_CUSTOMERS_SQL = f"""
WITH customers AS ({analytics.CUSTOMER_ORDER_SUMMARY_SQL})
SELECT user_uuid, last_purchase, order_rows, total_sales,
       CAST(1 + (5 * (RANK() OVER (ORDER BY last_purchase NULLS FIRST) - 1)) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY order_rows NULLS FIRST) - 1)) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (RANK() OVER (ORDER BY total_sales NULLS FIRST) - 1)) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM customers
"""
