"""Reusable relational operators for the fact-to-dimension reports.

The sales fact is by far the largest table and its keys are skewed (the web
store alone takes a large share of rows). The pattern used throughout is:

1. **pre-aggregate** the fact to the grain a report needs (for example
   ``store_code, product_code``). Spark's partial aggregation collapses hot
   keys and exact copies on the map side, before anything is shuffled;
2. **attach** dimension attributes by joining the much smaller aggregate.
   A dimension is itself reduced to distinct ``key, attributes`` with a copy
   count, and measures are multiplied by it, which gives exactly the result
   of the row-level inner join without materialising repeated matches;
3. aggregate again to the report's groups.

Join strategy is left to adaptive execution: it broadcasts a side only when
its measured shuffle output is below the broadcast threshold, and otherwise
sort-merge joins with skewed partitions split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import exact_price, money, percentage

# Measures carried by a pre-aggregated fact.
ORDER_ROWS = "order_rows"
UNITS = "units"
QTY_ROWS = "qty_rows"
REVENUE = "revenue"
FACT_MEASURES = (ORDER_ROWS, UNITS, QTY_ROWS)
_COPIES = "_copies"
# Tasks that share the sales of one product when they are priced.
SPREAD = 8


def summarize_fact(fact: DataFrame, keys: Sequence[str], quantity: str = "product_quantity") -> DataFrame:
    """Fact rows per ``keys``: row count, units sold and rows with a quantity."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(ORDER_ROWS),
        F.sum(quantity).alias(UNITS),
        F.count(quantity).alias(QTY_ROWS),
    )


def attach(
    measures: DataFrame,
    dim: DataFrame,
    key: str,
    attrs: Sequence[str],
    weighted: Sequence[str] = FACT_MEASURES,
    unique: bool = False,
) -> DataFrame:
    """Inner-joins dimension ``attrs`` on ``key``; repeated dimension rows multiply the measures.

    Where keys are known to be ``unique``, the dimension has no copies to reduce,
    and its rows are moved for the join alone.
    """
    if unique:
        distinct_dim = dim.select(key, *attrs, F.lit(1).cast("long").alias(_COPIES))
    else:
        distinct_dim = dim.groupBy(key, *attrs).agg(F.count(F.lit(1)).alias(_COPIES))
    joined = measures.join(distinct_dim, on=key, how="inner")
    keep = [c for c in measures.columns if c not in weighted]
    return joined.select(
        *keep,
        *[a for a in attrs if a not in keep],
        *[(F.col(m) * F.col(_COPIES)).alias(m) for m in weighted if m in measures.columns],
    )


def add_revenue(
    measures: DataFrame,
    products: DataFrame,
    attrs: Sequence[str] = (),
    weighted: Sequence[str] = FACT_MEASURES,
) -> DataFrame:
    """Attaches product ``attrs`` and the exact revenue, price times units."""
    joined = attach(measures, products, "product_code", ["product_price_sterling", *attrs], weighted)
    return joined.withColumn(REVENUE, exact_price(F.col("product_price_sterling")) * F.col(UNITS)).drop(
        "product_price_sterling"
    )


def summarize_revenue(fact: DataFrame, products: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fact rows with a known product per ``keys``: the fact's measures and the exact revenue.

    Sales are priced row by row, so they are shuffled by ``keys`` alone. Repeated
    products add up to one row before, which gives what the join with each of
    them would. Where products are too many to broadcast, the sales of one
    product are dealt over several tasks by the partition they were read in.
    """
    spread = F.explode(F.array(*[F.lit(i) for i in range(SPREAD)]))
    prices = (
        products.select("product_code", exact_price(F.col("product_price_sterling")).alias("_price"), spread.alias("_spread"))
        .groupBy("product_code", "_spread")
        .agg(F.count(F.lit(1)).alias(_COPIES), F.sum("_price").alias("_price"))
    )
    priced = fact.withColumn("_spread", F.spark_partition_id() % SPREAD).join(prices, ["product_code", "_spread"])
    quantity = F.col("product_quantity")
    return priced.groupBy(*keys).agg(
        F.sum(_COPIES).alias(ORDER_ROWS),
        F.sum(quantity * F.col(_COPIES)).alias(UNITS),
        F.sum(F.when(quantity.isNotNull(), F.col(_COPIES)).otherwise(0)).alias(QTY_ROWS),
        F.sum(F.col("_price") * quantity).alias(REVENUE),
    )


def total_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = (ORDER_ROWS, UNITS, QTY_ROWS, REVENUE)) -> DataFrame:
    """Sums the given measures per ``keys``."""
    present = [m for m in measures if m in df.columns]
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in present])


def share_of_total(measure: str, places: int | None = 2) -> Column:
    """A group's share, in percent, of the measure summed over all groups.

    Use on an already aggregated frame: the window spans all its rows, one
    per group, so its single partition holds only as many rows as groups.
    """
    return percentage(F.col(measure), F.sum(measure).over(Window.partitionBy()), places)


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k, then a merge."""
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """Rows numbered 1, 2, ... within each partition by ``order``, keeping the first ``k``."""
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).filter(F.col(name) <= k)


def rounded_money(measure: str = REVENUE, name: str = "total_sales") -> Column:
    return money(F.col(measure)).alias(name)
