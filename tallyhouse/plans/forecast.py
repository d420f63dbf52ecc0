"""A forecast of units per product category and month, tested on the last twelve months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.relational import UNITS, attach, total_by
from tallyhouse.plans.reports import dated_sales
from tallyhouse.plans.star import Star

# A forecast is the mean of the same month over one of these numbers of years.
YEARS = (1, 2, 3, 5, 8, 12)


def monthly_units(star: Star) -> DataFrame:
    """Units sold per ``category`` and ``place``, the number of months since year 0."""
    dated = total_by(dated_sales(star, ["product_code"], ["year", "month"]), ["year", "month", "product_code"])
    sold = attach(dated, star.products, "product_code", ["category"])
    place = (F.col("year").cast("int") * 12 + F.col("month").cast("int") - 1).alias("place")
    sold = sold.select("category", place, UNITS).where(F.col("category").isNotNull() & F.col("place").isNotNull())
    return sold.groupBy("category", "place").agg(F.sum(UNITS).alias(UNITS))


def _best(errors: list[Column]) -> Column:
    """The place in ``YEARS`` of the least error; the first of equal ones."""
    return F.array_min(F.array(*[F.struct(F.coalesce(e, F.lit(0.0)), F.lit(i).alias("years")) for i, e in enumerate(errors)]))["years"]


def forecast_units_by_category(star: Star) -> DataFrame:
    """Per category and month, units sold and forecast: twelve months to test it, then the next twelve.

    A month is forecast as the mean of the same month in earlier years. How many
    years count is what fitted best in the twelve months before, over all
    categories. Months without sales count as 0, and a forecast never uses the
    twelve months that it is tested on.
    """
    sold = monthly_units(star)
    # One row per category here, and one per category and month from here on.
    every = Window.partitionBy()
    spans = sold.groupBy("category").agg(F.min("place").alias("first"), F.max("place").alias("latest"))
    spans = spans.select("category", F.min("first").over(every).alias("first"), F.max("latest").over(every).alias("latest"))
    months = spans.select("category", "latest", F.explode(F.sequence("first", F.col("latest") + 12)).alias("place"))
    known = months.join(sold, ["category", "place"], "left").withColumn(
        UNITS, F.when(F.col("place") <= F.col("latest"), F.coalesce(UNITS, F.lit(0)))
    )
    order = Window.partitionBy("category").orderBy("place")
    earlier = F.array_compact(F.array(*[F.lag(UNITS, 12 * year).over(order) for year in range(1, max(YEARS) + 1)]))
    known = known.withColumn("earlier", earlier)

    def mean(years: int) -> Column:
        counted = F.slice("earlier", 1, years)
        total = F.aggregate(counted, F.lit(0.0), lambda seen, units: seen + units)
        return F.coalesce(F.try_divide(total, F.size(counted)), F.lit(0.0))

    known = known.withColumn("means", F.array(*map(mean, YEARS)))
    ahead = F.col("place") - F.col("latest")

    def errors(after: int) -> list[Column]:
        tested = (ahead > after) & (ahead <= after + 12)
        return [
            F.sum(F.when(tested, F.abs(F.get("means", F.lit(i)) - F.col(UNITS)))).over(Window.partitionBy())
            for i in range(len(YEARS))
        ]

    judged = known.withColumn("tested", _best(errors(-24))).withColumn("coming", _best(errors(-12)))
    return judged.where(ahead > -12).select(
        "category",
        F.make_date(F.floor(F.col("place") / 12).cast("int"), F.col("place") % 12 + 1, F.lit(1)).alias("month"),
        F.col(UNITS).cast("long").alias("actual_units"),
        F.get("means", F.when(ahead > 0, F.col("coming")).otherwise(F.col("tested"))).alias("forecast_units"),
    )
