"""Grades of equal size over all rows, exact and without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Ranges of values that are put in order side by side.
RANGES = 256


def with_grade(df: DataFrame, column: str, name: str, grades: int = 5) -> DataFrame:
    """Adds ``name``, the grade of ``column`` among all rows, from 1 (lowest) to ``grades``.

    With ``n`` rows, ``b`` of them strictly lower, it is ``1 + floor(grades * b / n)``,
    so equal values share a grade. NULL is lower than any value.

    A row is in a higher grade than ``i`` if it is above the value at place
    ``i / grades`` of the order. Only those few values are looked for: values
    are counted, dealt to ranges by estimated percentiles, and added up within
    each range and across ranges. The estimate decides how even the ranges are,
    never the result.
    """
    value, kind = F.col(column), df.schema[column].dataType
    shares = [i / RANGES for i in range(1, RANGES)]
    cuts = F.percentile_approx(value, shares).cast("array<string>")
    total, missing, cuts = df.agg(F.count("*"), F.count_if(value.isNull()), cuts).first()
    if total == missing:
        return df.withColumn(name, F.lit(1))
    bounds = F.lit(cuts).cast(ArrayType(kind))
    counted = df.where(value.isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
    ranged = counted.withColumn("range", F.size(F.filter(bounds, lambda cut: cut < value)))
    # One row per range.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("range").agg(F.sum("rows").alias("all"))
    before = before.select("range", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"))
    upto = missing + F.col("before") + F.sum("rows").over(Window.partitionBy("range").orderBy(column))
    placed = ranged.join(before, "range").select(column, upto.alias("upto"))

    places = [-(-total * i // grades) for i in range(1, grades)]
    found = placed.agg(F.array(*[F.min(F.when(F.col("upto") >= place, value)) for place in places if place > missing]).cast("array<string>"))
    score = 1 + sum(place <= missing for place in places) * value.isNotNull().cast("int")
    for limit in found.first()[0]:
        score += F.coalesce(value > F.lit(limit).cast(kind), F.lit(False)).cast("int")
    return df.withColumn(name, score.cast("int"))
