"""Exact quantiles of a small-domain value from its counts.

When the value takes few distinct values per group (units per order row are
16-bit integers), the distribution of a group is a histogram: (value, count)
rows, built with map-side combining whatever the skew. A quantile is then the
smallest value whose cumulative count reaches ``ceil(fraction * n)``. The
window that accumulates counts holds one group's distinct values, so it is
bounded by the value domain, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quantiles_from_counts(
    counts: DataFrame,
    groups: Sequence[str],
    value: str,
    count: str,
    fractions: Sequence[float],
    names: Sequence[str],
    mean_name: str | None = None,
) -> DataFrame:
    """Per group: the total count ``rows``, the exact quantile of ``value`` for each fraction,
    and, when ``mean_name`` is given, the mean value under that name.

    NULL group keys form groups of their own.
    """
    upto = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*groups)
    cumulative = counts.select(
        *groups,
        value,
        count,
        F.sum(count).over(upto).alias("_upto"),
        F.sum(count).over(whole).alias("_rows"),
    )
    picks = [
        F.min(F.when(F.col("_upto") >= F.ceil(F.col("_rows") * F.lit(f)), F.col(value))).alias(n)
        for f, n in zip(fractions, names)
    ]
    if mean_name is not None:
        picks.append((F.sum(F.col(value) * F.col(count)) / F.sum(count)).alias(mean_name))
    return cumulative.groupBy(*groups).agg(F.first("_rows").alias("rows"), *picks)
