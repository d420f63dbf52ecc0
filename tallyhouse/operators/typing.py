"""Casting columns to declared types, failing on values that cannot be cast."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import fail_if_unreadable


def cast_checked(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Casts the columns named in ``types`` (name to Spark type); other columns pass unchanged.

    A non-NULL value whose cast is NULL (unreadable text, a number out of
    range for a narrower type) fails the job with a message naming it. The
    casts are computed in one projection and checked in the next, so each
    runs once per value.
    """
    staged = df.withColumns({f"_cast_{name}": F.col(name).try_cast(kind) for name, kind in types.items()})
    checked = staged.withColumns(
        {name: fail_if_unreadable(F.col(f"_cast_{name}"), F.col(name), f"{kind} value in {name}") for name, kind in types.items()}
    )
    return checked.drop(*[f"_cast_{name}" for name in types])
