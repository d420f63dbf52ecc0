"""Exact money arithmetic and the duration text of the sale-gap report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices carry whole pennies; revenue is summed as an exact decimal.
PRICE_SCALE = 2


def exact_price(price: Column, scale: int = PRICE_SCALE) -> Column:
    """A double price as an exact decimal with ``scale`` places."""
    return price.cast(f"decimal(18,{scale})")


def money(amount: Column, places: int = 2) -> Column:
    """An exact amount rounded to ``places``, halves away from zero, as a double."""
    return F.round(amount, places).cast("double")


def percentage(part: Column, whole: Column, places: int | None = 2) -> Column:
    """100 * part / whole; rounded halves away from zero unless ``places`` is None.

    The exact quotient is rounded once, by whole-number division of twice the
    value, so a share just below a half never rounds up. A ``whole`` of zero
    has no percentage. Unrounded shares are computed in double precision so
    that they add up to 100 to within floating-point error.
    """
    if places is None:
        return part.cast("double") * F.lit(100.0) / whole.cast("double")
    scale = 10**places
    doubled = F.abs(part) * F.lit(200 * scale) + F.abs(whole)
    rounded = F.call_function("div", doubled, F.abs(whole) * F.lit(2)) * F.sign(part) * F.sign(whole)
    return F.when(whole != 0, rounded.cast("double") / F.lit(float(scale)))


def format_duration(seconds: Column) -> Column:
    """Seconds as ``"hours": H, "minutes": M, "seconds": S, "milliseconds": L``.

    H and M are floored, S and L rounded halves away from zero (so 59.5 s
    shows 60 seconds). NULL seconds leave the numbers empty.
    """
    hours = F.floor(seconds / 3600)
    minutes = F.floor((seconds % 3600) / 60)
    secs = F.round(seconds % 60, 0)
    millis = F.round((seconds * 1000) % 1000, 0)
    return F.concat_ws(
        "",
        F.lit('"hours": '),
        hours.cast("string"),
        F.lit(', "minutes": '),
        minutes.cast("string"),
        F.lit(', "seconds": '),
        secs.cast("string"),
        F.lit(', "milliseconds": '),
        millis.cast("string"),
    )
