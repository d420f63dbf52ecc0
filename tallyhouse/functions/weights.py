"""Product weights: reading number and unit, converting to kilograms, classing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The number is the leftmost match of "digits, any one character, digits",
# falling back to plain digits at that same position.
WEIGHT_NUMBER_PATTERN = r"(\d+.\d+|\d+)"
# The unit is the first run of ASCII letters, case kept.
WEIGHT_UNIT_PATTERN = r"[A-Za-z]+"
# Units whose number is in thousandths of a kilogram (grams, millilitres).
KILO_FACTORS = {"g": 0.001, "ml": 0.001}
# Weight classes: lower bound in kg (inclusive) and label, ascending.
WEIGHT_CLASSES = ((0.0, "Light"), (2.0, "Mid_Sized"), (40.0, "Heavy"), (140.0, "Truck_Required"))


def weight_number(text: Column) -> Column:
    """The weight's number; NULL when there is none or it is not a number."""
    return F.regexp_extract(text, WEIGHT_NUMBER_PATTERN, 1).try_cast("double")


def weight_unit(text: Column) -> Column:
    """The weight's unit as written; NULL when it has no letters."""
    return F.regexp_substr(text, F.lit(WEIGHT_UNIT_PATTERN))


def unit_factor(unit: Column, factors: Mapping[str, float] = KILO_FACTORS) -> Column:
    """Multiplier to kilograms: ``factors`` for known units, 1 for any other unit."""
    out = F.lit(1.0)
    for name, factor in factors.items():
        out = F.when(unit == F.lit(name), F.lit(factor)).otherwise(out)
    return out


def weight_kg(text: Column, factors: Mapping[str, float] = KILO_FACTORS) -> Column:
    """Weight in kilograms before any imputation."""
    return weight_number(text) * unit_factor(weight_unit(text), factors)


def weight_class(kg: Column, classes: Sequence[tuple[float, str]] = WEIGHT_CLASSES) -> Column:
    """Class label of a weight; NULL for negative or missing weights."""
    out = None
    bounds = list(classes)
    for idx, (low, label) in enumerate(bounds):
        cond = kg >= F.lit(low)
        if idx + 1 < len(bounds):
            cond = cond & (kg < F.lit(bounds[idx + 1][0]))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
