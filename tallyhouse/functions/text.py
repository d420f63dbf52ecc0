"""Column functions that repair or validate identifiers, codes and numbers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX = "0123456789abcdef"
_UUID_LOOSE = r"^[0-9a-f]{8}-?[0-9a-f]{4}-?[0-9a-f]{4}-?[0-9a-f]{4}-?[0-9a-f]{12}$"


def _is_standard_uuid(lowered: Column) -> Column:
    """8-4-4-4-12 hex digits, checked with character maps instead of a regex."""
    hyphens_only = F.translate(lowered, _HEX, "") == F.lit("----")
    in_place = (
        (F.substring(lowered, 9, 1) == "-")
        & (F.substring(lowered, 14, 1) == "-")
        & (F.substring(lowered, 19, 1) == "-")
        & (F.substring(lowered, 24, 1) == "-")
    )
    return (F.length(lowered) == 36) & hyphens_only & in_place


def canonical_uuid(text: Column) -> Column:
    """UUID text as lower-case 8-4-4-4-12; NULL when it is not a UUID.

    Upper case, surrounding braces and omitted hyphens are accepted. The
    standard form takes a fast path of character maps; only other forms are
    examined with regular expressions.
    """
    lowered = F.lower(text)
    unbraced = F.regexp_replace(lowered, r"^\{(.*)\}$", "$1")
    hex32 = F.replace(unbraced, F.lit("-"), F.lit(""))
    rebuilt = F.regexp_replace(hex32, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    return F.when(_is_standard_uuid(lowered), lowered).when(unbraced.rlike(_UUID_LOOSE), rebuilt)


def is_digits(text: Column) -> Column:
    """True for non-empty text made only of ASCII digits."""
    return (F.length(text) > 0) & (F.translate(text, "0123456789", "") == F.lit(""))


def strip_characters(text: Column, characters: str) -> Column:
    """Removes every occurrence of each character in ``characters``."""
    return F.translate(text, characters, "")


def whole_number_text(text: Column, strip: str = "?") -> Column:
    """Digits-only text, after removing ``strip`` characters, as a number in text.

    Leading zeros are dropped. NULL when the rest is not all digits or does
    not fit a signed 64-bit integer.
    """
    digits = strip_characters(text, strip) if strip else text
    return F.when(is_digits(digits), digits.try_cast("bigint")).cast("string")


def replace_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Whole-value replacement; values not in ``mapping`` pass unchanged."""
    out = text
    for old, new in mapping.items():
        out = F.when(text == F.lit(old), F.lit(new)).otherwise(out)
    return out


def null_if_equals(text: Column, token: str) -> Column:
    """NULL where the text is exactly ``token``."""
    return F.when(text != F.lit(token), text)


def decimal_number(text: Column) -> Column:
    """A plain decimal number as a double; NULL for anything else.

    A cast alone would also take ``12.5f``, ``NaN``, ``Infinity`` and hexadecimal numbers.
    """
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("double"))


def parse_currency(text: Column, symbol: str = "£") -> Column:
    """Amount text with every ``symbol`` removed, as a double; NULL if unreadable."""
    return decimal_number(F.replace(text, F.lit(symbol), F.lit("")))


def strip_leading_symbol(text: Column, symbol: str = "£") -> Column:
    """Removes every ``symbol`` from values that start with it; others are unchanged."""
    return F.when(text.startswith(symbol), F.replace(text, F.lit(symbol), F.lit(""))).otherwise(text)


def small_integer(text: Column) -> Column:
    """Digits-only text as a 16-bit integer; NULL when unreadable or out of range."""
    return F.when(is_digits(text), text.try_cast("short"))


def fail_if_unreadable(parsed: Column, raw: Column, what: str) -> Column:
    """``parsed``, raising an error that names the value when a non-NULL ``raw`` could not be read.

    The check runs in the same pass as the conversion, so a bad value fails
    the job without a second scan of the input.
    """
    message = F.concat(F.lit(f"unreadable {what}: '"), raw.cast("string"), F.lit("'"))
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)
