"""Reading dates and times whose written form varies from row to row.

Each accepted form is recognised by a cheap anchored pattern and rewritten to
ISO ``y-m-d`` text, which Spark's own date cast then validates (an impossible
date such as ``2001-02-30`` becomes NULL). No per-row exception handling and
no Python runs: the whole parse stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
# Their three-letter abbreviations, in the same order.
MONTH_ABBREVIATIONS = tuple(name[:3] for name in MONTH_NAMES)

# The accepted forms, for documentation and for engines that parse by format:
# yyyy-MM-dd, yyyy/MM/dd, 'yyyy Month dd', 'Month yyyy dd', 'yyyy Mon dd',
# 'Mon yyyy dd', 'd Month yyyy' and MM/dd/yyyy (month first when ambiguous).
DATE_FORMS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "yyyy MMMM d",
    "MMMM yyyy d",
    "yyyy MMM d",
    "MMM yyyy d",
    "d MMMM yyyy",
    "M/d/yyyy",
)


def _month_map(names: tuple[str, ...]) -> Column:
    pairs = []
    for number, name in enumerate(names, start=1):
        pairs += [F.lit(name), F.lit(str(number))]
    return F.create_map(*pairs)


def _month_number(name: Column, abbreviations: bool) -> Column:
    full = F.try_element_at(_month_map(MONTH_NAMES), F.lower(name))
    if not abbreviations:
        return full
    return F.coalesce(full, F.try_element_at(_month_map(MONTH_ABBREVIATIONS), F.lower(name)))


def _ymd(year: Column, month: Column, day: Column) -> Column:
    return F.concat(year, F.lit("-"), month, F.lit("-"), day)


def mixed_date_iso(text: Column) -> Column:
    """ISO ``y-m-d`` text for a date written in any accepted form, else NULL.

    One anchored pattern test picks the form (the commonest forms first);
    the parts are then taken by one rewrite or one split on spaces.
    """
    iso_dash = r"^\d{4}-\d{1,2}-\d{1,2}$"
    iso_slash = r"^\d{4}/\d{1,2}/\d{1,2}$"
    us_slash = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    year_name_day = r"^\d{4} [A-Za-z]+ \d{1,2}$"
    name_year_day = r"^[A-Za-z]+ \d{4} \d{1,2}$"
    day_name_year = r"^\d{1,2} [A-Za-z]+ \d{4}$"
    words = F.split(text, " ")
    first, second, third = (F.get(words, i) for i in range(3))
    return (
        F.when(text.rlike(iso_dash), text)
        .when(text.rlike(year_name_day), _ymd(first, _month_number(second, True), third))
        .when(text.rlike(name_year_day), _ymd(second, _month_number(first, True), third))
        .when(text.rlike(iso_slash), F.translate(text, "/", "-"))
        .when(text.rlike(us_slash), F.regexp_replace(text, us_slash, "$3-$1-$2"))
        .when(text.rlike(day_name_year), _ymd(third, _month_number(second, False), first))
    )


def parse_mixed_date(text: Column) -> Column:
    """The date written in ``text`` in any accepted form; NULL if unreadable or impossible."""
    return mixed_date_iso(text).try_cast("date")


def integer_text(text: Column) -> Column:
    """An integer written as text, back as text without padding (``'03'`` gives ``'3'``)."""
    digits_only = (F.length(text) > 0) & (F.translate(text, "0123456789", "") == F.lit(""))
    return F.when(digits_only, text.try_cast("int").cast("string"))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of integer-text parts; NULL when impossible or unreadable."""
    return _ymd(integer_text(year), integer_text(month), integer_text(day)).try_cast("date")


def timestamp_from_parts(date: Column, time_of_day: Column) -> Column:
    """Wall-clock timestamp of a date plus an ``H:MM:SS`` time of day; NULL if unreadable.

    Whole-second times are recognised by their digit shape; only times with
    a fraction of a second go through a regular expression.
    """
    shape = F.translate(time_of_day, "0123456789", "9999999999")
    time_ok = shape.isin("99:99:99", "9:99:99") | time_of_day.rlike(r"^\d{1,2}:\d{2}:\d{2}\.\d{1,6}$")
    return F.when(
        time_ok,
        F.concat(date.cast("string"), F.lit(" "), time_of_day).try_cast("timestamp_ntz"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Length in whole microseconds of ``end - start``, as a long."""
    return F.timestamp_diff("MICROSECOND", start, end)


def expiry_year(expiry: Column, century: int = 2000) -> Column:
    """The year of an ``MM/YY`` card expiry (``century`` plus YY); NULL for any other shape."""
    return F.when(expiry.rlike(r"^\d{2}/\d{2}$"), F.lit(century) + F.substring(expiry, 4, 2).cast("int"))
