"""Strict date parsing.

Each source declares its formats, so 03/04/2020 is never inferred to be month-first. Strings are rewritten to ISO order
and cast, which is independent of the session's time zone and parser policy and does not raise on invalid dates.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnOrName, as_column
from epitally.functions.text import matches

_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _reorder_year_first(text: Column) -> Column:
    return text


def _make_day_first_reorderer(
    separator: str, century: str = ""
) -> Callable[[Column], Column]:
    def reorder(text: Column) -> Column:
        day, day_and_month, year = [
            F.substring_index(text, separator, count) for count in (1, 2, -1)
        ]
        return F.concat_ws(
            "-",
            F.concat(F.lit(century), year),
            F.substring_index(day_and_month, separator, -1),
            day,
        )

    return reorder


# Maps each format to its accepted regex patterns and the functions that rewrite them to ISO order. Two-digit years are
# 20yy, except that dd-MM-yy parses 69 to 99 as 19yy.
DATE_FORMATS = {
    "yyyy-MM-dd": {rf"{_YEAR}-\d\d-\d\d": _reorder_year_first},
    "yyyy-M-d": {rf"{_YEAR}-\d\d?-\d\d?": _reorder_year_first},
    "yyyy-MM-dd HH:mm:ss": {rf"{_YEAR}-\d\d-\d\d {_TIME}": _reorder_year_first},
    "d/M/yyyy": {rf"\d\d?/\d\d?/{_YEAR}": _make_day_first_reorderer("/")},
    "dd-MM-yyyy": {rf"\d\d-\d\d-{_YEAR}": _make_day_first_reorderer("-")},
    "dd/MM/yy": {r"\d\d/\d\d/\d\d": _make_day_first_reorderer("/", "20")},
    "dd-MM-yy": {
        r"\d\d-\d\d-(?:[0-5]\d|6[0-8])": _make_day_first_reorderer("-", "20"),
        r"\d\d-\d\d-\d\d": _make_day_first_reorderer("-", "19"),
    },
}


def parse_date(text: ColumnOrName, *formats: str) -> Column:
    """Parse a date using the first of ``formats`` that matches; null if none matches or the date is invalid."""
    text = as_column(text)
    rules = [rule for name in formats for rule in DATE_FORMATS[name].items()]
    return F.coalesce(
        *[F.when(matches(text, pattern), reorder(text)) for pattern, reorder in rules]
    ).try_cast("date")


def iso_date(day: ColumnOrName) -> Column:
    """Format a date as a yyyy-MM-dd string."""
    return as_column(day).cast("string")


def date_literal(day: date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports years before 1000, which can result from typos."""
    return F.lit(day.isoformat()).cast("date")
