"""Numeric parsing, and arithmetic that tolerates missing or invalid counts."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnOrName, as_column
from epitally.functions.text import matches, recode, replace_substring

UNKNOWN_AGE = -1

_EXACT_DECIMAL_TYPE = "decimal(38,16)"


def parse_count(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 digits as a bigint; null for anything else."""
    return F.when(matches(text, r"\d{1,18}"), as_column(text)).cast("bigint")


def parse_grouped_count(text: ColumnOrName) -> Column:
    """Parse a count that uses commas as digit group separators."""
    return parse_count(replace_substring(text, ",", ""))


def parse_exported_count(text: ColumnOrName) -> Column:
    """Parse a count that may have been exported as a float, such as ``12.0`` for 12."""
    return F.when(
        matches(text, r"\d{1,18}(?:\.0)?"), F.substring_index(as_column(text), ".", 1)
    ).cast("bigint")


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a plain signed decimal as a double, allowing surrounding spaces. ``NaN`` and ``1e3`` return null."""
    return F.when(matches(text, r" *[+-]?\d+(?:\.\d+)? *"), as_column(text)).cast(
        "double"
    )


def parse_age(text: ColumnOrName, range_to_age: Mapping[str, str]) -> Column:
    """Parse an age in years as an int, mapping ranges via ``range_to_age``. Other values return ``UNKNOWN_AGE``."""
    years = recode(text, range_to_age)
    return F.coalesce(
        F.when(matches(years, r"\d{1,3}"), years).cast("int"), F.lit(UNKNOWN_AGE)
    )


def extract_leading_number(text: ColumnOrName) -> Column:
    """Extract the leading number as a string with commas removed; null if the text does not start with a number."""
    number = F.regexp_extract(
        as_column(text), r"(?U)\A\s*([0-9][0-9,]*(?:\.[0-9]+)?)", 1
    )
    return F.when(number != "", replace_substring(number, ",", ""))


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(as_column(value), F.lit(0))


def is_finite(value: ColumnOrName) -> Column:
    """Check that a number is neither NaN nor infinite; null for null input. Spark orders NaN above infinity."""
    return F.abs(as_column(value).cast("double")) < float("inf")


def snap_to_zero(value: ColumnOrName, tolerance: float) -> Column:
    """Replace values within ``tolerance`` of zero with exactly 0 to suppress floating-point noise."""
    value = as_column(value)
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, default: float | None = None
) -> Column:
    """Return the quotient as a double, or ``default`` if either operand is null or the denominator is 0."""
    quotient = F.try_divide(as_column(numerator), as_column(denominator))
    return quotient if default is None else F.coalesce(quotient, F.lit(float(default)))


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    scale: int,
    half_even: bool = False,
) -> Column:
    """Divide and round to ``scale`` decimal places, with ties away from zero or to even; null if undefined.

    Operands are integers or decimal strings. Ties are detected from the exact remainder because doubles are inexact:
    57 / 200 is just below 0.285 in binary. Only operands that overflow the decimal type fall back to doubles.
    """
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    approximate = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    dividend = F.abs(
        F.concat(numerator.cast("string"), F.lit(f"E{scale}")).try_cast(
            _EXACT_DECIMAL_TYPE
        )
    )
    divisor = F.abs(denominator.try_cast(_EXACT_DECIMAL_TYPE))
    remainder = F.try_mod(dividend, divisor)
    quotient = F.round(F.try_divide(dividend - remainder, divisor))
    complement = divisor - remainder
    tie_rounds_up = quotient % 2 == 1 if half_even else F.lit(True)
    rounds_up = (remainder > complement) | ((remainder == complement) & tie_rounds_up)
    exact = (
        (quotient + rounds_up.cast("int")) * F.signum(approximate).cast("int")
    ).cast("double") / 10**scale
    return F.coalesce(exact, (F.bround if half_even else F.round)(approximate, scale))


def geo_point(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Build a ``(lat, lon)`` struct, or null unless both are finite, to avoid mapping a region to a false location."""
    return F.when(
        is_finite(lat) & is_finite(lon),
        F.struct(as_column(lat).alias("lat"), as_column(lon).alias("lon")),
    )
