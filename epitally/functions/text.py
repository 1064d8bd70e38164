"""String cleaning for names, labels and free text."""

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes plain spaces only."""
    return F.btrim(as_column(text), F.lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is empty or whitespace-only; null for null input."""
    # Fast path: most values start with a visible ASCII character, and a comparison is much cheaper than trimming.
    return ~as_column(text).between("!", "~") & (strip_whitespace(text) == "")


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace blank strings with null, leaving other values untrimmed."""
    return F.when(~is_blank(text), as_column(text))


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are kept."""
    return F.nullif(as_column(text), F.lit(""))


def strip_markers(text: ColumnOrName, markers: str) -> Column:
    """Remove all occurrences of the characters in ``markers``, such as footnote symbols."""
    return reduce(
        lambda stripped, marker: replace_substring(stripped, marker, ""),
        markers,
        as_column(text),
    )


def replace_substring(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace all occurrences of a literal substring."""
    return F.replace(as_column(text), F.lit(old), F.lit(new))


def recode(text: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``mapping``, leaving others unchanged."""
    original = result = as_column(text)
    for old, new in mapping.items():
        result = F.when(original == old, new).otherwise(result)
    return result


def relabel_containing(text: ColumnOrName, substring: str, label: str) -> Column:
    """Replace values containing ``substring`` (case-sensitive) with ``label``, leaving others unchanged."""
    text = as_column(text)
    return F.when(text.contains(substring), label).otherwise(text)


def join_spaced_letters(text: ColumnOrName) -> Column:
    """Turn ``G o a`` into ``Goa``. Strings containing a multi-character word are left unchanged."""
    return F.when(
        matches(text, "[^ ](?: [^ ])++"), replace_substring(text, " ", "")
    ).otherwise(as_column(text))


def contains_ignoring_case(text: ColumnOrName, substring: str) -> Column:
    """Check whether a value contains a literal substring, ignoring case for ASCII letters only."""
    return as_column(text).rlike("(?i)" + re.escape(substring))


def concat_key(
    first: ColumnOrName, *others: ColumnOrName, separator: str = "-"
) -> Column:
    """Build a composite string key that is null if any part is null, unlike ``concat_ws``, which skips nulls."""
    exprs = [
        expr
        for part in others
        for expr in (F.lit(separator), as_column(part).cast("string"))
    ]
    return F.concat(as_column(first).cast("string"), *exprs)
