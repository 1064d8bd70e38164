"""Row and column cleaning for sheets that were entered manually or extracted from documents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from epitally.functions.numbers import is_finite
from epitally.functions.text import null_if_blank, recode
from epitally.operators.joins import skew_aware_lookup_join
from epitally.operators.ordering import Descending
from epitally.operators.selection import nth_row_per_group


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of columns with the given data type, such as ``StringType`` or ``NumericType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def blank_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace empty and whitespace-only strings with null in ``columns`` (all string columns by default)."""
    return df.withColumns(
        {
            name: null_if_blank(name)
            for name in columns or columns_of_type(df, StringType)
        }
    )


def recode_values(
    df: DataFrame, mappings: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Replace values by exact match, using a separate mapping for each column."""
    return df.withColumns(
        {name: recode(name, mapping) for name, mapping in mappings.items()}
    )


def replace_non_finite(
    df: DataFrame, columns: Sequence[str], fill_value: float | None = None
) -> DataFrame:
    """Replace null, NaN and infinite values with ``fill_value``."""
    return df.withColumns(
        {
            name: F.when(is_finite(name), F.col(name)).otherwise(fill_value)
            for name in columns
        }
    )


def is_missing(col_name: str) -> Column:
    """Return whether a numeric column is null or NaN."""
    return F.col(col_name).isNull() | F.isnan(col_name)


def count_populated_fields(columns: Sequence[str]) -> Column:
    """Count the non-null ``columns`` in each row, to distinguish records from mostly empty rows."""
    return sum(F.isnotnull(name).cast("int") for name in columns)


def exclude_label(df: DataFrame, col_name: str, label: str) -> DataFrame:
    """Drop rows where ``col_name`` equals ``label``, such as totals that would be double-counted. Nulls are kept."""
    return df.filter(~F.col(col_name).eqNullSafe(label))


def exclude_matching(df: DataFrame, col_name: str, pattern: str) -> DataFrame:
    """Drop rows where ``col_name`` contains a match for the regex ``pattern``. Nulls are kept."""
    return df.filter(F.col(col_name).isNull() | ~F.col(col_name).rlike(pattern))


def drop_trailing_rows(
    df: DataFrame, keys: Sequence[str], row_id_col: str, n: int
) -> DataFrame:
    """Drop the last ``n`` rows of each sheet by ``row_id_col``. ``keys`` identify the sheet and must be non-null.

    Only the footer's starting row ID is ranked, which avoids sorting a large sheet in a single task.
    """
    footer_starts_df = nth_row_per_group(
        df.select(*keys, F.col(row_id_col).alias("_footer")),
        keys,
        [Descending("_footer")],
        n,
    )
    joined_df = skew_aware_lookup_join(df, [footer_starts_df], keys)
    return joined_df.filter(F.col(row_id_col) < F.col("_footer")).select(*df.columns)
