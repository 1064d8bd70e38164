"""Deduplication operators that return one row per key.

All are implemented as aggregations, so duplicates are combined before the shuffle and both batch and streaming
DataFrames are supported.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def highest_counts(order_cols: Sequence[str]) -> list[Column]:
    """Build aggregates for each column's first non-null value, ordering rows by ``order_cols`` descending, nulls last.

    If a correction provides only some counts, the rest fall back to the next-ranked report.
    """
    agg_exprs = [F.max(order_cols[0]).alias(order_cols[0])]
    for prefix_len, name in enumerate(order_cols[1:], start=2):
        sort_key = F.when(F.col(name).isNotNull(), F.struct(*order_cols[:prefix_len]))
        agg_exprs.append(F.max(sort_key)[name].alias(name))
    return agg_exprs


def dedupe_by_max(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return one row per key with its ``highest_counts`` and any ``extra_aggs``. Rows with a null key are dropped."""
    valid_df = df.dropna(subset=list(keys))
    return valid_df.groupBy(*keys).agg(*highest_counts(order_cols), *extra_aggs)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    agg_fn: Callable,
    extra_aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in df.columns if name not in keys and name not in extra_aggs
    ]
    selected_row = agg_fn(F.struct(*value_cols), F.struct(*order_cols)).alias("_row")
    agg_exprs = [expr.alias(name) for name, expr in extra_aggs.items()]
    return (
        df.groupBy(*keys)
        .agg(selected_row, *agg_exprs)
        .select(*keys, "_row.*", *extra_aggs)
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_cols``, plus any ``extra_aggs`` computed over all rows for that key."""
    return _select_row_per_key(df, keys, order_cols, F.min_by, extra_aggs)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_cols``, plus any ``extra_aggs`` computed over all rows for that key."""
    return _select_row_per_key(df, keys, order_cols, F.max_by, extra_aggs)
