"""Row selection: date filters, batching, text search, positional selection and sampling."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from epitally.functions.columns import all_of, any_of
from epitally.functions.text import contains_ignoring_case
from epitally.operators.ordering import Order, sort_columns


def filter_trailing_period(
    df: DataFrame, date_column: str, as_of: date, days: int
) -> DataFrame:
    """Keep rows dated from ``days`` days before ``as_of`` through ``as_of``, both inclusive."""
    return df.filter(F.col(date_column).between(as_of - timedelta(days), as_of))


def compute_batch_boundaries(df: DataFrame, column: str, max_batches: int) -> list[str]:
    """Compute the timestamp or ID boundaries that split rows into at most ``max_batches`` batches of similar size."""
    if max_batches < 2:
        return []
    quantiles = F.percentile_approx(
        column, [batch / max_batches for batch in range(1, max_batches)], 100
    )
    step = (
        F.lit(1)
        if isinstance(df.schema[column].dataType, IntegralType)
        else F.expr("INTERVAL 1 MICROSECOND")
    )
    stats = df.agg(
        quantiles.alias("ends"),
        F.min(column).alias("earliest"),
        F.max(column).alias("latest"),
    )
    candidates = F.transform(
        "ends",
        lambda end: F.least(F.try_add(F.greatest(end, "earliest"), step), "latest"),
    )
    boundaries = F.array_remove(candidates, F.col("earliest"))
    return (
        stats.select(F.array_distinct(boundaries).cast("array<string>")).first()[0]
        or []
    )


def split_at_boundaries(
    df: DataFrame, column: str, boundaries: Sequence[str]
) -> list[DataFrame]:
    """Split rows into ``len(boundaries) + 1`` ranges of ``column``. Each boundary is an inclusive lower bound."""
    bounds = [
        F.lit(boundary).cast(df.schema[column].dataType) for boundary in boundaries
    ]
    at_or_after = [
        F.lit(True),
        *[F.col(column) >= bound for bound in bounds],
        F.lit(False),
    ]
    return [df.filter(lower & ~upper) for lower, upper in pairwise(at_or_after)]


def split_into_batches(
    df: DataFrame, columns: Sequence[str], max_batches: int
) -> list[DataFrame]:
    """Split rows into at most ``max_batches`` batches on the first non-constant column in ``columns``."""
    for column in columns:
        if boundaries := compute_batch_boundaries(df, column, max_batches):
            return split_at_boundaries(df, column, boundaries)
    return [df]


def search_and_filter(
    df: DataFrame,
    text: str,
    columns: Sequence[str],
    facets: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Keep rows that contain ``text`` in any of ``columns`` and match a selected value of every facet."""
    matches_facets = all_of(
        F.col(name).isin(list(values)) for name, values in facets.items()
    )
    return df.filter(
        matches_facets & any_of(contains_ignoring_case(name, text) for name in columns)
    )


def head_tail(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first and last ``n`` rows in ascending ``order``, labeled by ``side`` and numbered by ``position``."""
    ascending = sort_columns(order)
    head = df.orderBy(*ascending).limit(n).withColumn("side", F.lit("head"))
    tail = (
        df.orderBy(*map(F.desc_nulls_first, order))
        .limit(n)
        .withColumn("side", F.lit("tail"))
    )
    row_number = F.row_number().over(Window.partitionBy("side").orderBy(*ascending))
    return head.unionByName(tail).select(
        "side", row_number.alias("position"), *df.columns
    )


def nth_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return each group's ``n``-th row (1-based). Spark shuffles only each task's first ``n`` rows per group."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*sort_columns(order))
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == n).drop("_place")
    )


def sample_rows(df: DataFrame, id_column: str, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows without replacement. The sample depends on the IDs and seed, not on partitioning."""
    return df.orderBy(F.xxhash64(F.lit(seed), id_column), id_column).limit(n)
