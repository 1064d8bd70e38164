"""Column statistics: sums, profiles, frequencies, histograms and exact quantiles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from epitally.functions.columns import as_column
from epitally.functions.numbers import zero_if_null
from epitally.functions.text import is_blank
from epitally.operators.cleaning import replace_non_finite
from epitally.operators.joins import skew_aware_lookup_join
from epitally.operators.ordering import (
    Descending,
    position,
    running_total,
    with_running_aggregates,
)
from epitally.operators.reshape import create_string_df
from epitally.operators.skew import find_hot_groups
from epitally.storage import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def sum_columns(columns: Sequence[str]) -> list[Column]:
    """Build a sum aggregate for each column, keeping its name; an all-null group sums to 0."""
    return [zero_if_null(F.sum(name)).alias(name) for name in columns]


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in one pass: position, type, and row, non-null, blank-string and character counts."""
    profiles = []
    for ordinal, field in enumerate(df.schema, start=1):
        col = as_column(field.name)
        is_string = isinstance(field.dataType, StringType)
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(ordinal).alias("position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count(col).alias("non_null_count"),
                (F.count_if(is_blank(col)) if is_string else F.lit(0))
                .cast("bigint")
                .alias("blank_count"),
                (zero_if_null(F.sum(F.length(col))) if is_string else F.lit(None))
                .cast("bigint")
                .alias("text_length"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def compute_frequencies(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Compute the ``frequency`` of each non-null value per group and materialize the result for reuse."""
    frequency = F.sum(weight) if weight else F.count("*")
    return materialize(
        df.filter(F.col(column).isNotNull())
        .groupBy(*keys, column)
        .agg(frequency.alias("frequency"))
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``frequency`` of each non-null value and its ``position`` by descending frequency."""
    return with_running_aggregates(
        compute_frequencies(df, [], column),
        [],
        [Descending("frequency"), column],
        position=position(),
    )


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram of an integer column from its minimum to its maximum, including empty bins.

    Bins include their lower edge, and the last also includes its upper edge. A constant column uses its value +/- 0.5
    as the range. Binning uses integer arithmetic, so floating-point rounding cannot put a value in the wrong bin.
    """
    counts = compute_frequencies(df, [], column)
    min_value, max_value = counts.agg(F.min(column), F.max(column)).first()
    bin_numbers = df.sparkSession.range(
        1, 1 if min_value is None else bins + 1, numPartitions=1
    )
    if min_value == max_value:
        start = (min_value or 0) - 0.5
        span = 1
        index = F.lit(bins // 2)
    else:
        start, span = min_value, max_value - min_value
        scaled = (F.col(column).cast("decimal(20,0)") - min_value) * bins
        index = F.least(
            F.call_function("div", scaled, F.lit(str(span)).cast("decimal(20,0)")),
            F.lit(bins - 1),
        )

    binned_counts = counts.select((index + 1).cast("int").alias("bin_no"), "frequency")
    zero_counts = bin_numbers.select(
        F.col("id").cast("int").alias("bin_no"), F.lit(0).alias("frequency")
    )
    return (
        binned_counts.unionByName(zero_counts)
        .groupBy("bin_no")
        .agg(F.sum("frequency").alias("frequency"))
        .select(
            "bin_no",
            (float(start) + (F.col("bin_no") - 1) * float(span) / bins).alias(
                "lower_edge"
            ),
            (float(start) + F.col("bin_no") * float(span) / bins).alias("upper_edge"),
            "frequency",
        )
    )


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Add the cumulative frequency ``_up_to`` and each group's ``_size`` and ``_mean`` to a frequency table."""
    size = F.sum("frequency")
    total = F.sum(F.col(column).cast("double") * F.col("frequency"))
    group_stats = counts.groupBy(*keys).agg(
        size.alias("_size"), (total / size).alias("_mean")
    )
    hot_groups = find_hot_groups(counts, keys)
    return skew_aware_lookup_join(
        with_running_aggregates(
            counts, keys, [column], hot_groups, _up_to=running_total("frequency")
        ),
        [group_stats],
        keys,
        hot_groups,
    )


def _quantiles(column: str, probabilities: Mapping[str, float]) -> list[Column]:
    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("_up_to") > index, F.col(column)))

    def quantile(probability: float) -> Column:
        index = (F.col("_size") - 1) * probability
        lower = value_at(F.floor(index))
        upper = value_at(F.ceil(index))
        return lower + (upper - lower) * F.first(index - F.floor(index))

    return [
        quantile(probability).alias(label)
        for label, probability in probabilities.items()
    ]


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles per group from ``compute_frequencies`` output. Keys must be non-null.

    Spark's ``percentile`` collects all distinct values of a group in one buffer. Here they are ranked across tasks,
    and only the two values adjacent to each quantile are kept.
    """
    return (
        _with_cumulative_counts(counts, keys, column)
        .groupBy(*keys)
        .agg(*_quantiles(column, probabilities))
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of each column's finite values."""
    numeric_df = replace_non_finite(
        df.select([F.col(name).cast("double") for name in columns]), columns
    )
    counts = compute_frequencies(
        numeric_df.unpivot([], None, "column_name", "value"), ["column_name"], "value"
    )
    size = F.sum("frequency")
    sum_of_squares = F.sum(F.col("frequency") * (F.col("value") - F.col("_mean")) ** 2)
    stats = (
        _with_cumulative_counts(counts, ["column_name"], "value")
        .groupBy("column_name")
        .agg(
            size.alias("value_count"),
            F.first("_mean").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, size - 1)).alias("std"),
            F.min("value").alias("minimum"),
            *_quantiles("value", QUARTILES),
            F.max("value").alias("maximum"),
        )
    )
    column_names_df = create_string_df(df.sparkSession, "column_name", columns)
    return column_names_df.join(stats, "column_name", "left").fillna(0, ["value_count"])
