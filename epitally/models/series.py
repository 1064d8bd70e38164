"""Helpers for daily series stored as one row per series, the input format of the distribution models.

A series has one value per day, so its length is bounded by the date range regardless of the number of source reports.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.session import parallelism

BINS = 10


def repartition_by_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by series key across all cores, since fitting costs far more than the shuffle size suggests."""
    return df.repartition(parallelism(df.sparkSession), *keys) if keys else df


def collect_sorted_series(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collect each group's ``values`` into an ascending array, dropping groups with no non-null values."""
    series_df = (
        repartition_by_series(df, keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(value_col)).alias("values"))
    )
    return series_df.filter(F.size("values") > 0)


def with_moments(series_df: DataFrame) -> DataFrame:
    """Add ``minimum``, ``maximum``, ``mean``, and population ``std`` and ``skew`` (both null for a constant series)."""
    values = F.col("values")
    shifted_mean = F.col("_lift")

    def average(term_fn: Callable[[Column], Column]) -> Column:
        """Return the mean of ``term_fn(value - minimum)``. The shift preserves precision for large values."""
        return F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + term_fn(x - F.col("minimum"))
        ) / F.size(values)

    has_variance = F.col("minimum") < F.col("maximum")
    min_max_exprs = {
        "minimum": F.array_min(values).cast("double"),
        "maximum": F.array_max(values).cast("double"),
    }
    return (
        series_df.withColumns(min_max_exprs)
        .withColumn("_lift", average(lambda x: x))
        .withColumn("mean", F.col("minimum") + shifted_mean)
        .withColumn(
            "std",
            F.when(has_variance, F.sqrt(average(lambda x: (x - shifted_mean) ** 2))),
        )
        .withColumn(
            "skew",
            average(lambda x: (x - shifted_mean) ** 2 * (x - shifted_mean))
            / F.col("std") ** 3,
        )
        .drop("_lift")
    )


def with_quantile_bins(series_df: DataFrame, bins: int = BINS) -> DataFrame:
    """Add ``bins + 1`` interpolated ``cutoffs`` from minimum to maximum, and the count of values ``below`` each.

    The last count includes all values, so the last bin is right-inclusive. Counts are exact because they come from
    positions in the sorted series rather than comparisons with a rounded cutoff.
    """
    values = F.col("values")
    steps = F.sequence(F.lit(0), F.lit(bins))

    def get_scaled_index(step: Column) -> Column:
        return step * (F.size(values) - 1)

    def get_upper_value(step: Column) -> Column:
        return values[F.ceil(get_scaled_index(step) / bins)]

    def interpolate_cutoff(step: Column) -> Column:
        lower_value = values[F.floor(get_scaled_index(step) / bins)].cast("double")
        return (
            lower_value
            + (get_upper_value(step) - lower_value)
            * (get_scaled_index(step) % bins)
            / bins
        )

    def count_below(step: Column) -> Column:
        return F.when(step == bins, F.size(values)).otherwise(
            F.array_position(values, get_upper_value(step)) - 1
        )

    return series_df.withColumns(
        {
            "cutoffs": F.transform(steps, interpolate_cutoff),
            "below": F.transform(steps, count_below),
        }
    )


def percentile_cutoffs(
    series_df: DataFrame, keys: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Return one row per series and cutoff, with its percentile in ``percent``."""
    cutoffs_df = with_quantile_bins(series_df, bins).select(
        *keys, F.posexplode_outer("cutoffs").alias("step", "cutoff")
    )
    return cutoffs_df.select(
        *keys, (F.col("step") * 100 / bins).cast("int").alias("percent"), "cutoff"
    )


def quantile_histogram(
    series_df: DataFrame, keys: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Return observed and cumulative counts per series and quantile bin. Tied values can produce empty bins."""
    bin_no = F.col("bin_no")
    cutoffs = F.col("cutoffs")
    counts_below = F.col("below")
    return (
        with_quantile_bins(series_df, bins)
        .withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .select(
            *keys,
            "bin_no",
            cutoffs[bin_no - 1].alias("lower_edge"),
            cutoffs[bin_no].alias("upper_edge"),
            (counts_below[bin_no] - counts_below[bin_no - 1]).alias("observed"),
            counts_below[bin_no].alias("cumulative_observed"),
        )
    )
