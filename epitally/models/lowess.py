"""Robust locally weighted regression (LOWESS; Cleveland, 1979) of a count on a day number, per group.

A local fit needs only a few sums per day, and the number of days is bounded by the date range. Typical groups run all
iterations in a single UDF call. For larger groups, each iteration computes the sums and the median residual with
distributed aggregations.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.numbers import snap_to_zero
from epitally.models.series import repartition_by_series
from epitally.operators.joins import skew_aware_lookup_join
from epitally.operators.statistics import exact_quantiles, compute_frequencies
from epitally.storage import materialize
from epitally.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

POINTS_PER_CALL = 200_000

# Points more than this many median residuals from the trend get zero weight in the next iteration.
OUTLIER_RESIDUALS = 6

# Residuals and trend values below this threshold are treated as zero.
TOLERANCE = 1e-6


def _tricube_weights(days, counts, fraction):
    """Return the tricube kernel: row i weights days by distance from day i, over the nearest ``fraction`` of points."""
    cum_counts = np.cumsum(counts)
    num_neighbours = min(max(int(fraction * cum_counts[-1] + 1e-3), 2), cum_counts[-1])
    window_end = np.searchsorted(cum_counts, cum_counts - counts + num_neighbours)
    window_end = window_end[window_end < len(days)]
    bandwidth = np.maximum(
        days[:, None] - days[: len(window_end)], days[window_end] - days[:, None]
    ).min(axis=1, keepdims=True)
    scaled_distance = np.minimum(
        np.abs(days - days[:, None]) / np.maximum(bandwidth, TOLERANCE), 1
    )
    kernel_base = 1 - scaled_distance * scaled_distance * scaled_distance
    return kernel_base * kernel_base * kernel_base


def _fit_local_regressions(days, kernel, weights, weighted_values, previous_trend):
    """Evaluate the local weighted least-squares fit at each day, given per-day sums of weights and weighted values."""
    support_size = (kernel > 0) @ (weights > 0).astype(float)
    total_weight = np.where(support_size > 0, kernel @ weights, 1)
    mean_x = kernel @ (weights * days) / total_weight
    mean_y = kernel @ weighted_values / total_weight
    offsets = days - mean_x[:, None]
    weighted_offsets = kernel * offsets
    sxx = (weighted_offsets * offsets) @ weights
    sxy = weighted_offsets @ weighted_values - mean_y * (weighted_offsets @ weights)
    slope = np.divide(sxy, sxx, out=np.zeros(len(days)), where=support_size > 1)
    return np.where(support_size > 0, mean_y + slope * (days - mean_x), previous_trend)


def _weighted_median(values, counts):
    order = np.argsort(values)
    cum_counts = np.cumsum(counts[order])
    return values[
        order[
            np.searchsorted(
                cum_counts,
                [(cum_counts[-1] - 1) // 2, cum_counts[-1] // 2],
                side="right",
            )
        ]
    ].mean()


def _run_lowess(x, y, counts, fraction, iterations):
    days, day_index = np.unique(x.astype(float), return_inverse=True)
    kernel = _tricube_weights(days, np.bincount(day_index, counts), fraction)
    weights = counts.astype(float)
    trend = np.zeros(len(days))
    for _ in range(iterations + 1):
        daily_sums = np.bincount(day_index, weights), np.bincount(
            day_index, weights * y
        )
        trend = _fit_local_regressions(days, kernel, *daily_sums, trend)
        residuals = np.abs(y - trend[day_index])
        median_residual = _weighted_median(residuals, counts)
        if median_residual < TOLERANCE:
            break
        weights = (
            counts
            * (
                1
                - np.minimum(residuals / (OUTLIER_RESIDUALS * median_residual), 1) ** 2
            )
            ** 2
        )
    return trend


def _trend_by_day(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], smooth_fn: Callable
) -> DataFrame:
    """Apply ``smooth_fn`` to each group's ``fields``, sorted by ``x``. It must return one value per distinct ``x``."""

    @F.pandas_udf("array<double>")
    def smooth_groups(*columns: pd.Series) -> pd.Series:
        return pd.Series([smooth_fn(*arrays) for arrays in zip(*columns)])

    rows = F.col("rows")
    trend = smooth_groups(*[rows[field] for field in fields])
    return (
        repartition_by_series(df, keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("rows"))
        .select(*keys, F.array_distinct(rows["x"]).alias("x"), trend.alias("trend"))
        .select(*keys, F.inline(F.arrays_zip("x", "trend")))
    )


def _smooth_in_one_call(
    points_df: DataFrame, keys: Sequence[str], fraction: float, iterations: int
) -> DataFrame:
    return _trend_by_day(
        points_df,
        keys,
        ["x", "y", "copies"],
        lambda *arrays: _run_lowess(*arrays, fraction, iterations),
    )


def _smooth_across_tasks(
    points_df: DataFrame, keys: Sequence[str], fraction: float, iterations: int
) -> DataFrame:
    def run_iteration(x, counts, weights, weighted_values, previous_trend):
        days = x.astype(float)
        return _fit_local_regressions(
            days,
            _tricube_weights(days, counts, fraction),
            weights,
            weighted_values,
            previous_trend,
        )

    def refit(df: DataFrame, robustness_weight: Column) -> DataFrame:
        weight = F.col("copies") * robustness_weight
        daily_sums_df = df.groupBy(*keys, "x").agg(
            F.sum("copies").alias("copies"),
            F.sum(weight).alias("weight"),
            F.sum(weight * F.col("y")).alias("weighted_y"),
            F.first("trend").alias("previous"),
        )
        return materialize(
            _trend_by_day(
                daily_sums_df,
                keys,
                ["x", "copies", "weight", "weighted_y", "previous"],
                run_iteration,
            )
        )

    trend_df = refit(points_df.withColumn("trend", F.lit(0.0)), F.lit(1.0))
    for _ in range(iterations):
        residuals_df = skew_aware_lookup_join(
            points_df, [trend_df], [*keys, "x"]
        ).withColumn("e", F.abs(F.col("y") - F.col("trend")))
        medians_df = exact_quantiles(
            compute_frequencies(residuals_df, keys, "e", "copies"),
            keys,
            "e",
            {"typical": 0.5},
        )
        cutoff = OUTLIER_RESIDUALS * F.col("typical")
        # A group that already fits exactly gets all-zero weights, so it keeps its previous trend.
        bisquare = F.when(
            (F.col("typical") >= TOLERANCE) & (F.col("e") < cutoff),
            (1 - (F.col("e") / cutoff) ** 2) ** 2,
        )
        trend_df = refit(
            skew_aware_lookup_join(residuals_df, [medians_df], keys),
            bisquare.otherwise(0.0),
        )
    return trend_df


def lowess(
    df: DataFrame,
    keys: Sequence[str],
    x_col: str,
    y_col: str,
    fraction: float = 2 / 3,
    iterations: int = 3,
    points_per_call: int = POINTS_PER_CALL,
) -> DataFrame:
    """Compute each group's ``trend`` of ``y_col`` at each distinct day number in ``x_col``. Inputs must be non-null.

    Each local fit uses the nearest ``fraction`` of the group's points, and ``iterations`` refits downweight outliers.
    """

    def find_large_groups(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).count().where(F.col("count") > points_per_call)

    points_df = df.groupBy(*keys, F.col(x_col).alias("x"), F.col(y_col).alias("y")).agg(
        F.count("*").alias("copies")
    )
    # Counting input rows is cheap and usually sufficient. A large group may still fit the limit after deduplication.
    if (
        find_large_groups(df).isEmpty()
        or find_large_groups(points_df := materialize(points_df)).isEmpty()
    ):
        trend_df = _smooth_in_one_call(points_df, keys, fraction, iterations)
    else:
        flagged_df = skew_aware_lookup_join(
            points_df, [find_large_groups(points_df)], keys
        )
        is_large = F.col("count").isNotNull()
        trend_df = _smooth_in_one_call(
            flagged_df.where(~is_large), keys, fraction, iterations
        ).unionByName(
            _smooth_across_tasks(
                materialize(flagged_df.where(is_large).drop("count")),
                keys,
                fraction,
                iterations,
            )
        )
    return trend_df.select(
        *keys, F.col("x").alias(x_col), snap_to_zero("trend", TOLERANCE).alias("trend")
    )
