"""Probability distribution fitting for regional and national confirmed case counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.models.goodness import expected_by_bin, rank_fits
from epitally.models.likelihood import (
    GAP_RANGE,
    fit_by_likelihood,
    fit_with_zero_location,
)
from epitally.models.moment_fits import (
    fit_by_moments,
    pearson3_densities,
    with_pearson3_density,
)
from epitally.models.series import (
    percentile_cutoffs,
    quantile_histogram,
    collect_sorted_series,
    with_moments,
    with_quantile_bins,
)
from epitally.operators.statistics import histogram, sum_columns
from epitally.plans.growth import confirmed_series
from epitally.plans.regional import filter_regional_reports
from epitally.sources.tables import read_table

REGION_KEYS = ["region"]

# The density is set to 0 within this margin of its support boundary, where it may diverge.
CURVE_MARGIN = 1e-6


def _load_regional_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return collect_sorted_series(
        confirmed_series(spark, data_dir), REGION_KEYS, "confirmed"
    )


def _load_national_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    reports_df = filter_regional_reports(read_table(spark, data_dir, "daily_reports"))
    return reports_df.groupBy("report_date").agg(*sum_columns(["confirmed"]))


def decile_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact percentiles 0, 10, ..., 100 of each region's confirmed series."""
    return percentile_cutoffs(_load_regional_series(spark, data_dir), REGION_KEYS)


def decile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed and cumulative counts per decile bin of each region's confirmed series."""
    return quantile_histogram(_load_regional_series(spark, data_dir), REGION_KEYS)


def fit_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit nine distribution families to each region's confirmed series using closed-form estimators."""
    return fit_by_moments(_load_regional_series(spark, data_dir), weibull=False).drop(
        "values"
    )


def fit_weibull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both Weibull families to each region's confirmed series by matching mean, standard deviation and skewness."""
    return fit_by_moments(
        _load_regional_series(spark, data_dir), closed_forms=False
    ).drop("values", "method", "shape2")


def fit_positive_max_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four skewed families to each region's positive confirmed values by maximum likelihood, with location 0."""
    positive_df = collect_sorted_series(
        confirmed_series(spark, data_dir).filter(F.col("confirmed") > 0),
        REGION_KEYS,
        "confirmed",
    )
    return fit_with_zero_location(positive_df).select(
        "region", "family", "value_count", "shape1", "scale"
    )


def fit_distributions_max_likelihood(
    spark: SparkSession, data_dir: str, gap_range: tuple[float, float] = GAP_RANGE
) -> DataFrame:
    """Fit all eleven families to each region's confirmed series by maximum likelihood, then score and rank them."""
    return rank_fits(
        fit_by_likelihood(
            with_quantile_bins(_load_regional_series(spark, data_dir)), gap_range
        ),
        REGION_KEYS,
    )


def expected_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected frequency per decile bin for each region and fitted distribution."""
    return expected_by_bin(
        fit_by_moments(with_quantile_bins(_load_regional_series(spark, data_dir))),
        REGION_KEYS,
    )


def rank_distribution_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank eleven distribution families against each region's confirmed series."""
    ranked_df = rank_fits(
        fit_by_moments(with_quantile_bins(_load_regional_series(spark, data_dir))),
        REGION_KEYS,
    )
    return ranked_df.select("region", "family", "cumulative_chi_square", "position")


def pearson3_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each region's fitted Pearson III density at its observed values."""
    return pearson3_densities(
        confirmed_series(spark, data_dir), REGION_KEYS, "report_date", "confirmed"
    )


def pearson3_density_curves(
    spark: SparkSession,
    data_dir: str,
    points: Sequence[int] = tuple(range(0, 101, 10)),
    skew: float = 2.96689285472791,
    loc: float = 923.5406763153179,
    scale: float = 1.0,
) -> DataFrame:
    """Evaluate two Pearson III densities per region: its fit at ``points``, and the given one at its confirmed values."""

    def evaluate_curve(name: str, params_df: DataFrame, x_values: Column) -> DataFrame:
        structs = F.transform(
            x_values.cast("array<bigint>"), lambda x: F.struct(x.alias("x"))
        )
        density_df = with_pearson3_density(params_df, structs, "x", CURVE_MARGIN)
        return density_df.select("region", F.lit(name).alias("curve"), "x", "density")

    series_df = _load_regional_series(spark, data_dir)
    given_params_df = series_df.withColumns(
        {"skew": F.lit(skew), "mean": F.lit(loc), "std": F.lit(scale)}
    )
    fitted_curve_df = evaluate_curve(
        "fitted", with_moments(series_df), F.lit(sorted(set(points)))
    )
    return fitted_curve_df.union(
        evaluate_curve("given", given_params_df, F.array_distinct("values"))
    )


def rank_national_fits(daily_df: DataFrame) -> DataFrame:
    """Fit the eleven families to daily ``confirmed`` totals by the method of moments and rank them, best first."""
    return rank_fits(
        fit_by_moments(
            with_quantile_bins(collect_sorted_series(daily_df, [], "confirmed"))
        ),
        [],
    ).drop("method")


def national_distribution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank eleven distribution families by goodness of fit to the national daily confirmed totals."""
    return rank_national_fits(_load_national_daily_totals(spark, data_dir))


def national_max_likelihood_ranking(
    spark: SparkSession, data_dir: str, gap_range: tuple[float, float] = GAP_RANGE
) -> DataFrame:
    """Rank the eleven families against the daily confirmed totals, each fitted by maximum likelihood."""
    series_df = collect_sorted_series(
        _load_national_daily_totals(spark, data_dir), [], "confirmed"
    )
    return rank_fits(fit_by_likelihood(with_quantile_bins(series_df), gap_range), [])


def national_pearson3_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fitted Pearson III density at each day's confirmed total, for plotting with the histogram."""
    return pearson3_densities(
        _load_national_daily_totals(spark, data_dir), [], "report_date", "confirmed"
    )


def national_confirmed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the national daily confirmed totals with ten equal-width bins."""
    return histogram(_load_national_daily_totals(spark, data_dir), "confirmed")
