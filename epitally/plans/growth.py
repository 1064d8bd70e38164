"""Outbreak growth analysis: per-report features, national totals and per-region curve fitting."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.curves import GrowthCurves
from epitally.functions.numbers import zero_if_null, ratio
from epitally.models.growth import find_closest_curve, compare_growth_fits
from epitally.models.logistic import fit_logistic
from epitally.models.lowess import lowess
from epitally.operators.ordering import (
    position,
    previous_row,
    running_minimum,
    with_running_aggregates,
)
from epitally.operators.reshape import union_all
from epitally.operators.skew import HotGroups
from epitally.operators.statistics import sum_columns
from epitally.operators.timeseries import TimeSeriesWindow
from epitally.plans.regional import REGION_WINDOW, filter_regional_reports
from epitally.sources.tables import read_table
from epitally.storage import materialize
from epitally.vocabulary import COUNT_MEASURES, REGION_DAY_KEYS, REPORT_COLUMNS

DAILY_TOTALS = [*COUNT_MEASURES, "daily_case"]

# Exclusive start date of each animated chart, keyed by measure.
FRAME_START_DATES = {"confirmed": date(2020, 3, 1), "recovered": date(2020, 3, 7)}


def with_growth(
    reports_df: DataFrame, hot_regions: HotGroups | None = None
) -> DataFrame:
    """Add days since the region's first report and growth since the previous report to each regional report.

    Same-day duplicates are ordered by ``row_id``. Undefined growth factors default to 0. ``daily_case`` is the
    absolute change, so a downward revision counts as positive.
    """
    lagged_df = with_running_aggregates(
        filter_regional_reports(reports_df).select(*REPORT_COLUMNS),
        ["region"],
        ["report_date", "row_id"],
        hot_regions,
        first_case_date=running_minimum("report_date"),
        previous=previous_row("confirmed", "deaths"),
    )
    confirmed_prev = zero_if_null(F.col("previous.confirmed"))
    deaths_prev = zero_if_null(F.col("previous.deaths"))
    return lagged_df.select(
        *REPORT_COLUMNS,
        "first_case_date",
        F.datediff("report_date", "first_case_date").alias("day_of_case"),
        confirmed_prev.alias("confirmed_prev"),
        deaths_prev.alias("deaths_prev"),
        ratio("confirmed", confirmed_prev, default=0).alias("case_growth"),
        ratio("deaths", deaths_prev, default=0).alias("death_growth"),
        zero_if_null(F.abs(F.col("confirmed") - confirmed_prev)).alias("daily_case"),
    )


def confirmed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum non-null ``confirmed`` per region and day, the input series for the models."""
    non_null_df = filter_regional_reports(
        read_table(spark, data_dir, "daily_reports")
    ).filter(F.col("confirmed").isNotNull())
    return non_null_df.groupBy(*REGION_DAY_KEYS).agg(
        F.max("confirmed").alias("confirmed")
    )


def growth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add days since the first report, lagged values, growth factors and daily cases to each region's reports."""
    return with_growth(read_table(spark, data_dir, "daily_reports"))


def daily_totals(growth_df: DataFrame) -> DataFrame:
    """Sum all regional reports by report date."""
    return growth_df.groupBy("report_date").agg(*sum_columns(DAILY_TOTALS))


def with_reference_curves(
    daily_df: DataFrame, curves: GrowthCurves = GrowthCurves()
) -> DataFrame:
    """Add the fixed reference curves to daily totals, plus a line whose slope is the mean of ``daily_case``."""
    window = TimeSeriesWindow([], "report_date")
    x = F.col("day_index")
    return daily_df.withColumn("day_index", window.index()).select(
        "report_date",
        "day_index",
        *DAILY_TOTALS,
        *[curve.alias(f"{name}_curve") for name, curve in curves.fixed(x).items()],
        curves.line(x, F.avg("daily_case").over(window.whole())).alias(
            "mean_slope_line"
        ),
    )


def aggregate_by_month(daily_df: DataFrame, with_year: bool = False) -> DataFrame:
    """Sum daily totals by month number. Months are combined across years unless ``with_year`` is set."""
    year_cols = [F.year("report_date").alias("year")] if with_year else []
    grouped = daily_df.groupBy(*year_cols, F.month("report_date").alias("month_no"))
    return grouped.agg(F.count("*").alias("days"), *sum_columns(DAILY_TOTALS))


def national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national daily totals with linear, exponential and logistic reference curves."""
    return with_reference_curves(daily_totals(growth_features(spark, data_dir)))


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum national daily totals by month number."""
    return aggregate_by_month(daily_totals(growth_features(spark, data_dir)))


def mean_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means used to parameterize the growth curves: cases per day and growth factor per report."""
    return growth_features(spark, data_dir).agg(
        ratio(F.sum("daily_case"), F.count_distinct("report_date")).alias(
            "mean_daily_case"
        ),
        F.avg("case_growth").alias("mean_case_growth"),
    )


def chart_frames(
    reports_df: DataFrame, start_dates: Mapping[str, date] = FRAME_START_DATES
) -> DataFrame:
    """Rank regions by ascending total for each measure and each day after that measure's start date."""
    daily_df = (
        filter_regional_reports(reports_df)
        .groupBy(*REGION_DAY_KEYS)
        .agg(*sum_columns(list(start_dates)))
    )
    daily_df = materialize(
        daily_df.withColumn("day_of_case", REGION_WINDOW.days_since_first())
    )
    frames_df = union_all(
        daily_df.filter(F.col("report_date") > start_date).select(
            F.lit(measure).alias("measure"),
            "report_date",
            "region",
            "day_of_case",
            F.col(measure).alias("total"),
        )
        for measure, start_date in start_dates.items()
    )
    return with_running_aggregates(
        frames_df, ["report_date", "measure"], ["total", "region"], position=position()
    )


def ranked_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily frames for two animated bar charts, ranking regions by ascending cases and by ascending recoveries."""
    return chart_frames(read_table(spark, data_dir, "daily_reports"))


def smoothed_daily_cases(growth_df: DataFrame) -> DataFrame:
    """Smooth each region's daily cases over ``day_of_case`` using robust LOWESS."""
    return lowess(growth_df, ["region"], "day_of_case", "daily_case")


def lowess_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust LOWESS trend to each region's daily cases over the days since its first report."""
    return smoothed_daily_cases(growth_features(spark, data_dir))


def closest_growth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reference curve that best matches each region's confirmed series."""
    return find_closest_curve(
        confirmed_series(spark, data_dir), REGION_WINDOW, "confirmed"
    )


def linear_vs_exponential_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear and exponential models to each region's confirmed series and report the better fit."""
    return compare_growth_fits(
        confirmed_series(spark, data_dir), REGION_WINDOW, "confirmed"
    )


def fit_logistic_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic growth curve per region to estimate the final outbreak size and inflection point."""
    return fit_logistic(
        confirmed_series(spark, data_dir), ["region"], "report_date", "confirmed"
    )
