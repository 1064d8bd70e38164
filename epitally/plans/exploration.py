"""Exploratory data analysis: distinct names, sorting, sampling, column profiling and summary statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from epitally.operators.cleaning import columns_of_type
from epitally.operators.ordering import Descending, position, with_running_aggregates
from epitally.operators.reshape import union_all
from epitally.operators.selection import head_tail, nth_row_per_group, sample_rows
from epitally.operators.statistics import (
    describe_numeric,
    histogram,
    profile_columns,
    value_counts,
)
from epitally.plans.countries import country_panel, parse_country_feeds
from epitally.plans.growth import growth_features
from epitally.plans.regional import filter_regional_reports
from epitally.sources.csv_files import read_csv_bundle
from epitally.sources.tables import read_document_table, read_table, table_schema
from epitally.vocabulary import REPORT_COLUMNS

BUNDLED_TABLES = ["test_reports", "hospitals", "census", "case_list"]


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_reports").select(*REPORT_COLUMNS)


def distinct_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw region names in the tables that use them as a join key."""
    return union_all(
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("table_name"), "region"
        )
        for name in ("daily_reports", "census", "hospitals")
    ).distinct()


def distinct_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the panel's distinct country names, to check which feed spellings still need normalizing."""
    return (
        parse_country_feeds(read_document_table(spark, data_dir, "country_feeds"))
        .accepted.select("country")
        .distinct()
    )


def sorted_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all archived reports in descending order of confirmed cases."""
    order_by = [Descending("confirmed"), "report_date", "row_id"]
    return with_running_aggregates(
        _read_reports(spark, data_dir), [], order_by, position=position()
    )


def head_tail_reports(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first and last ``n`` archived reports in date order."""
    return head_tail(_read_reports(spark, data_dir), ["report_date", "row_id"], n)


def second_report_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's second report in ``row_id`` order."""
    return nth_row_per_group(
        _read_reports(spark, data_dir).filter(F.col("region").isNotNull()),
        ["region"],
        ["row_id"],
        2,
    )


def sample_reports(
    spark: SparkSession, data_dir: str, n: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample ``n`` regional reports to spot-check the days since each region's first case."""
    reports_df = filter_regional_reports(_read_reports(spark, data_dir)).select(
        "row_id", "region", "report_date"
    )
    first_dates_df = reports_df.groupBy("region").agg(
        F.min("report_date").alias("first_case_date")
    )
    return first_dates_df.join(
        F.broadcast(sample_rows(reports_df, "row_id", n, seed)), "region"
    ).select(
        *reports_df.columns,
        "first_case_date",
        F.datediff("report_date", "first_case_date").alias("day_of_case")
    )


def profile_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each column in the raw patient list."""
    return profile_columns(read_table(spark, data_dir, "case_list")).drop("text_length")


def profile_csv_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four bundled CSV tables by name from ``data_dir`` and profile their columns."""
    tables = read_csv_bundle(
        spark, data_dir, {name: table_schema(name) for name in BUNDLED_TABLES}
    )
    output_cols = ["column_name", "row_count", "non_null_count", "text_length"]
    return union_all(
        profile_columns(df).select(F.lit(name).alias("table_name"), *output_cols)
        for name, df in tables.items()
    )


def describe_growth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric growth feature."""
    features_df = growth_features(spark, data_dir).drop("row_id")
    return describe_numeric(features_df, columns_of_type(features_df, NumericType))


def describe_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric column of the country panel."""
    panel_df = country_panel(spark, data_dir)
    return describe_numeric(panel_df, columns_of_type(panel_df, NumericType))


def new_case_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each ``new_cases`` value in the country panel, most frequent first."""
    return value_counts(country_panel(spark, data_dir), "new_cases")


def new_case_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of ``new_cases`` in the country panel with ten equal-width bins."""
    return histogram(country_panel(spark, data_dir), "new_cases")
