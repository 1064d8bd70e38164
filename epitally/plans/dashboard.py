"""Queries for the dashboard's metrics, time series, tables, map and search box."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.functions.dates import date_literal
from epitally.functions.numbers import (
    UNKNOWN_AGE,
    zero_if_null,
    parse_age,
    ratio,
    rounded_ratio,
)
from epitally.operators.reshape import pivot_aggregates
from epitally.operators.selection import search_and_filter, filter_trailing_period
from epitally.operators.statistics import sum_columns
from epitally.plans.countries import country_panel
from epitally.plans.patients import (
    AGE_RANGES,
    RECORD_VERSION_COLUMNS,
    current_patients,
    detailed_cases,
    exported_cases,
    feed_records,
)
from epitally.plans.regional import (
    daily_counts,
    panel_reports,
    with_coordinates,
    with_daily_changes,
)
from epitally.session import run_concurrently
from epitally.sinks.daily_table import collect_distinct_days
from epitally.sinks.publish import publish_table, scan_table_pattern
from epitally.sources.tables import read_table
from epitally.storage import join_path, list_names, resolve_output_dir
from epitally.vocabulary import CHANGE_COLUMN_BY_COUNT, COUNT_MEASURES

# The dashboard's default as-of date. No query reads the system clock, so runs are reproducible.
AS_OF = date(2020, 5, 15)

SEARCHED_COLUMNS = ["notes", "detected_city", "detected_district", "detected_state"]


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_reports")


def aggregate_daily_change(panel: DataFrame, measure: str) -> DataFrame:
    """Sum a measure's change per day as ``new_case``, and that same day's cumulative total as ``old_case``."""
    return panel.groupBy("report_date").agg(
        F.sum(CHANGE_COLUMN_BY_COUNT[measure]).alias("new_case"),
        F.sum(measure).alias("old_case"),
    )


def _daily_change_from_reports(reports: DataFrame, measure: str) -> DataFrame:
    return aggregate_daily_change(with_daily_changes(daily_counts(reports)), measure)


def new_case_shares(daily_totals: DataFrame) -> DataFrame:
    """Compute each day's change as a fraction of its cumulative total."""
    return daily_totals.select(
        "report_date", ratio("new_case", "old_case").alias("percent_new")
    )


def rank_daily_increases(daily_totals: DataFrame) -> DataFrame:
    """Rank days with an increase, smallest first, and add the increase as a rounded share of the total."""
    smallest_first = Window.orderBy("new_case", "report_date")
    return daily_totals.filter(F.col("new_case") > 0).withColumns(
        {
            "change": rounded_ratio("new_case", "old_case", 2),
            "position": F.row_number().over(smallest_first),
        }
    )


def with_age_band(cases: DataFrame, band_width: int = 10) -> DataFrame:
    """Add ``age_band``, the lower bound of each patient's age band. Unknown ages are assigned to band -1."""
    age = F.col("age_band")
    parsed = cases.withColumn("age_band", parse_age("age", AGE_RANGES))
    return parsed.withColumn(
        "age_band",
        F.when(age == UNKNOWN_AGE, UNKNOWN_AGE).otherwise(age - age % band_width),
    )


def affected_region_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct regions that have reported."""
    return panel_reports(_read_reports(spark, data_dir)).agg(
        F.count_distinct("region").alias("regions")
    )


def confirmed_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cumulative confirmed cases per day over the regions that reported that day."""
    return (
        daily_counts(_read_reports(spark, data_dir))
        .groupBy("report_date")
        .agg(*sum_columns(["confirmed"]))
    )


def new_case_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's new cases as a fraction of its confirmed total."""
    return new_case_shares(
        _daily_change_from_reports(_read_reports(spark, data_dir), "confirmed")
    )


def days_with_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new cases per day, keeping only days with an increase."""
    return (
        _daily_change_from_reports(_read_reports(spark, data_dir), "confirmed")
        .filter(F.col("new_case") > 0)
        .drop("old_case")
    )


def new_case_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily new cases, the cumulative total and their ratio, ranked by ascending increase."""
    return rank_daily_increases(
        _daily_change_from_reports(_read_reports(spark, data_dir), "confirmed")
    )


def recovery_change(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return daily recoveries up to ``as_of``, the cumulative total and their ratio, ranked by ascending increase."""
    return rank_daily_increases(
        _daily_change_from_reports(
            _read_reports(spark, data_dir).filter(F.col("report_date") <= as_of),
            "recovered",
        )
    )


def region_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confirmed, recovered and death counts per day and region."""
    return daily_counts(_read_reports(spark, data_dir)).select(
        "report_date", "region", *COUNT_MEASURES
    )


def bubble_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pattern: str = "regions*",
    as_of: date = AS_OF,
) -> DataFrame:
    """Publish confirmed cases as monthly tables and a backup, then build chart data from tables matching ``pattern``.

    A monthly table is truncated if its month no longer has any reports.
    """
    tables_dir = join_path(resolve_output_dir(spark, out_dir), "monthly_tables")
    counts = region_day_totals(spark, data_dir).select(
        "report_date", "region", "confirmed"
    )
    # Sort the backup by date to enable data skipping in each month's scan.
    backup = publish_table(
        counts.sortWithinPartitions("report_date"), tables_dir, "backup_regions"
    ).table
    months = collect_distinct_days(
        backup.select(F.trunc("report_date", "month").alias("month")), "month"
    )
    tables = dict.fromkeys(
        list_names(spark, tables_dir, "regions_????_??"), backup.limit(0)
    )
    for month in months:
        in_month = F.col("report_date").between(
            date_literal(month), F.last_day(date_literal(month))
        )
        tables[f"regions_{month.year:04}_{month.month:02}"] = backup.filter(in_month)
    run_concurrently(
        spark,
        [partial(publish_table, df, tables_dir, name) for name, df in tables.items()],
    )
    matching = scan_table_pattern(spark, tables_dir, pattern, counts.schema).filter(
        F.col("report_date") <= as_of
    )
    return matching.groupBy("report_date", "region").agg(*sum_columns(["confirmed"]))


def compare_regions(
    spark: SparkSession,
    data_dir: str,
    regions: Sequence[str] = ("Zarvath", "Odisha", "Punjab"),
) -> DataFrame:
    """Pivot confirmed cases into one column per selected region, for every day on which any region reported."""
    selected_region = F.when(F.col("region").isin(*regions), F.col("region")).alias(
        "region"
    )
    by_region_day = panel_reports(_read_reports(spark, data_dir)).groupBy(
        "report_date", selected_region
    )
    max_counts = by_region_day.agg(zero_if_null(F.max("confirmed")).alias("confirmed"))
    return max_counts.groupBy("report_date").agg(
        *pivot_aggregates("region", regions, "confirmed")
    )


def compare_countries(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = ("India", "United States", "South Korea"),
) -> DataFrame:
    """Pivot daily new cases into one column per selected country, plus the world total."""
    by_day = country_panel(spark, data_dir).groupBy("report_date")
    return by_day.agg(
        *pivot_aggregates("country", countries, "new_cases"),
        F.sum("new_cases").alias("world"),
    )


def trailing_period_map(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, days: int = 30
) -> DataFrame:
    """Return each region's coordinates, latest count and changes in the last ``days`` days, skipping older reports."""
    lookback_reports = filter_trailing_period(
        _read_reports(spark, data_dir), "report_date", as_of, days + 1
    )
    period = filter_trailing_period(
        with_daily_changes(daily_counts(lookback_reports)), "report_date", as_of, days
    )
    by_region = period.groupBy("region").agg(
        F.count("*").alias("days_reported"),
        F.max("report_date").alias("last_date"),
        F.max_by("confirmed", "report_date").alias("confirmed"),
        *sum_columns([CHANGE_COLUMN_BY_COUNT[name] for name in COUNT_MEASURES]),
    )
    return with_coordinates(by_region, read_table(spark, data_dir, "region_geo"))


def age_gender_distribution(
    spark: SparkSession, data_dir: str, band_width: int = 10
) -> DataFrame:
    """Count patients by age band and gender, with their share of the total. Unknown ages are assigned to band -1."""
    cases = with_age_band(exported_cases(spark, data_dir), band_width)
    counts = cases.groupBy("age_band", "gender").agg(F.count("*").alias("patients"))
    return counts.withColumn(
        "share", ratio("patients", counts.agg(F.sum("patients")).scalar())
    )


def age_summary_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize known patient ages per state: mean, min, max and exact quartiles."""
    cases = detailed_cases(spark, data_dir).filter(F.col("detected_state").isNotNull())
    age_counts = cases.groupBy("detected_state", "age").agg(
        F.count("*").alias("patients")
    )
    age = F.when(F.col("age") != UNKNOWN_AGE, F.col("age"))
    patients = F.col("patients")
    known_age_count = F.sum(F.when(age.isNotNull(), patients).otherwise(0))
    # Ages have three digits at most, so a state's percentile buffer stays small however many patients it has.
    quartiles = F.percentile(age, [0.25, 0.5, 0.75], patients)
    return age_counts.groupBy("detected_state").agg(
        F.sum(patients).alias("patients"),
        known_age_count.alias("known_ages"),
        ratio(F.sum(age * patients), known_age_count).alias("mean_age"),
        F.min(age).alias("min_age"),
        *[
            quartiles[index].alias(name)
            for index, name in enumerate(["q1", "median_age", "q3"])
        ],
        F.max(age).alias("max_age"),
    )


def transmission_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by transmission category at state and district level, using each patient's latest record."""
    state, district, category = fields = [
        "detectedstate",
        "detecteddistrict",
        "typeoftransmission",
    ]
    patients = current_patients(
        feed_records(spark, data_dir).select(
            "patientnumber", *RECORD_VERSION_COLUMNS, *fields
        )
    )
    level = F.when(F.grouping(district) == 1, "state").otherwise("district")
    return (
        patients.groupingSets([[state, category], fields], *fields)
        .agg(level.alias("level"), F.count("*").alias("patients"))
        .select("level", *fields, "patients")
    )


def search_cases(
    spark: SparkSession,
    data_dir: str,
    text: str = "hills",
    genders: Sequence[str] = ("Female",),
    statuses: Sequence[str] = ("Hospitalized", "Recovered"),
) -> DataFrame:
    """Search the patient list's notes and location columns for ``text``, filtered by gender and status."""
    facets = {"gender": genders, "current_status": statuses}
    matches = search_and_filter(
        exported_cases(spark, data_dir), text, SEARCHED_COLUMNS, facets
    )
    return matches.drop(
        "government_id", "contracted", "nationality", "status_change_date"
    )
