"""Data quality audits for the daily reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.numbers import zero_if_null, ratio
from epitally.operators.reshape import union_all
from epitally.operators.statistics import sum_columns
from epitally.plans.patients import exported_cases
from epitally.plans.profiles import clean_census, clean_hospitals, tourism
from epitally.plans.regional import REGION_WINDOW, daily_counts, panel_reports
from epitally.sources.tables import read_table
from epitally.vocabulary import REGION_DAY_KEYS, TOTAL_LABEL


def daily_change_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three definitions of daily new cases, which differ at gaps and decreases, and add the weekly change."""
    return daily_counts(read_table(spark, data_dir, "daily_reports")).select(
        *REGION_DAY_KEYS,
        "confirmed",
        REGION_WINDOW.change_from_zero("confirmed").alias("zero_base"),
        REGION_WINDOW.change_if_known("confirmed").alias("zero_delta"),
        REGION_WINDOW.absolute_change("confirmed").alias("absolute_change"),
        (F.col("confirmed") - REGION_WINDOW.days_before("confirmed", 7)).alias(
            "weekly_change"
        ),
    )


def total_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the total row of each delivery against the sum of its deduplicated regions."""
    delivery_keys = ["source_id", "archived_at", "report_date"]
    is_total = F.col("region") == TOTAL_LABEL
    return (
        read_table(spark, data_dir, "daily_reports")
        .filter(F.col("region").isNotNull() & F.col("report_date").isNotNull())
        .groupBy(*delivery_keys, "region")
        .agg(F.max("confirmed").alias("confirmed"))
        .groupBy(*delivery_keys)
        .agg(
            F.max(F.when(is_total, F.col("confirmed"))).alias("stated_total"),
            F.count_if(~is_total).alias("regions"),
            zero_if_null(F.sum(F.when(~is_total, F.col("confirmed")))).alias(
                "region_sum"
            ),
        )
        .withColumn("difference", F.col("stated_total") - F.col("region_sum"))
    )


def series_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the gaps, duplicates, downward revisions and late reports that distort each region's daily changes."""
    daily_stats = (
        panel_reports(read_table(spark, data_dir, "daily_reports"))
        .groupBy(*REGION_DAY_KEYS)
        .agg(
            F.count("*").alias("reports"),
            F.max("confirmed").alias("confirmed"),
            F.count_if(F.to_date("archived_at") > F.col("report_date")).alias(
                "late_reports"
            ),
        )
    )
    first_date = F.min("report_date")
    last_date = F.max("report_date")
    days_reported = F.count("*")
    return (
        daily_stats.withColumn(
            "fell", F.col("confirmed") < REGION_WINDOW.last_known("confirmed")
        )
        .groupBy("region")
        .agg(
            first_date.alias("first_date"),
            last_date.alias("last_date"),
            days_reported.alias("days_reported"),
            (F.datediff(last_date, first_date) + 1 - days_reported).alias(
                "missing_days"
            ),
            F.count_if(F.col("reports") > 1).alias("repeated_days"),
            F.count_if("fell").alias("falls"),
            *sum_columns(["late_reports"]),
        )
    )


def region_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each reported region name has a matching join key in each lookup table."""
    lookups = {
        "in_geo": read_table(spark, data_dir, "region_geo"),
        "in_closures": read_table(spark, data_dir, "school_closures"),
        "in_tourism": tourism(spark, data_dir),
        "in_census": clean_census(spark, data_dir),
        "in_hospitals": clean_hospitals(spark, data_dir),
    }
    reports = read_table(spark, data_dir, "daily_reports").filter(
        F.col("region") != TOTAL_LABEL
    )
    occurrences = union_all(
        table.select("region", F.lit(True).alias(name))
        for name, table in {"reports": reports, **lookups}.items()
    )
    flags = [(F.count(name) > 0).alias(name) for name in lookups]
    return (
        occurrences.groupBy("region")
        .agg(F.count("reports").alias("reports"), *flags)
        .filter(F.col("reports") > 0)
    )


def case_list_vs_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the crowd-sourced patient list's coverage of the official count, per region and day.

    Reports and patients are unioned into one time series, so a running sum replaces a date range join.
    """
    reports = panel_reports(read_table(spark, data_dir, "daily_reports"))
    official_counts = reports.select(
        *REGION_DAY_KEYS, "confirmed", F.lit(0).alias("if_unstated")
    )
    max_confirmed = F.coalesce(F.max("confirmed"), F.max("if_unstated"))
    listed_cases = exported_cases(spark, data_dir).select(
        "detected_state", "diagnosed_date", "diagnosed_date"
    )
    daily_totals = (
        union_all(
            [official_counts, listed_cases.toDF(*REGION_DAY_KEYS, "diagnosed_date")]
        )
        .groupBy(*REGION_DAY_KEYS)
        .agg(
            max_confirmed.alias("confirmed"),
            F.count("diagnosed_date").alias("listed_today"),
        )
    )
    return (
        daily_totals.withColumn(
            "listed_so_far", REGION_WINDOW.running_total("listed_today")
        )
        .filter(F.col("confirmed").isNotNull())
        .withColumn("coverage", ratio("listed_so_far", "confirmed"))
    )
