"""Dashboard page queries: the main page from the published regional table, and drilldowns by date range and state."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.functions.numbers import ratio
from epitally.operators.reshape import union_all
from epitally.operators.statistics import sum_columns
from epitally.plans.dashboard import (
    AS_OF,
    aggregate_daily_change,
    new_case_shares,
    rank_daily_increases,
    with_age_band,
)
from epitally.plans.laboratory import daily_tests_and_cases
from epitally.plans.patients import (
    RECORD_VERSION_COLUMNS,
    current_patients,
    exported_cases,
    feed_records,
)
from epitally.plans.regional import (
    PUBLISHED_SCHEMA,
    REGIONS_TABLE,
    daily_counts,
    with_daily_changes,
)
from epitally.plans.scraping import regional_daily_refresh
from epitally.sources.tables import read_table
from epitally.storage import join_path, resolve_output_dir
from epitally.vocabulary import COUNT_MEASURES, REGION_DAY_KEYS, TOTAL_LABEL

MAIN_PAGE_COLUMNS = """panel report_date region regions confirmed recovered deaths percent_new new_case old_case change
    position""".split()
CASE_FIGURES = ["confirmed", "new_cases", "new_recovered", "new_deaths"]
DRILLDOWN_GROUPS = ["state", "panel", "day", "age_band", "gender", "typeoftransmission"]


def _union_panels(panels: dict[str, DataFrame]) -> DataFrame:
    return union_all(df.withColumn("panel", F.lit(name)) for name, df in panels.items())


def build_main_page(
    published_df: DataFrame, as_of: date = AS_OF
) -> dict[str, DataFrame]:
    """Build the eight main page panels, keyed by name, from the published regional table without further cleaning."""
    as_of_df = published_df.filter(F.col("report_date") <= as_of)
    daily_df = aggregate_daily_change(published_df, "confirmed")
    return {
        "affected_region_count": published_df.agg(
            F.count_distinct("region").alias("regions")
        ),
        "confirmed_by_day": published_df.groupBy("report_date").agg(
            *sum_columns(["confirmed"])
        ),
        "new_case_share_by_day": new_case_shares(daily_df),
        "days_with_new_cases": rank_daily_increases(daily_df).select(
            "report_date", "new_case"
        ),
        "new_case_change": rank_daily_increases(daily_df),
        "recovery_change": rank_daily_increases(
            aggregate_daily_change(as_of_df, "recovered")
        ),
        "region_day_totals": published_df.select(*REGION_DAY_KEYS, *COUNT_MEASURES),
        "bubble_series": as_of_df.select(*REGION_DAY_KEYS, "confirmed"),
    }


def published_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run the eight main page queries against the regional table published in ``data_dir``."""
    published_df = spark.read.schema(PUBLISHED_SCHEMA).parquet(
        join_path(data_dir, REGIONS_TABLE)
    )
    return _union_panels(build_main_page(published_df, as_of)).select(
        *MAIN_PAGE_COLUMNS
    )


def dashboard_from_published(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Run the daily regional scraping job, then build the main page from its published output."""
    out_dir = resolve_output_dir(spark, out_dir)
    regional_daily_refresh(spark, data_dir, out_dir)
    return published_dashboard(spark, out_dir, as_of)


def dashboard_drilldown(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2020, 4, 15),
    end_date: date = AS_OF,
    states: Sequence[str] = (),
) -> DataFrame:
    """Build the case, test, age/gender and transmission panels for a date range, per state and overall.

    Overall rows have a null state and also respect the ``states`` filter. Filters are applied after computing daily
    changes and each patient's latest record, so both still reflect the full history.
    """
    state_filter = F.col("state").isin(*states) if states else F.lit(True)
    patient_count = F.count("*").alias("patients")

    def aggregate_panel(
        df: DataFrame,
        state_col: str,
        date_col: str,
        group_cols: list[str],
        aggs: Sequence[Column],
    ) -> DataFrame:
        df = df.withColumnsRenamed({state_col: "state", date_col: "day"})
        filtered_df = df.filter(
            F.col("day").between(start_date, end_date) & state_filter
        )
        grouped = filtered_df.groupingSets(
            [["state", *group_cols], group_cols], "state", *group_cols
        )
        grouped = grouped.agg(F.grouping("state").alias("is_overall"), *aggs)
        return grouped.filter(F.isnotnull("state") | (F.col("is_overall") == 1))

    def with_shares(counts_df: DataFrame) -> DataFrame:
        return counts_df.withColumn(
            "share",
            ratio("patients", F.sum("patients").over(Window.partitionBy("state"))),
        )

    # Daily changes need only a one-day lookback, so skip reading earlier reports.
    date_filter = F.col("report_date").between(
        F.date_sub(F.lit(start_date), 1), end_date
    )
    cases_df = with_daily_changes(
        daily_counts(read_table(spark, data_dir, "daily_reports").filter(date_filter))
    )
    tests_df = daily_tests_and_cases(spark, data_dir).filter(
        F.col("region") != TOTAL_LABEL
    )
    case_list_df = with_age_band(exported_cases(spark, data_dir))
    patient_cols = [
        "patientnumber",
        *RECORD_VERSION_COLUMNS,
        "detectedstate",
        "dateannounced",
        "typeoftransmission",
    ]
    patients_df = current_patients(feed_records(spark, data_dir).select(*patient_cols))
    age_gender_df = aggregate_panel(
        case_list_df,
        "detected_state",
        "diagnosed_date",
        ["age_band", "gender"],
        [patient_count],
    )
    transmission_df = aggregate_panel(
        patients_df,
        "detectedstate",
        "dateannounced",
        ["typeoftransmission"],
        [patient_count],
    )
    panels = {
        "cases": aggregate_panel(
            cases_df, "region", "report_date", ["day"], sum_columns(CASE_FIGURES)
        ),
        "tests": aggregate_panel(
            tests_df, "region", "test_date", ["day"], sum_columns(["new_samples"])
        ),
        "age_gender": with_shares(age_gender_df),
        "transmission": with_shares(transmission_df),
    }
    return _union_panels(panels).select(
        *DRILLDOWN_GROUPS, *CASE_FIGURES, "new_samples", "patients", "share"
    )
