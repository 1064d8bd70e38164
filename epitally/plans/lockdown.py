"""Lockdown analysis of reports enriched with their lockdown phase, region profile and growth features.

Unlike the published panel, the analysis does not deduplicate reports or normalize region names.
"""

from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.dates import parse_date
from epitally.functions.text import strip_whitespace
from epitally.models.clustering import kmeans
from epitally.operators.cleaning import exclude_label
from epitally.operators.correlation import (
    correlations_with_categories,
    correlations_with_target,
    rank_correlates,
)
from epitally.operators.dedupe import first_row_per_key
from epitally.operators.joins import (
    fill_nulls_from_row,
    skew_aware_left_join,
    skew_aware_lookup_join,
)
from epitally.operators.ordering import position, with_running_aggregates
from epitally.operators.reshape import collect_categories, one_hot
from epitally.operators.skew import HotGroups, find_hot_groups
from epitally.plans.growth import with_growth
from epitally.plans.profiles import (
    CAPACITY_COLUMNS,
    PARENT_REGION,
    PROFILE_COLUMNS,
    region_profile,
    tourism,
)
from epitally.plans.regional import filter_regional_reports
from epitally.session import run_concurrently, using_settings
from epitally.sinks.publish import publish_table
from epitally.sources.sheets import read_sheet
from epitally.sources.tables import read_table
from epitally.storage import materialize, resolve_output_dir
from epitally.vocabulary import REPORT_COLUMNS, TOTAL_LABEL

# Inclusive date range during which regions decided on closures independently.
LOCAL_PHASE = (date(2020, 3, 6), date(2020, 3, 23))

# Column name prefix of the one-hot phase indicators. The misspelling matches the published schema.
PHASE_PREFIX = "LockdowType_"

FEATURES = [
    "confirmed",
    "deaths",
    *PROFILE_COLUMNS,
    "day_of_case",
    "case_growth",
    "death_growth",
    "daily_case",
]


def build_closure_calendar(closures_df: DataFrame) -> DataFrame:
    """Return one row per region with a map from school closure date to lockdown type, limited to the local phase."""
    parsed_df = closures_df.withColumn(
        "closure_date", parse_date("closure_date", "dd/MM/yy")
    )
    local_phase_df = first_row_per_key(
        parsed_df.filter(F.col("closure_date").between(*LOCAL_PHASE)),
        ["region", "closure_date"],
        ["row_id"],
    )
    closure_map = F.map_from_entries(
        F.collect_list(F.struct("closure_date", strip_whitespace("lockdown_type")))
    )
    return local_phase_df.groupBy("region").agg(closure_map.alias("closures"))


def _lockdown_phase() -> Column:
    """Return ``Open`` before the local phase, ``National`` after it, and that day's closure type or ``Local`` in it."""
    report_date, (start_date, end_date) = F.col("report_date"), LOCAL_PHASE
    local_type = F.coalesce(F.try_element_at("closures", report_date), F.lit("Local"))
    return (
        F.when(report_date < start_date, "Open")
        .when(report_date > end_date, "National")
        .otherwise(local_type)
        .alias("lockdown_type")
    )


def _indicator_name() -> Column:
    return F.concat(F.lit(PHASE_PREFIX), "lockdown_type")


@dataclass
class LockdownAnalysis:
    """Lazily loaded inputs of the lockdown analysis and the transformations that combine them."""

    spark: SparkSession
    data_dir: str
    closures_sheet: str | None = None
    visitors_sheet: str | None = None

    @cached_property
    def archive(self) -> DataFrame:
        """All archived reports."""
        return read_table(self.spark, self.data_dir, "daily_reports").select(
            *REPORT_COLUMNS
        )

    @cached_property
    def reports(self) -> DataFrame:
        """All reports, excluding total rows."""
        return exclude_label(self.archive, "region", TOTAL_LABEL)

    @cached_property
    def hot_regions(self) -> HotGroups:
        """Skewed region keys with too many reports for a single task."""
        return find_hot_groups(self.reports, ["region"])

    @cached_property
    def calendar(self) -> DataFrame:
        """The school closure calendar for each region."""
        if self.closures_sheet:
            return build_closure_calendar(
                read_sheet(self.spark, self.closures_sheet, "closures")
            )
        return build_closure_calendar(
            read_table(self.spark, self.data_dir, "school_closures")
        )

    @cached_property
    def profiles(self) -> DataFrame:
        """The region profiles, materialized because both the join and the imputation donor lookup read them."""
        return materialize(
            region_profile(self.spark, self.data_dir, self.visitors_sheet)
        )

    @cached_property
    def donor(self) -> DataFrame:
        """The profile used to impute missing hospital capacity. Empty if its region has fewer than two reports."""
        is_donor = F.col("region") == PARENT_REGION
        return self.profiles.filter(
            is_donor & self.archive.filter(is_donor).agg(F.count("*") >= 2).scalar()
        )

    @cached_property
    def phase_indicators(self) -> dict[str, Column]:
        """A one-hot column per phase seen in regional reports. Outside the local phase, only the date matters."""
        region = F.when(
            F.col("report_date").between(*LOCAL_PHASE), F.col("region")
        ).alias("region")
        region_dates_df = (
            filter_regional_reports(self.archive)
            .select(region, "report_date")
            .distinct()
        )
        phases = collect_categories(
            region_dates_df.join(self.calendar, "region", "left").select(
                _lockdown_phase()
            ),
            "lockdown_type",
        )
        return one_hot("lockdown_type", phases, PHASE_PREFIX)

    def prepared(self) -> Self:
        """Precompute ``profiles`` and ``hot_regions`` concurrently, since each needs its own pass over the data."""
        run_concurrently(self.spark, [lambda: self.profiles, lambda: self.hot_regions])
        return self

    def growth(self) -> DataFrame:
        """Compute growth features for every regional report."""
        return with_growth(self.archive, self.hot_regions)

    def enrich(self, reports_df: DataFrame) -> DataFrame:
        """Add the lockdown phase and region profile to reports, and impute missing hospital capacity."""
        joined_df = skew_aware_lookup_join(
            reports_df, [self.calendar, self.profiles], ["region"], self.hot_regions
        )
        return fill_nulls_from_row(
            joined_df.select(*reports_df.columns, _lockdown_phase(), *PROFILE_COLUMNS),
            self.donor,
            CAPACITY_COLUMNS,
        )

    def features(self, growth_df: DataFrame) -> DataFrame:
        """Return the numeric features and lockdown phase for each row of ``growth_df``."""
        return self.enrich(growth_df).select(
            "row_id", "region", *FEATURES, "lockdown_type"
        )

    def correlations(self, growth_df: DataFrame) -> DataFrame:
        """Compute pairwise correlations across all features and phase indicators."""
        return correlations_with_categories(
            self.features(growth_df), FEATURES, _indicator_name()
        )


def with_lockdown_phase(
    reports_df: DataFrame, calendar_df: DataFrame, hot_regions: HotGroups | None = None
) -> DataFrame:
    """Label each report with its ``lockdown_type``, using a calendar from ``build_closure_calendar``."""
    return skew_aware_lookup_join(
        reports_df, [calendar_df], ["region"], hot_regions
    ).select(*reports_df.columns, _lockdown_phase())


def lockdown_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every report with its lockdown phase, based on fixed dates and the school closure calendar."""
    analysis = LockdownAnalysis(spark, data_dir)
    return with_lockdown_phase(
        analysis.archive.select("row_id", "region", "report_date"), analysis.calendar
    )


def region_history(
    spark: SparkSession, data_dir: str, region: str = "Zarvath"
) -> DataFrame:
    """Return all reports for one region, numbered in date order, with their lockdown phase."""
    analysis = LockdownAnalysis(spark, data_dir)
    region_filter = F.col("region") == region
    numbered_df = with_running_aggregates(
        analysis.archive.filter(region_filter),
        [],
        ["report_date", "row_id"],
        position=position(),
    )
    closure_map = analysis.calendar.filter(region_filter).select("closures").scalar()
    return numbered_df.withColumn("closures", closure_map).select(
        *REPORT_COLUMNS, _lockdown_phase(), "position"
    )


def reports_with_tourism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join regional reports with visitor counts, keeping both join keys to expose unmatched and duplicate names."""
    reports_df = LockdownAnalysis(spark, data_dir).reports
    return skew_aware_left_join(
        reports_df, tourism(spark, data_dir), "region", "region", suffix="_tourism"
    )


def enriched_panel(
    spark: SparkSession,
    data_dir: str,
    closures_sheet: str | None = None,
    visitors_sheet: str | None = None,
) -> DataFrame:
    """Enrich every regional report with its lockdown phase and region profile, imputing missing hospital capacity.

    School closures and tidy visitor counts are read from CSV sheets if their locations are provided.
    """
    analysis = LockdownAnalysis(spark, data_dir, closures_sheet, visitors_sheet)
    return analysis.enrich(analysis.reports)


def phase_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize growth by region and lockdown phase, flagging the phase of each region's first report."""
    analysis = LockdownAnalysis(spark, data_dir)
    growth_factor = F.when(
        F.col("confirmed").isNotNull() & (F.col("confirmed_prev") != 0),
        F.col("case_growth"),
    )
    day_count = F.count_distinct("report_date")
    return (
        with_lockdown_phase(analysis.growth(), analysis.calendar, analysis.hot_regions)
        .groupBy("region", "lockdown_type")
        .agg(
            F.count("*").alias("reports"),
            day_count.alias("days"),
            (F.sum("daily_case") / day_count).alias("mean_daily_case"),
            F.avg(growth_factor).alias("mean_case_growth"),
            (F.min("day_of_case") == 0).alias("first_reported_here"),
        )
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the feature matrix with one-hot phase columns, and return it with the indicators as an array column."""
    analysis = LockdownAnalysis(spark, data_dir).prepared()
    indicators = analysis.phase_indicators
    phase_flags = F.array(*indicators.values()).cast("array<int>")
    matrix_df = analysis.features(analysis.growth()).withColumn(
        "phase_flags", phase_flags
    )
    # Phase names come from the data and may differ only in case. Change the shared session's config only if they do.
    has_case_collision = len({name.lower() for name in indicators}) < len(indicators)
    with using_settings(
        spark, {"spark.sql.caseSensitive": "true"} if has_case_collision else {}
    ):
        wide_df = matrix_df.select(
            "*", *[indicator.alias(name) for name, indicator in indicators.items()]
        )
        published = publish_table(
            wide_df, resolve_output_dir(spark, out_dir), "feature_matrix"
        )
    return spark.read.schema(matrix_df.schema).parquet(published.path)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the analysis features, in long format for a heat map."""
    analysis = LockdownAnalysis(spark, data_dir).prepared()
    return analysis.correlations(analysis.growth())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by the strength of their correlation with confirmed cases."""
    analysis = LockdownAnalysis(spark, data_dir).prepared()
    features_df = analysis.features(analysis.growth())
    return rank_correlates(
        correlations_with_target(features_df, FEATURES, _indicator_name(), "confirmed"),
        "confirmed",
    )


def cluster_regions(
    spark: SparkSession, data_dir: str, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster regions with k-means on their mean outbreak, population, visitor and hospital capacity features."""
    analysis = LockdownAnalysis(spark, data_dir)
    means_df = (
        analysis.features(analysis.growth())
        .groupBy("region")
        .agg(*[F.avg(name).alias(name) for name in FEATURES])
    )
    return kmeans(materialize(means_df), "region", FEATURES, num_clusters, seed)
