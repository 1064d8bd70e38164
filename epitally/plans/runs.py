"""Entry points that orchestrate multiple jobs: the daily refresh and the lockdown analysis."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.operators.correlation import rank_correlates
from epitally.operators.reshape import union_all
from epitally.plans.countries import country_daily_metrics
from epitally.plans.distributions import rank_national_fits
from epitally.plans.growth import (
    aggregate_by_month,
    chart_frames,
    daily_totals,
    smoothed_daily_cases,
    with_reference_curves,
)
from epitally.plans.laboratory import testing_series
from epitally.plans.lockdown import LockdownAnalysis
from epitally.plans.patients import clean_case_feed
from epitally.plans.scraping import regional_daily_refresh
from epitally.session import run_concurrently
from epitally.sinks.publish import publish_table
from epitally.storage import resolve_output_dir

log = logging.getLogger(__name__)

# Daily steps in execution order, as (output table, job, date column).
DAILY_STEPS = [
    ("countries", country_daily_metrics, "report_date"),
    ("patients", clean_case_feed, "dateannounced"),
    ("tests", testing_series, "test_date"),
    ("regions", regional_daily_refresh, "report_date"),
]


def daily_run_all(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the scheduled jobs in order, and return the row count and date range of each published table.

    The jobs are independent. If one fails, the error is logged and the rest still run; all failures are then raised
    as an ``ExceptionGroup`` so that the scheduler sees them.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    summaries, failures = [], {}
    for step_no, (dataset, job, date_column) in enumerate(DAILY_STEPS, start=1):
        try:
            published = job(spark, data_dir, out_dir)
        except Exception as exc:
            log.exception(
                "Step %d failed; the table %s was not refreshed", step_no, dataset
            )
            failures[dataset] = exc
            continue
        summaries.append(
            published.agg(
                F.lit(dataset).alias("dataset"),
                F.lit(step_no).alias("step_no"),
                F.count("*").alias("row_count"),
                F.min(date_column).alias("first_date"),
                F.max(date_column).alias("last_date"),
            )
        )
    if failures:
        raise ExceptionGroup(
            f"These tables were not refreshed: {', '.join(failures)}",
            list(failures.values()),
        )
    return union_all(summaries)


def lockdown_analysis_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the nine tables used by the lockdown analysis charts and rankings, and return their row counts.

    Downstream tables are computed from the published upstream ones, so the reports are sorted only once.
    """
    out_dir, analysis, outputs = (
        resolve_output_dir(spark, out_dir),
        LockdownAnalysis(spark, data_dir),
        {},
    )

    def publish(name: str, result: DataFrame) -> DataFrame:
        outputs[name] = publish_table(result, out_dir, name).table
        return outputs[name]

    def publish_national_results() -> None:
        trend = publish("national_trend", with_reference_curves(daily_totals(growth)))
        publish("monthly_totals", aggregate_by_month(trend))
        publish("national_distribution_ranking", rank_national_fits(trend))

    def publish_regional_results() -> None:
        publish("lowess_trend", smoothed_daily_cases(growth))
        publish("ranked_frames", chart_frames(analysis.archive))

    def publish_enriched_results() -> None:
        publish("enriched_panel", analysis.enrich(analysis.reports))
        correlations = publish("correlation_matrix", analysis.correlations(growth))
        publish("feature_correlations", rank_correlates(correlations, "confirmed"))

    growth = publish("growth_features", analysis.growth())
    run_concurrently(
        spark,
        [publish_national_results, publish_regional_results, publish_enriched_results],
    )
    return union_all(
        table.agg(F.lit(name).alias("output_name"), F.count("*").alias("row_count"))
        for name, table in outputs.items()
    )
