"""Streaming jobs for regional reports, read as typed rows or CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.operators.dedupe import dedupe_by_max
from epitally.plans.regional import (
    to_published_schema,
    compute_metric_upserts,
    daily_counts,
    from_published_schema,
    daily_panel_table,
)
from epitally.sinks.daily_table import DailyTable, collect_distinct_days
from epitally.sinks.publish import setting_aside
from epitally.sources.report_files import (
    REPORT_SCHEMA,
    parse_report_files,
    read_report_folder,
)
from epitally.sources.tables import read_table
from epitally.storage import cached, join_path, resolve_output_dir
from epitally.streaming.runner import (
    BatchLog,
    backfill,
    batch_dir_name,
    stage_new_rows,
    run_streaming_aggregation,
    run_until_caught_up,
)
from epitally.vocabulary import COUNT_MEASURES, REGION_DAY_KEYS

DAILY_MAX_SCHEMA = "region string, report_date date, confirmed bigint, recovered bigint, deaths bigint, reports bigint"


def typed_report_log(spark: SparkSession, out_dir: str) -> BatchLog:
    """Return the append-only archive written by ``follow_report_files``."""
    return BatchLog(
        spark, join_path(out_dir, "typed_report_log"), StructType.fromDDL(REPORT_SCHEMA)
    )


def follow_report_files(files: DataFrame, out_dir: str) -> None:
    """Parse each new report file and append its typed rows to the archive exactly once."""
    archive = typed_report_log(files.sparkSession, out_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_path = join_path(out_dir, "rejected_report_log")
        with setting_aside(
            parse_report_files(batch_df), quarantine_path, batch_dir_name(batch_id)
        ) as reports:
            archive.append(reports, batch_id)

    run_until_caught_up(files, out_dir, "report_files", process_batch)


def stream_report_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    waves: int = 2,
    csv_dir: str | None = None,
) -> DataFrame:
    """Ingest each new report file once and return the archive of typed rows.

    Files come from the stored table, or from ``csv_dir`` if given. A corrected file in ``csv_dir`` needs a new name.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    if csv_dir:
        landing_dir = join_path(out_dir, "inboxes", "report_files")
        streams = stage_new_rows(read_report_folder(spark, csv_dir), landing_dir, waves)
    else:
        streams = backfill(spark, data_dir, out_dir, "report_files", waves)
    for files in streams:
        follow_report_files(files, out_dir)
    return typed_report_log(spark, out_dir).read()


def _daily_max_table_name(allowed_days: int | None) -> str:
    return "daily_max" if allowed_days is None else "daily_max_on_time"


def daily_max_table(
    spark: SparkSession, out_dir: str, allowed_days: int | None = None
) -> DailyTable:
    """Return the table maintained by ``run_daily_max_stream``."""
    return DailyTable(
        spark,
        join_path(out_dir, _daily_max_table_name(allowed_days)),
        StructType.fromDDL(DAILY_MAX_SCHEMA),
    )


def run_daily_max_stream(
    reports: DataFrame, out_dir: str, allowed_days: int | None = None
) -> None:
    """Maintain the maximum counts and the number of reports for each region and day.

    Reports archived more than ``allowed_days`` after their report date go to a side output instead. Lateness depends
    only on a report's own dates, so the result is independent of arrival order.
    """
    reports = reports.dropna(subset=REGION_DAY_KEYS)
    side_outputs = {}
    if allowed_days is not None:
        is_late = F.datediff(F.to_date("archived_at"), "report_date") > allowed_days
        reports, side_outputs = reports.filter(~is_late), {
            "late_reports": reports.filter(is_late)
        }
    daily_max = dedupe_by_max(
        reports, REGION_DAY_KEYS, COUNT_MEASURES, F.count("*").alias("reports")
    )
    table = daily_max_table(reports.sparkSession, out_dir, allowed_days)
    merge_updates = partial(table.upsert, keys=REGION_DAY_KEYS)
    run_streaming_aggregation(
        daily_max,
        out_dir,
        _daily_max_table_name(allowed_days),
        merge_updates,
        **side_outputs
    )


def stream_daily_max(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, waves: int = 2
) -> DataFrame:
    """Stream the stored reports and return the maximum counts per region and day, with no lateness limit."""
    return stream_daily_max_on_time(spark, data_dir, out_dir, waves, allowed_days=None)


def stream_daily_max_on_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    waves: int = 2,
    allowed_days: int | None = 2,
) -> DataFrame:
    """Stream the stored reports into maximum counts per region and day, routing late reports to a side output."""
    out_dir = resolve_output_dir(spark, out_dir)
    for reports in backfill(spark, data_dir, out_dir, "daily_reports", waves):
        run_daily_max_stream(reports, out_dir, allowed_days)
    return daily_max_table(spark, out_dir, allowed_days).read()


def streaming_panel_table(spark: SparkSession, out_dir: str) -> DailyTable:
    """Return the published panel table maintained by ``run_regional_metrics_stream``."""
    return daily_panel_table(spark, out_dir, "streamed_regions")


def run_regional_metrics_stream(
    reports: DataFrame, geo: DataFrame, out_dir: str
) -> None:
    """Incrementally update the published panel to match a full refresh, rewriting only changed days."""
    table = streaming_panel_table(reports.sparkSession, out_dir)

    def merge_updates(counts: DataFrame) -> None:
        with cached(
            to_published_schema(
                compute_metric_upserts(
                    table, counts, collect_distinct_days(counts, "report_date"), geo
                )
            )
        ) as upserts:
            table.upsert(upserts, REGION_DAY_KEYS)

    run_streaming_aggregation(
        daily_counts(reports), out_dir, "regional_metrics", merge_updates
    )


def stream_refresh_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, waves: int = 2
) -> DataFrame:
    """Stream the stored reports into the published panel, including late and corrected reports."""
    out_dir = resolve_output_dir(spark, out_dir)
    geo = read_table(spark, data_dir, "region_geo")
    for reports in backfill(spark, data_dir, out_dir, "daily_reports", waves):
        run_regional_metrics_stream(reports, geo, out_dir)
    return from_published_schema(streaming_panel_table(spark, out_dir).read())
