"""Jobs that ingest the raw CSV report files.

Each job reads the ``report_files`` table, or the files in ``csv_dir`` if provided.
"""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.numbers import geo_point
from epitally.operators.cleaning import recode_values, exclude_matching
from epitally.operators.dedupe import dedupe_by_max
from epitally.plans.regional import (
    REGION_WINDOW,
    publish_metrics,
    with_coordinates,
    with_current_region_names,
)
from epitally.sinks.publish import publish_table, setting_aside
from epitally.sources.parsed import ParseResult
from epitally.sources.report_files import (
    COUNT_COLUMNS,
    parse_report_files,
    read_report_folder,
)
from epitally.sources.tables import read_document_table, read_table
from epitally.storage import resolve_output_dir
from epitally.vocabulary import CHANGE_COLUMN_BY_COUNT, COUNT_MEASURES, REGION_DAY_KEYS

SPLIT_RANKING = ["confirmed", "confirmed_in", "confirmed_fn", "recovered", "deaths"]

# Maps region names in the early files to the names published by split_daily_metrics_zero_delta.
TERRITORY_NAMES = {
    "Union Territory of Chandigarh": "Punjab",
    "Union Territory of Jammu and Kashmir": "Jammu and Kashmir",
    "Union Territory of Ladakh": "Ladakh",
    "Odisha": "Orissa",
}


def _parse_files(
    spark: SparkSession, data_dir: str, csv_dir: str | None
) -> ParseResult:
    files = (
        read_report_folder(spark, csv_dir)
        if csv_dir
        else read_document_table(spark, data_dir, "report_files")
    )
    return parse_report_files(files)


def _quarantine_rejected_reports(
    parsed: ParseResult, out_dir: str
) -> AbstractContextManager[DataFrame]:
    return setting_aside(parsed, out_dir, "rejected_report_records")


def load_report_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load report files of all layouts into one typed table, quarantining unparseable records with a reason."""
    out_dir = resolve_output_dir(spark, out_dir)
    with _quarantine_rejected_reports(
        _parse_files(spark, data_dir, csv_dir), out_dir
    ) as reports:
        return publish_table(reports, out_dir, "typed_reports").table


def archive_to_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Rebuild and publish the regional panel directly from the report files."""
    out_dir = resolve_output_dir(spark, out_dir)
    with _quarantine_rejected_reports(
        _parse_files(spark, data_dir, csv_dir), out_dir
    ) as reports:
        return publish_metrics(
            reports, read_table(spark, data_dir, "region_geo"), out_dir
        )


def compute_split_layout_metrics(
    reports: DataFrame, geo: DataFrame, count_gaps_from_zero: bool
) -> DataFrame:
    """Compute daily changes for reports with separate domestic and foreign counts. Total rows are treated as a region.

    If the previous day is missing, the change is the full count when ``count_gaps_from_zero`` is set, and 0 otherwise.
    """
    change_fn = (
        REGION_WINDOW.change_from_zero
        if count_gaps_from_zero
        else REGION_WINDOW.change_if_known
    )
    deduped = dedupe_by_max(
        reports.filter(F.col("is_split")), REGION_DAY_KEYS, SPLIT_RANKING
    )
    changes = deduped.select(
        *REGION_DAY_KEYS,
        *COUNT_COLUMNS,
        *[
            change_fn(name).alias(CHANGE_COLUMN_BY_COUNT[name])
            for name in COUNT_MEASURES
        ]
    )
    return with_coordinates(changes.fillna(0, COUNT_COLUMNS), geo)


def _publish_with_location(metrics: DataFrame, out_dir: str, name: str) -> DataFrame:
    return publish_table(
        metrics.withColumn("location", geo_point("lat", "lon")), out_dir, name
    ).table.drop("location")


def split_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Publish daily changes from the split-layout files, using current region names and a zero baseline after gaps."""
    reports = with_current_region_names(_parse_files(spark, data_dir, csv_dir).accepted)
    metrics = compute_split_layout_metrics(
        reports, read_table(spark, data_dir, "region_geo"), count_gaps_from_zero=True
    )
    return _publish_with_location(
        metrics, resolve_output_dir(spark, out_dir), "split_regions"
    )


def split_daily_metrics_zero_delta(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Publish daily changes from the split-layout files, with a change of 0 where the previous day is missing.

    Territories are mapped to their short names, and rows with a digit in the region name are dropped as footnotes.
    """
    reports = recode_values(
        _parse_files(spark, data_dir, csv_dir).accepted, {"region": TERRITORY_NAMES}
    )
    reports = exclude_matching(reports, "region", "[0-9]")
    metrics = compute_split_layout_metrics(
        reports, read_table(spark, data_dir, "region_geo"), count_gaps_from_zero=False
    )
    return _publish_with_location(
        metrics, resolve_output_dir(spark, out_dir), "split_regions_zero_delta"
    )
