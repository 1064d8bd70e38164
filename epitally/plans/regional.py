"""The regional panel: one row per region and day, with daily changes, rates and coordinates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.functions.dates import date_literal, iso_date
from epitally.functions.numbers import geo_point, zero_if_null, ratio
from epitally.functions.text import replace_substring
from epitally.operators.dedupe import dedupe_by_max, first_row_per_key
from epitally.operators.timeseries import (
    TimeSeriesWindow,
    include_adjacent_days,
    compute_upserts,
)
from epitally.sinks.bulk import read_bulk_documents, write_bulk_documents
from epitally.sinks.daily_table import DailyTable, collect_distinct_days
from epitally.sinks.publish import publish_table
from epitally.sources.sheets import read_sheet
from epitally.sources.tables import read_table
from epitally.storage import join_path, materialize, resolve_output_dir
from epitally.vocabulary import (
    CHANGE_COLUMN_BY_COUNT,
    COUNT_MEASURES,
    RATE_NUMERATORS,
    REGION_DAY_KEYS,
    RENAMED_REGION,
    TOTAL_LABEL,
)

REGIONS_TABLE = "regions"
REGION_WINDOW = TimeSeriesWindow(["region"], "report_date")
PREVIOUS_COUNTS = [f"{name}_prev" for name in COUNT_MEASURES]
METRIC_COLUMNS = [
    *REGION_DAY_KEYS,
    *COUNT_MEASURES,
    "lat",
    "lon",
    *PREVIOUS_COUNTS,
    *CHANGE_COLUMN_BY_COUNT.values(),
    *RATE_NUMERATORS,
]
PUBLISHED_SCHEMA = """
    region string, report_date date, confirmed bigint, recovered bigint, deaths bigint, lat double, lon double,
    confirmed_prev bigint, recovered_prev bigint, deaths_prev bigint, new_cases bigint, new_deaths bigint,
    new_recovered bigint, recovery_rate float, death_rate float, location struct<lat: double, lon: double>"""


def filter_regional_reports(reports: DataFrame) -> DataFrame:
    """Keep reports that have a region and a date, excluding total rows to avoid double counting."""
    return reports.filter(
        (F.col("region") != TOTAL_LABEL) & F.col("report_date").isNotNull()
    )


def with_current_region_names(reports: DataFrame) -> DataFrame:
    """Replace the renamed region's former name with its current one, including within longer names."""
    return reports.withColumn("region", replace_substring("region", *RENAMED_REGION))


def panel_reports(reports: DataFrame) -> DataFrame:
    """Return the panel's input: regional reports with current region names."""
    return with_current_region_names(filter_regional_reports(reports))


def daily_counts(reports: DataFrame) -> DataFrame:
    """Deduplicate reports to the highest counts per region and day, filling nulls with 0. Supports streaming input."""
    return dedupe_by_max(
        panel_reports(reports), REGION_DAY_KEYS, COUNT_MEASURES
    ).fillna(0, COUNT_MEASURES)


def with_coordinates(panel: DataFrame, geo: DataFrame) -> DataFrame:
    """Left join ``lat`` and ``lon`` from each region's first row in ``geo``. Unmatched regions get nulls."""
    coordinates = first_row_per_key(geo, ["region"], ["row_id"]).select(
        "region", "lat", "lon"
    )
    return panel.join(coordinates, "region", "left")


def _rate_columns() -> dict[str, Column]:
    return {
        rate: ratio(numerator, "confirmed")
        for rate, numerator in RATE_NUMERATORS.items()
    }


def with_daily_changes(counts: DataFrame) -> DataFrame:
    """Add the previous calendar day's counts (0 after a gap), signed daily changes, and recovery and death rates."""
    previous = {
        f"{name}_prev": zero_if_null(REGION_WINDOW.days_before(name))
        for name in COUNT_MEASURES
    }
    changes = {
        change: F.col(name) - F.col(f"{name}_prev")
        for name, change in CHANGE_COLUMN_BY_COUNT.items()
    }
    return counts.withColumns(previous).withColumns({**changes, **_rate_columns()})


def regional_metrics(reports: DataFrame, geo: DataFrame) -> DataFrame:
    """Build the regional panel from a table of cumulative reports."""
    return with_coordinates(with_daily_changes(daily_counts(reports)), geo).select(
        *METRIC_COLUMNS
    )


def to_published_schema(metrics: DataFrame) -> DataFrame:
    """Convert the panel to the dashboard index schema, with a ``location`` point and 32-bit float rates."""
    rates = {rate: F.col(rate).cast("float") for rate in RATE_NUMERATORS}
    return metrics.select(*METRIC_COLUMNS).withColumns(
        {**rates, "location": geo_point("lat", "lon")}
    )


def from_published_schema(published: DataFrame) -> DataFrame:
    """Convert a published table back to the panel schema, recomputing the rates at full precision."""
    return published.withColumns(_rate_columns()).select(*METRIC_COLUMNS)


def publish_metrics(reports: DataFrame, geo: DataFrame, out_dir: str) -> DataFrame:
    """Compute the panel, overwrite the published table and return the published rows."""
    return from_published_schema(
        publish_table(
            to_published_schema(regional_metrics(reports, geo)), out_dir, REGIONS_TABLE
        ).table
    )


def regional_daily_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    geo_sheet: str | None = None,
) -> DataFrame:
    """Build and publish the panel of daily changes, rates and coordinates from the cumulative report archive.

    Coordinates are read from the CSV file at ``geo_sheet`` if provided.
    """
    geo = (
        read_sheet(spark, geo_sheet, "coordinates")
        if geo_sheet
        else read_table(spark, data_dir, "region_geo")
    )
    return publish_metrics(
        read_table(spark, data_dir, "daily_reports"),
        geo,
        resolve_output_dir(spark, out_dir),
    )


def export_bulk_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the panel as JSON documents for bulk indexing, and return them as read back from the files."""
    reports = read_table(spark, data_dir, "daily_reports")
    geo = read_table(spark, data_dir, "region_geo")
    documents = to_published_schema(regional_metrics(reports, geo)).withColumn(
        "report_date", iso_date("report_date")
    )
    export = write_bulk_documents(
        documents, REGIONS_TABLE, resolve_output_dir(spark, out_dir), "bulk_regions"
    )
    return read_bulk_documents(
        spark, export.path, documents.drop("lat", "lon", *PREVIOUS_COUNTS).schema
    ).select(
        *REGION_DAY_KEYS,
        "index_name",
        *COUNT_MEASURES,
        *CHANGE_COLUMN_BY_COUNT.values(),
        *RATE_NUMERATORS,
        F.col("location.lat").alias("location_lat"),
        F.col("location.lon").alias("location_lon"),
    )


def daily_panel_table(
    spark: SparkSession, out_dir: str, name: str = "regions_by_day"
) -> DailyTable:
    """Return the date-partitioned panel table used for incremental upserts."""
    return DailyTable(
        spark, join_path(out_dir, name), StructType.fromDDL(PUBLISHED_SCHEMA)
    )


def _filter_by_dates(reports: DataFrame, dates: set[date]) -> DataFrame:
    return reports.filter(F.col("report_date").isin(*map(date_literal, dates)))


def _compute_panel_upserts(
    panel: DataFrame, counts: DataFrame, geo: DataFrame
) -> DataFrame:
    upserts = compute_upserts(panel, counts, REGION_WINDOW, with_daily_changes)
    return with_coordinates(upserts, geo).select(*METRIC_COLUMNS, "action")


def compute_metric_upserts(
    table: DailyTable, counts: DataFrame, dates: set[date], geo: DataFrame
) -> DataFrame:
    """Return the panel rows to insert or update given new ``counts`` on ``dates``, tagged with their ``action``."""
    return _compute_panel_upserts(
        from_published_schema(table.read(include_adjacent_days(dates))), counts, geo
    )


def merge_reports(
    table: DailyTable, new_reports: DataFrame, archive: DataFrame, geo: DataFrame
) -> DataFrame:
    """Upsert ``new_reports``, which must already be in the archive, into the stored panel and return the changes.

    The affected regions and dates are deduplicated again from the archive, because published rows no longer show
    which counts were null.
    """
    affected_keys = panel_reports(new_reports).select(*REGION_DAY_KEYS)
    dates = collect_distinct_days(affected_keys, "report_date")
    counts = daily_counts(_filter_by_dates(archive, dates))
    changes = materialize(
        compute_metric_upserts(
            table,
            counts.join(affected_keys.distinct(), REGION_DAY_KEYS, "left_semi"),
            dates,
            geo,
        )
    )
    table.upsert(to_published_schema(changes), REGION_DAY_KEYS)
    return changes


def upsert_late_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = date(2020, 5, 1),
) -> DataFrame:
    """Upsert reports archived on or after ``since`` into the stored panel, and return the inserted and updated rows.

    If the panel does not exist yet, it is initialized from the earlier reports. The final table matches a full refresh.
    Returned changes are always relative to the panel built from the earlier reports, so a rerun returns the same rows.
    """
    archive = read_table(spark, data_dir, "daily_reports")
    geo = read_table(spark, data_dir, "region_geo")
    is_new = F.col("archived_at") >= F.lit(since).cast("timestamp_ntz")
    table = daily_panel_table(spark, resolve_output_dir(spark, out_dir))
    if not table.is_started():
        table.replace_days(
            to_published_schema(regional_metrics(archive.filter(~is_new), geo))
        )
        return merge_reports(table, archive.filter(is_new), archive, geo)
    merge_reports(table, archive.filter(is_new), archive, geo)
    relevant_reports = _filter_by_dates(
        archive,
        include_adjacent_days(
            collect_distinct_days(archive.filter(is_new), "report_date")
        ),
    )
    baseline = with_daily_changes(daily_counts(relevant_reports.filter(~is_new)))
    return _compute_panel_upserts(baseline, daily_counts(relevant_reports), geo)
