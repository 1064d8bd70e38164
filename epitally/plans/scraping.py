"""Jobs that scrape the stored status pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.formats import CSV
from epitally.operators.joins import skew_aware_anti_join
from epitally.plans.regional import publish_metrics
from epitally.sinks.daily_table import DailyTable
from epitally.sinks.publish import setting_aside
from epitally.sources.html_tables import extract_tables
from epitally.sources.status_pages import (
    CURRENT_LAYOUT,
    SNAPSHOT_KEYS,
    SPLIT_LAYOUT,
    PageLayout,
    get_latest_pages,
    parse_status_pages,
    explode_snapshot_lines,
)
from epitally.sources.tables import read_document_table, read_table
from epitally.storage import cached, join_path, resolve_output_dir
from epitally.vocabulary import COUNT_MEASURES

ARCHIVE_COLUMNS = [*SNAPSHOT_KEYS, "region", *COUNT_MEASURES]


def extract_page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all HTML tables from the stored pages as rows of cell text, to help locate data after a layout change."""
    return extract_tables(
        read_document_table(spark, data_dir, "status_pages"), "page_id", "html"
    )


def snapshot_archive(spark: SparkSession, path: str, layout: PageLayout) -> DailyTable:
    """Return the CSV snapshot archive for a page layout, partitioned by report date."""
    counts_ddl = ", ".join(f"{name} bigint" for name in layout.counts)
    schema_ddl = f"source_id bigint, report_date date, line_no int, page_id bigint, region string, {counts_ddl}"
    return DailyTable(spark, path, StructType.fromDDL(schema_ddl), file_format=CSV)


def archive_snapshots(archive: DailyTable, latest_pages: DataFrame) -> None:
    """Replace the archived rows for each page's source and date with that page's lines, even if it has none."""
    archive.supersede(
        latest_pages.select(*SNAPSHOT_KEYS),
        explode_snapshot_lines(latest_pages).select(*archive.schema.names),
    )


def _scrape_and_archive(
    spark: SparkSession, data_dir: str, out_dir: str, layout: PageLayout, name: str
) -> DataFrame:
    parsed = parse_status_pages(
        read_document_table(spark, data_dir, "status_pages"), layout
    )
    archive = snapshot_archive(spark, join_path(out_dir, name), layout)
    with (
        setting_aside(parsed, out_dir, f"unusable_pages_for_{name}") as valid_pages,
        cached(get_latest_pages(valid_pages)) as latest_pages,
    ):
        archive_snapshots(archive, latest_pages)
    return archive.read()


def scrape_status_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the latest valid page per source and date as a typed snapshot, and return the archive."""
    return _scrape_and_archive(
        spark, data_dir, resolve_output_dir(spark, out_dir), CURRENT_LAYOUT, "snapshots"
    )


def scrape_split_status_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive snapshots from the legacy page layout, which has separate domestic and foreign case counts."""
    return _scrape_and_archive(
        spark,
        data_dir,
        resolve_output_dir(spark, out_dir),
        SPLIT_LAYOUT,
        "split_snapshots",
    )


def regional_daily_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Run the main daily job: scrape the pages, update the report archive, then recompute and publish the panel.

    The report archive is seeded from ``daily_reports``. Scraped rows replace its rows for the same source and date; a
    page with no data rows leaves it unchanged. Archives are stored in ``archive_dir``, which defaults to ``out_dir``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    archive_dir = archive_dir or out_dir
    history = read_table(spark, data_dir, "daily_reports").select(*ARCHIVE_COLUMNS)
    archive = DailyTable(
        spark, join_path(archive_dir, "report_archive"), history.schema
    )
    parsed = parse_status_pages(
        read_document_table(spark, data_dir, "status_pages"), CURRENT_LAYOUT
    )

    with (
        setting_aside(parsed, out_dir, "unusable_pages_for_snapshots") as valid_pages,
        cached(get_latest_pages(valid_pages)) as latest_pages,
    ):
        archive_snapshots(
            snapshot_archive(
                spark, join_path(archive_dir, "snapshots"), CURRENT_LAYOUT
            ),
            latest_pages,
        )
        non_empty_pages = latest_pages.filter(F.size("lines") > 0)
        if archive.is_started():
            archive_snapshots(archive, non_empty_pages)
        else:
            scraped = explode_snapshot_lines(non_empty_pages).select(*ARCHIVE_COLUMNS)
            archive.replace_days(
                skew_aware_anti_join(
                    history, non_empty_pages, SNAPSHOT_KEYS
                ).unionByName(scraped)
            )
    return publish_metrics(
        archive.read(), read_table(spark, data_dir, "region_geo"), out_dir
    )
