"""Streaming ingestion of fetched status pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.plans.scraping import archive_snapshots, snapshot_archive
from epitally.sinks.daily_table import DailyTable, collect_distinct_days
from epitally.sinks.publish import setting_aside
from epitally.sources.status_pages import (
    CURRENT_LAYOUT,
    PAGE_VERSION_COLUMNS,
    SNAPSHOT_KEYS,
    get_latest_pages,
    parse_status_pages,
)
from epitally.storage import cached, join_path, resolve_output_dir
from epitally.streaming.runner import backfill, batch_dir_name, run_until_caught_up

LEDGER_SCHEMA = (
    "source_id bigint, report_date date, fetched_at timestamp_ntz, page_id bigint"
)


def streamed_snapshots(spark: SparkSession, out_dir: str) -> DailyTable:
    """Return the snapshot archive maintained by ``follow_status_pages``."""
    return snapshot_archive(
        spark, join_path(out_dir, "streamed_snapshots"), CURRENT_LAYOUT
    )


def follow_status_pages(pages: DataFrame, out_dir: str) -> None:
    """Upsert the latest valid snapshot for each source and day into the archive.

    A ledger records which fetch was archived for each source and day, because the archive stores no fetch timestamps
    and no record of pages without rows. Both are partitioned by day, and a micro-batch reads only the days it affects.
    """
    archive = streamed_snapshots(pages.sparkSession, out_dir)
    ledger = DailyTable(
        pages.sparkSession,
        join_path(out_dir, "page_ledger"),
        StructType.fromDDL(LEDGER_SCHEMA),
    )
    version = F.struct(*PAGE_VERSION_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = parse_status_pages(batch_df, CURRENT_LAYOUT)
        with setting_aside(
            parsed, join_path(out_dir, "unusable_page_log"), batch_dir_name(batch_id)
        ) as valid_pages:
            archived = ledger.read(
                collect_distinct_days(valid_pages, ledger.day)
            ).select(*SNAPSHOT_KEYS, version.alias("archived"))
            candidates = get_latest_pages(valid_pages).join(
                archived, SNAPSHOT_KEYS, "left"
            )
            with cached(
                candidates.filter(F.isnull("archived") | (version > F.col("archived")))
            ) as newer_pages:
                archive_snapshots(archive, newer_pages)
                ledger.upsert(newer_pages.select(*ledger.schema.names), SNAPSHOT_KEYS)

    run_until_caught_up(pages, out_dir, "status_pages", process_batch)


def stream_status_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, waves: int = 2
) -> DataFrame:
    """Scrape the stored status pages as a stream and return the snapshot archive."""
    out_dir = resolve_output_dir(spark, out_dir)
    for pages in backfill(spark, data_dir, out_dir, "status_pages", waves):
        follow_status_pages(pages, out_dir)
    return streamed_snapshots(spark, out_dir).read()
