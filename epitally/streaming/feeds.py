"""Streaming jobs for the country and patient JSON feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.operators.dedupe import last_row_per_key
from epitally.operators.statistics import sum_columns
from epitally.operators.timeseries import include_adjacent_days, compute_upserts
from epitally.plans.countries import (
    COUNTRY_DAY_KEYS,
    COUNTRY_WINDOW,
    aggregate_country_counts,
    parse_country_feeds,
    with_new_cases,
)
from epitally.plans.patients import (
    NOT_AVAILABLE,
    RECORD_VERSION_COLUMNS,
    parse_case_feeds,
)
from epitally.sinks.daily_table import DailyTable, collect_distinct_days
from epitally.sinks.publish import publish_table, scan_table_pattern
from epitally.storage import cached, join_path, materialize, resolve_output_dir
from epitally.streaming.runner import backfill, run_streaming_aggregation

COUNTRY_SCHEMA = """
    country string, report_date date, confirmed bigint, recovered bigint, deaths bigint, recovery_rate double,
    death_rate double, new_cases bigint"""

STATUS_GROUP_KEYS = ["detectedstate", "currentstatus"]
STATUS_COUNTS_TABLE = "patient_status_counts"
STATUS_COUNTS_SCHEMA = "detectedstate string, currentstatus string, patients bigint"
GROUP_MEMBERSHIP_SCHEMA = (
    "patientnumber string, detectedstate string, currentstatus string"
)


def countries_by_day(spark: SparkSession, out_dir: str) -> DailyTable:
    """Return the country panel table maintained by ``follow_country_metrics``."""
    return DailyTable(
        spark,
        join_path(out_dir, "countries_by_day"),
        StructType.fromDDL(COUNTRY_SCHEMA),
    )


def follow_country_metrics(feeds: DataFrame, out_dir: str) -> None:
    """Incrementally update the country panel. Fetches contain full histories, but only changed days are rewritten."""
    table = countries_by_day(feeds.sparkSession, out_dir)
    parsed = parse_country_feeds(feeds)

    def merge_updates(counts: DataFrame) -> None:
        existing = table.read(
            include_adjacent_days(collect_distinct_days(counts, "report_date"))
        )
        with cached(
            compute_upserts(existing, counts, COUNTRY_WINDOW, with_new_cases).drop(
                "action"
            )
        ) as upserts:
            table.upsert(upserts, COUNTRY_DAY_KEYS)

    counts = aggregate_country_counts(parsed.accepted)
    run_streaming_aggregation(
        counts,
        out_dir,
        "country_metrics",
        merge_updates,
        rejected_country_log=parsed.rejected,
    )


def stream_country_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, waves: int = 2
) -> DataFrame:
    """Stream the stored country feed fetches into the published panel, applying historical revisions."""
    out_dir = resolve_output_dir(spark, out_dir)
    for feeds in backfill(spark, data_dir, out_dir, "country_feeds", waves):
        follow_country_metrics(feeds, out_dir)
    return countries_by_day(spark, out_dir).read()


def _latest_patient_groups(records: DataFrame) -> DataFrame:
    """Return each patient's group from their latest record, with all of their fetch dates in ``days``."""
    identified = records.filter(F.col("patientnumber") != NOT_AVAILABLE)
    fetch_dates = F.collect_set(F.to_date("fetched_at"))
    memberships = identified.select(
        "patientnumber", *RECORD_VERSION_COLUMNS, *STATUS_GROUP_KEYS
    )
    return last_row_per_key(
        memberships, ["patientnumber"], RECORD_VERSION_COLUMNS, days=fetch_dates
    ).drop(*RECORD_VERSION_COLUMNS)


def follow_patient_status_counts(feeds: DataFrame, out_dir: str) -> None:
    """Incrementally update patient counts by state and status, deduplicating patients that the feed resends.

    The state store tracks each patient's latest group. Memberships and subtotals are partitioned by first-seen date,
    so each micro-batch recounts only the partitions of its own patients. The merge is idempotent.
    """
    spark = feeds.sparkSession
    parsed = parse_case_feeds(feeds)
    memberships, subtotals = (
        DailyTable(
            spark,
            join_path(out_dir, name),
            StructType.fromDDL(f"{schema}, first_seen date"),
            "first_seen",
        )
        for name, schema in (
            ("patient_groups", GROUP_MEMBERSHIP_SCHEMA),
            ("patient_subtotals", STATUS_COUNTS_SCHEMA),
        )
    )

    def merge_updates(patients: DataFrame) -> None:
        fetches = patients.select(
            "patientnumber", F.explode("days").alias("first_seen")
        )
        days = collect_distinct_days(fetches, "first_seen")
        incoming = patients.withColumn("first_seen", F.array_min("days")).drop("days")
        upserts = materialize(
            incoming.join(memberships.read(days), incoming.columns, "left_anti")
        )
        stale_keys = (
            memberships.read(days)
            .select("patientnumber", "first_seen")
            .join(upserts, "patientnumber", "left_semi")
        )
        memberships.supersede(stale_keys, upserts)

        new_subtotals = (
            memberships.read(days)
            .groupBy("first_seen", *STATUS_GROUP_KEYS)
            .agg(F.count("*").alias("patients"))
        )
        subtotals.supersede(
            fetches.select("first_seen").distinct(), materialize(new_subtotals)
        )
        publish_table(
            subtotals.read()
            .groupBy(*STATUS_GROUP_KEYS)
            .agg(*sum_columns(["patients"])),
            out_dir,
            STATUS_COUNTS_TABLE,
        )

    groups = _latest_patient_groups(parsed.accepted)
    run_streaming_aggregation(
        groups,
        out_dir,
        "patient_groups",
        merge_updates,
        rejected_case_log=parsed.rejected,
    )


def stream_patient_status_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, waves: int = 2
) -> DataFrame:
    """Stream the stored patient feed fetches and return the current counts by state and status."""
    out_dir = resolve_output_dir(spark, out_dir)
    for feeds in backfill(spark, data_dir, out_dir, "case_feeds", waves):
        follow_patient_status_counts(feeds, out_dir)
    return scan_table_pattern(
        spark, out_dir, STATUS_COUNTS_TABLE, StructType.fromDDL(STATUS_COUNTS_SCHEMA)
    )
