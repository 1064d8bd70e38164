"""Build the country panel from a JSON feed of each country's cumulative history."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.functions.columns import evaluate_once
from epitally.functions.dates import parse_date
from epitally.functions.numbers import zero_if_null, ratio
from epitally.operators.cleaning import recode_values
from epitally.operators.dedupe import dedupe_by_max
from epitally.operators.timeseries import TimeSeriesWindow
from epitally.sinks.publish import publish_table, setting_aside
from epitally.sources.json_feeds import parse_keyed_series, reject_records
from epitally.sources.parsed import ParseResult
from epitally.sources.tables import read_document_table
from epitally.storage import resolve_output_dir
from epitally.vocabulary import COUNT_MEASURES, RATE_NUMERATORS

COUNTRY_DAY_KEYS = ["country", "report_date"]
COUNTRY_WINDOW = TimeSeriesWindow(["country"], "report_date")
RECORD_SCHEMA = "date string, confirmed bigint, recovered bigint, deaths bigint"

# Maps the feed's country names to the dashboard's display names.
COUNTRY_NAMES = {"US": "United States", "Korea,South": "South Korea"}


def parse_country_feeds(feeds: DataFrame) -> ParseResult:
    """Parse batch or streaming feed documents into one report per record, rejecting records without a valid date."""
    parsed = parse_keyed_series(feeds, "country", StructType.fromDDL(RECORD_SCHEMA))
    rows = parsed.rows.withColumn(
        "report_date", evaluate_once(parse_date("date", "yyyy-M-d"))
    )
    rows = recode_values(rows, {"country": COUNTRY_NAMES})
    validated = reject_records(
        replace(parsed, rows=rows), F.isnull("report_date"), "no valid date"
    )
    return replace(validated, accepted_columns=[*COUNTRY_DAY_KEYS, *COUNT_MEASURES])


def aggregate_country_counts(reports: DataFrame) -> DataFrame:
    """Take the maximum counts per country and day. Rates use the top-ranked record alone, never a mix of records."""
    deduped = dedupe_by_max(
        reports,
        COUNTRY_DAY_KEYS,
        COUNT_MEASURES,
        F.max(F.struct(*COUNT_MEASURES)).alias("best"),
    )
    top_record = F.col("best")
    return deduped.select(
        *COUNTRY_DAY_KEYS,
        *[zero_if_null(name).alias(name) for name in COUNT_MEASURES],
        *[
            ratio(top_record[name], top_record["confirmed"], default=0).alias(rate)
            for rate, name in RATE_NUMERATORS.items()
        ],
    )


def with_new_cases(counts: DataFrame) -> DataFrame:
    """Add the signed change in confirmed cases since the previous calendar day."""
    return counts.withColumn("new_cases", COUNTRY_WINDOW.change_from_zero("confirmed"))


def country_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the country panel from the stored feed documents without publishing it."""
    reports = parse_country_feeds(
        read_document_table(spark, data_dir, "country_feeds")
    ).accepted
    return with_new_cases(aggregate_country_counts(reports))


def country_daily_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish one row per country and day with counts, rates and new cases, and quarantine rejected records."""
    out_dir = resolve_output_dir(spark, out_dir)
    parsed = parse_country_feeds(read_document_table(spark, data_dir, "country_feeds"))
    with setting_aside(parsed, out_dir, "rejected_country_records") as reports:
        return publish_table(
            with_new_cases(aggregate_country_counts(reports)), out_dir, "countries"
        ).table
