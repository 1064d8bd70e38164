"""Laboratory testing metrics: cumulative sample and positive counts, reported at irregular intervals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.dates import iso_date, parse_date
from epitally.functions.numbers import ratio
from epitally.operators.cleaning import is_missing
from epitally.operators.dedupe import last_row_per_key
from epitally.operators.timeseries import TimeSeriesWindow
from epitally.plans.regional import daily_counts
from epitally.sinks.publish import publish_table
from epitally.sources.sheets import read_sheet
from epitally.sources.tables import read_table
from epitally.storage import resolve_output_dir

SERIES_DATE_FORMAT = "dd-MM-yy"


def parse_test_dates(tests_df: DataFrame) -> DataFrame:
    """Parse ``test_date``, preserving duplicates and gaps. ``ratio`` remains the percentage reported by the source."""
    test_date = parse_date("test_date", SERIES_DATE_FORMAT)
    return tests_df.select(
        "region", test_date.alias("test_date"), "samples", "confirmed", "ratio"
    )


def testing_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tests_sheet: str | None = None,
) -> DataFrame:
    """Publish the testing series with parsed dates. Rows without a parseable date also go to ``undated_tests``.

    Input is read from the CSV sheet at ``tests_sheet`` if provided.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    tests_df = (
        read_sheet(spark, tests_sheet, "tests")
        if tests_sheet
        else read_table(spark, data_dir, "test_reports")
    )
    publish_table(
        tests_df.filter(parse_date("test_date", SERIES_DATE_FORMAT).isNull()),
        out_dir,
        "undated_tests",
    )
    return publish_table(parse_test_dates(tests_df), out_dir, "tests").table


def tests_missing_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test reports missing the ``negative`` count, normalizing dates in any supported format to ISO strings."""
    test_date = parse_date(
        "test_date", SERIES_DATE_FORMAT, "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss"
    )
    incomplete_df = read_table(spark, data_dir, "test_reports").filter(
        is_missing("negative")
    )
    return incomplete_df.select(
        "region", iso_date(test_date).alias("iso_date"), "samples", "confirmed"
    )


def daily_tests_and_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new samples and the positivity rate per region and day, joined with official confirmed case counts."""
    keys = ["region", "test_date"]
    window = TimeSeriesWindow(["region"], "test_date")
    tests_df = (
        parse_test_dates(read_table(spark, data_dir, "test_reports"))
        .dropna(subset=[*keys, "samples"])
        .drop("ratio")
    )
    deduplicated_df = last_row_per_key(tests_df, keys, ["samples", "confirmed"])
    official_df = daily_counts(read_table(spark, data_dir, "daily_reports")).select(
        "region",
        F.col("report_date").alias("test_date"),
        F.col("confirmed").alias("official_confirmed"),
    )
    return deduplicated_df.join(official_df, keys, "left").select(
        *keys,
        "samples",
        F.col("confirmed").alias("positives"),
        (F.col("samples") - window.previous_row("samples")).alias("new_samples"),
        window.days_since_previous().alias("days_covered"),
        ratio("confirmed", "samples").alias("positive_share"),
        "official_confirmed",
    )
