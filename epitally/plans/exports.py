"""Export feed-derived tables as documents for a search engine's bulk indexing API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType

from epitally.functions.dates import iso_date
from epitally.operators.cleaning import columns_of_type, replace_non_finite
from epitally.operators.reshape import union_all
from epitally.plans.countries import country_panel
from epitally.plans.laboratory import parse_test_dates
from epitally.plans.patients import feed_records
from epitally.sinks.bulk import read_bulk_documents, write_bulk_documents
from epitally.sources.tables import read_table
from epitally.storage import resolve_output_dir


def export_index(df: DataFrame, index: str, out_dir: str) -> DataFrame:
    """Overwrite one index's export and read it back. NaN and infinity become null, as JSON cannot represent them."""
    formatted_df = df.withColumns(
        {name: iso_date(name) for name in columns_of_type(df, DateType)}
    )
    documents_df = replace_non_finite(formatted_df, columns_of_type(df, DoubleType))
    export = write_bulk_documents(documents_df, index, out_dir, f"bulk_{index}")
    return read_bulk_documents(df.sparkSession, export.path, documents_df.schema)


def export_feed_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export countries, patients and tests as JSON documents, one index per table, and read them back."""
    out_dir = resolve_output_dir(spark, out_dir)
    tables = {
        "countries": country_panel(spark, data_dir),
        "patients": feed_records(spark, data_dir).drop("fetched_at"),
        "tests": parse_test_dates(read_table(spark, data_dir, "test_reports")),
    }
    return union_all(export_index(df, index, out_dir) for index, df in tables.items())
