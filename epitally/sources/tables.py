"""Schemas and readers for the service's raw tables, stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epitally.operators.skew import repartition_for_parsing
from epitally.storage import join_path

RAW_TABLES = {
    "daily_reports": """
        row_id bigint, source_id bigint, region string, confirmed bigint, recovered bigint, deaths bigint,
        report_date date, archived_at timestamp_ntz""",
    "report_files": "file_id bigint, source_id bigint, file_name string, arrived_at timestamp_ntz, content string",
    "status_pages": "page_id bigint, source_id bigint, url string, fetched_at timestamp_ntz, html string",
    "country_feeds": "feed_id bigint, fetched_at timestamp_ntz, payload string",
    "case_feeds": "feed_id bigint, fetched_at timestamp_ntz, payload string",
    "case_list": """
        case_id bigint, government_id string, diagnosed_date string, estimated_onset_date string, age string,
        gender string, detected_city string, detected_district string, detected_state string, current_status string,
        notes string, contracted string, nationality string, status_change_date string, source_1 string,
        source_2 string, source_3 string, backup_notes string""",
    "test_reports": "region string, test_date string, samples bigint, confirmed bigint, negative double, ratio double",
    "region_geo": "row_id bigint, region string, lat double, lon double",
    "school_closures": "row_id bigint, closure_date string, region string, lockdown_type string",
    "tourism_raw": """
        row_id bigint, region string, dtv17 bigint, ftv17 bigint, dtv18 bigint, ftv18 bigint, dtv_growth double,
        ftv_growth double, dtv_rank int, ftv_rank int""",
    "census": """
        row_id bigint, region string, population bigint, rural_population bigint, urban_population bigint,
        area string, gender_ratio bigint""",
    "hospitals": """
        row_id bigint, source_id bigint, serial_no string, region string, primary_centers string,
        public_facilities string, public_beds string, rural_beds string, urban_beds string""",
}


def table_schema(name: str) -> StructType:
    """Return the declared schema of a raw table."""
    return StructType.fromDDL(RAW_TABLES[name])


def table_path(data_dir: str, name: str) -> str:
    """Return the storage path of a raw table."""
    return join_path(data_dir, f"{name}.parquet")


def check_columns(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if a stored table is missing a declared column, which a scan would silently fill with nulls."""
    actual_columns = spark.read.parquet(table_path(data_dir, name)).columns
    missing = [
        column for column in table_schema(name).names if column not in actual_columns
    ]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}.")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW_TABLES[name]).parquet(table_path(data_dir, name))


def read_document_table(
    spark: SparkSession, data_dir: str, name: str, task_waves: int = 1
) -> DataFrame:
    """Read a raw table of whole files, pages or payloads, repartitioned to spread parsing across all cores."""
    documents_df = read_table(spark, data_dir, name)
    return repartition_for_parsing(documents_df, documents_df.columns[0], task_waves)
