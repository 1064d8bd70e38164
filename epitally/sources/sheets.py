"""Manually maintained CSV sheets that can be used in place of a job's small input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.formats import CSV
from epitally.functions.columns import nested_literal
from epitally.storage import exists

# For each sheet type, maps output column names to (source header, data type).
SHEET_SCHEMAS = {
    "coordinates": {
        "region": ("State/UT", "string"),
        "lat": ("lat", "double"),
        "lon": ("lon", "double"),
    },
    "closures": {
        "closure_date": ("date", "string"),
        "region": ("State/UT", "string"),
        "lockdown_type": ("lockdown_type", "string"),
    },
    "tests": {
        "region": ("State/UT", "string"),
        "test_date": ("date", "string"),
        "samples": ("sample", "bigint"),
        "confirmed": ("confirmed", "bigint"),
        "ratio": ("ratio", "double"),
    },
    "visitors": {
        # Spark's default name for a first column with an empty header.
        "row_id": ("_c0", "bigint"),
        "region": ("states", "string"),
        "dtv18": ("DTV18", "bigint"),
        "ftv18": ("FTV18", "bigint"),
    },
}

RECORDS_PER_FILE = 1 << 33


def _cast_cell(cell: Column, dtype: str) -> Column:
    text = F.regexp_replace(cell, r"\.0*\z", "") if dtype == "bigint" else cell
    return F.nullif(text, F.lit("")).try_cast(dtype)


def _record_number(raw_df: DataFrame) -> Column:
    """Return an ID ordered by file name, then by position in the file. Relies on one task reading each whole file."""
    file_names = nested_literal(
        sorted(path.rpartition("/")[2] for path in raw_df.inputFiles()), "array<string>"
    )
    file_number = F.array_position(file_names, F.col("_metadata.file_name"))
    return (
        file_number * RECORDS_PER_FILE
        + F.monotonically_increasing_id() % RECORDS_PER_FILE
    )


def read_sheet(spark: SparkSession, path: str, sheet_type: str) -> DataFrame:
    """Read a sheet defined in ``SHEET_SCHEMAS`` from a file or a directory of files with the same header.

    Columns are matched by header name, and a missing column raises ``ValueError``. A byte order mark and empty lines
    are ignored, lines may end in LF or CRLF, and empty cells become null. If the sheet has no ``row_id``, one is
    generated from the record order.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no sheet of {sheet_type} at {path}.")
    raw_df = spark.read.options(**{**CSV.read_options, "enforceSchema": "true"}).csv(
        str(path)
    )
    headers = [
        name.removeprefix("\ufeff").removesuffix("\r") for name in raw_df.columns
    ]
    if missing := [
        header
        for header, _ in SHEET_SCHEMAS[sheet_type].values()
        if header not in headers
    ]:
        raise ValueError(
            f"The sheet of {sheet_type} lacks the columns {', '.join(missing)}."
        )

    raw_columns = [f"cell_{index}" for index in range(len(headers))]
    records_df = raw_df.select("*", _record_number(raw_df)).toDF(*raw_columns, "row_id")
    if raw_df.columns[-1].endswith("\r"):
        # Lines are split on LF only, which preserves any CRLF inside a quoted cell.
        records_df = records_df.filter(
            ~(F.col(raw_columns[0]).eqNullSafe("\r") & F.isnull(raw_columns[-1]))
        )
        records_df = records_df.withColumn(
            raw_columns[-1], F.regexp_replace(raw_columns[-1], r"\r\z", "")
        )
    typed_columns = {
        name: _cast_cell(F.col(raw_columns[headers.index(header)]), dtype)
        for name, (header, dtype) in SHEET_SCHEMAS[sheet_type].items()
    }
    return records_df.withColumns(typed_columns).drop(*raw_columns)
