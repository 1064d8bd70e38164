"""Report files: CSV snapshots with schema drift.

A standard CSV scan applies one schema by position, so it silently misreads reordered columns and extra index fields.
This module resolves column positions from each file's header and reads all layouts in one pass without a shuffle.
"""

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.columns import evaluate_once
from epitally.functions.dates import parse_date
from epitally.functions.numbers import parse_exported_count
from epitally.functions.text import matches, replace_substring
from epitally.operators.reshape import with_columns_evaluated_once
from epitally.sources.parsed import ParseResult
from epitally.storage import to_absolute_uri, list_names

REPORT_SCHEMA = """
    file_id bigint, is_split boolean, region string, report_date date, confirmed_in bigint, confirmed_fn bigint,
    confirmed bigint, recovered bigint, deaths bigint"""

# The header names that the current, backfill and split layouts use for each column, in order of preference.
HEADER_NAMES = {
    "region": ["State/UT"],
    "report_date": ["report_date"],
    "confirmed_in": ["Confirmed_IN"],
    "confirmed_fn": ["Confirmed_FN"],
    "confirmed": ["Confirmed"],
    "recovered": ["Recovered"],
    "deaths": ["Deaths", "Death"],
}
COUNT_COLUMNS = ["confirmed_in", "confirmed_fn", "confirmed", "recovered", "deaths"]
DATE_FORMATS = ["yyyy-MM-dd", "dd/MM/yy"]

_FIELD = r'(?:"((?:[^"]++|"")*+)"|([^",]*+))'


def split_fields(line: Column) -> Column:
    """Split a CSV record into an array of unquoted fields, returning null if its quoting is malformed.

    ``from_csv`` is unsuitable: it needs the field count in advance and guesses how to repair malformed quoting.
    """
    field_per_line = F.substr(
        F.regexp_replace(F.concat(F.lit(","), line), f",{_FIELD}", "\n$1$2"), F.lit(2)
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        matches(line, f"{_FIELD}(?:,{_FIELD})*+"),
        F.split(replace_substring(field_per_line, '""', '"'), "\n"),
    )


def _column_offsets_from_end(header: Column) -> Column:
    """Return each column's offset from the end of a record, so an extra leading index field does not shift it."""

    def find_offset(name: str) -> Column:
        position = F.array_position(header, name)
        return F.when(position > 0, (position - F.size(header) - 1).cast("int"))

    return F.struct(
        *[
            F.coalesce(*map(find_offset, names)).alias(column)
            for column, names in HEADER_NAMES.items()
        ]
    )


def _explode_records(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per record, with the file's column layout, plus one row per skipped file."""
    lines = F.array_remove(
        F.split(F.regexp_replace("content", r"\A\x{FEFF}", ""), r"\r?\n"), ""
    )
    file_name = F.col("file_name")
    offsets = F.col("place")
    skip_reason = (
        F.when(file_name.startswith("."), "hidden file")
        .when(F.get("lines", 0).isNull(), "empty file")
        .when(
            offsets["region"].isNull() | offsets["report_date"].isNull(),
            "no report header",
        )
    )
    data_lines = F.when(F.col("skipped").isNull(), F.slice("lines", 2, F.size("lines")))
    return (
        files_df.withColumn("lines", lines)
        .withColumn("header", evaluate_once(split_fields(F.get("lines", 0))))
        .withColumns(
            {
                "place": _column_offsets_from_end(F.col("header")),
                "width": F.size("header"),
            }
        )
        .withColumn("skipped", skip_reason)
        .select(
            "file_id",
            "file_name",
            "place",
            "width",
            "skipped",
            F.posexplode_outer(data_lines).alias("index", "record"),
        )
        .filter(F.col("record").isNotNull() | F.col("skipped").isNotNull())
    )


def parse_report_files(files_df: DataFrame) -> ParseResult:
    """Parse a batch or streaming DataFrame of ``file_id``, ``file_name`` and ``content`` into typed reports.

    Hidden files and files without a report header are skipped. Records with malformed quoting or the wrong number of
    fields are rejected. Unparseable counts and dates become null, and split counts are summed into ``confirmed``.
    """
    fields = F.col("fields")
    raw_values = {
        column: F.try_element_at(fields, F.col("place")[column])
        for column in HEADER_NAMES
    }
    rejection_reason = F.when(fields.isNull(), "broken quoting").when(
        ~(F.size(fields) - F.col("width")).isin(0, 1), "wrong number of fields"
    )
    parsed_df = (
        _explode_records(files_df)
        .withColumn("fields", split_fields(F.col("record")))
        .select(
            "file_id",
            "file_name",
            (F.col("index") + 1).alias("record_no"),
            F.coalesce("skipped", rejection_reason).alias("reason"),
            F.when(rejection_reason.isNotNull(), F.col("record")).alias("record"),
            F.col("place.confirmed_in").isNotNull().alias("is_split"),
            F.when(raw_values["region"] != "", raw_values["region"]).alias("region"),
            parse_date(raw_values["report_date"], *DATE_FORMATS).alias("report_date"),
            *[
                parse_exported_count(raw_values[column]).alias(column)
                for column in COUNT_COLUMNS
            ],
        )
    )
    confirmed = F.when(
        F.col("is_split"), F.col("confirmed_in") + F.col("confirmed_fn")
    ).otherwise(F.col("confirmed"))
    return ParseResult(
        with_columns_evaluated_once(
            parsed_df, ["reason", "region", "report_date"]
        ).withColumn("confirmed", confirmed),
        accepted_columns=["file_id", "is_split", *HEADER_NAMES],
        rejected_columns=["file_id", "file_name", "record_no", "record"],
    )


def _decoded_file_name() -> Column:
    return F.url_decode(
        replace_substring(F.col("_metadata.file_name"), "+", "%2B")
    ).alias("file_name")


def _read_files_by_name(folder_uri: str, file_name: Column) -> Column:
    """Read each named file as text on the executors. Null names and subdirectories yield null."""

    def read_batch(names: pa.Array) -> pa.Array:
        def read_file(name: str) -> str | None:
            file_system, folder = FileSystem.from_uri(folder_uri)
            if not file_system.get_file_info(f"{folder}/{name}").is_file:
                return None
            with file_system.open_input_stream(f"{folder}/{name}") as file:
                return file.read().decode(errors="replace")

        return pa.array(
            [name and read_file(name) for name in names.to_pylist()], pa.string()
        )

    return F.arrow_udf(read_batch, "string")(file_name)


def read_report_folder(
    spark: SparkSession, folder: str, skip_first: int = 0
) -> DataFrame:
    """Load the files in ``folder`` for ``parse_report_files``, skipping the first ``skip_first`` in name order.

    Spark's file scans ignore empty files and those whose names start with a dot or an underscore. Underscore-prefixed
    files are read through Arrow's file system API. The rest get null content and are reported as skipped. The
    ``file_id`` is a hash of the file's path.
    """
    uri = to_absolute_uri(spark, folder)
    file_name = F.col("file_name")
    scanned_df = spark.read.text(str(folder), wholetext=True).select(
        _decoded_file_name(), F.col("value").alias("content")
    )
    listing_df = spark.createDataFrame(
        pa.table({"file_name": pa.array(list_names(spark, folder), pa.string())})
    )
    visible_df = (
        spark.read.format("binaryFile")
        .load(str(folder))
        .filter(F.col("length") > 0)
        .select(_decoded_file_name())
    )
    ignored_df = listing_df.join(visible_df, "file_name", "left_anti")
    files_df = scanned_df.union(
        ignored_df.select(
            file_name,
            _read_files_by_name(uri, F.when(file_name.startswith("_"), file_name)),
        )
    )
    if skip_first:
        excluded_df = (
            listing_df.filter(~file_name.startswith("."))
            .orderBy(file_name)
            .limit(skip_first)
        )
        files_df = files_df.join(excluded_df, "file_name", "left_anti")
    return files_df.select(
        F.xxhash64(F.lit(uri), file_name).alias("file_id"), file_name, "content"
    )
