"""Helpers for building small tables and comparing results."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitally.sources.tables import RAW_TABLES
from epitally.specifications import build_specification_sql


def day(day_number):
    """Return the date for the given day of March 2020; values above 31 roll over into later months."""
    return date(2020, 2, 29) + timedelta(day_number)


def at(day_number, hour=12):
    return datetime(2020, 2, 29, hour) + timedelta(day_number)


def create_arrow_table(schema, rows):
    """Create an Arrow table from a DDL schema and tuple or dict rows. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_dataframe(spark, schema, rows):
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_tables(data_dir, **rows_by_table):
    """Write every raw table to the directory as Parquet; unspecified tables are empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def create_duckdb_connection(data_dir, **overrides):
    """Open an in-process DuckDB connection with a view per raw table, using Arrow table overrides where given."""
    connection = duckdb.connect()
    for name in RAW_TABLES.keys() - overrides.keys():
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name, table in overrides.items():
        connection.register(name, table)
    return connection


def run_reference_query(data_dir, name, **overrides):
    """Run the named SQL specification in DuckDB and return the result as an Arrow table."""
    return (
        create_duckdb_connection(data_dir, **overrides)
        .sql(build_specification_sql(name))
        .to_arrow_table()
    )


def collect_rows(result):
    """Convert a DataFrame, Arrow table or list of rows to a list of tuples."""
    if isinstance(result, list):
        return [tuple(row) for row in result]
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value:.5e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match regardless of order, comparing floats with a relative tolerance."""
    actual = sorted(collect_rows(actual), key=_sort_key)
    expected = sorted(collect_rows(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_meets_specification(result_df, data_dir, name, **overrides):
    """Assert that the DataFrame's column names, types and rows match the named SQL specification."""
    actual = result_df.toArrow()
    expected = run_reference_query(data_dir, name, **overrides)
    assert [(field.name, field.type.id) for field in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    assert_same_rows(actual, expected)
