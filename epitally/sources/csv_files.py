"""CSV tables: single files exported by other tools, and downloaded multi-table bundles."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from epitally.formats import CSV
from epitally.session import run_concurrently
from epitally.storage import join_path, exists


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a CSV file or directory with a header and one record per line, inferring the schema if none is given."""
    return spark.read.csv(
        str(path), schema=schema, header=True, inferSchema=schema is None, escape='"'
    )


def read_indexed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV and drop its leading index column, whose header may be empty or missing."""
    return read_csv(
        spark, path, StructType([StructField("_index", StringType()), *schema])
    ).drop("_index")


def _csv_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.csv")


def write_csv_bundle(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> None:
    """Write each table to ``<name>.csv`` in ``folder``, in a format that round-trips losslessly."""
    run_concurrently(
        spark,
        [
            partial(CSV.writer(df).save, _csv_path(folder, name))
            for name, df in tables.items()
        ],
    )


def read_csv_bundle(
    spark: SparkSession, folder: str, schemas: Mapping[str, StructType]
) -> dict[str, DataFrame]:
    """Load the named tables from ``folder`` and register each as a temporary view. Raise if any is missing."""
    missing = [name for name in schemas if not exists(spark, _csv_path(folder, name))]
    if missing:
        raise FileNotFoundError(f"{folder} has no table named {', '.join(missing)}.")
    tables = {
        name: CSV.reader(spark, schema).load(_csv_path(folder, name))
        for name, schema in schemas.items()
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
