"""Corpus table schemas and readers, plus helpers for operators that pass through arbitrary extra columns."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnOrName, as_column
from epitally.operators.skew import repartition_for_parsing
from epitally.sources.tables import table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its stored schema. ``CORPUS_TABLES`` lists the columns that the jobs rely on."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str, id_column: str, *columns: str
) -> DataFrame:
    """Read selected columns of a table, repartitioned to use all cores even if the table is a single small file."""
    return repartition_for_parsing(
        read_corpus(spark, data_dir, table_name).select(id_column, *columns), id_column
    )


def empty_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def in_fold(id_column: ColumnOrName, folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``folds``, equals ``fold``. Null ids are in no fold."""
    return (
        F.crc32(as_column(id_column).cast("string").cast("binary")) % folds
    ).eqNullSafe(fold)


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null document join key that distinguishes different texts with the same id."""
    return F.struct(
        as_column(id_column).alias("id"),
        F.xxhash64(empty_if_null(text_column)).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Generate a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct to ``df`` as top-level columns, overwriting any with the same names."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct_column)
    return df.withColumns(
        {field: F.col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
