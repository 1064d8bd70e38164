"""Union, pivot and encoding helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.columns import evaluate_once, nested_literal


def create_string_df(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame from a short list of strings."""
    return spark.range(1, numPartitions=1).select(
        F.explode(nested_literal(list(values), "array<string>")).alias(column)
    )


def with_columns_evaluated_once(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``evaluate_once`` in a single step to expensive columns used by downstream filters."""
    packed = df.withColumn("_settled", evaluate_once(F.struct(*columns))).drop(*columns)
    return packed.select("*", "_settled.*").select(*df.columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_categories(df: DataFrame, column: str) -> list[str]:
    """Collect a column's sorted, distinct non-null values for pivoting or one-hot encoding."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def one_hot(column: str, values: Sequence[str], prefix: str) -> dict[str, Column]:
    """Build a 0/1 indicator for each of ``values``, named ``prefix`` plus the value. Null encodes as all zeros."""
    return {
        prefix + value: F.col(column).eqNullSafe(value).cast("int") for value in values
    }


def pivot_aggregates(
    pivot_column: str, values: Sequence[str], measure: str
) -> list[Column]:
    """Build one sum of ``measure`` per pivot value, named in lower case with underscores for spaces."""
    return [
        F.sum(F.when(F.col(pivot_column) == value, F.col(measure))).alias(
            value.lower().replace(" ", "_")
        )
        for value in values
    ]
