"""Test that skew-aware operators match their built-in equivalents while spreading hot keys across partitions."""

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from epitally.operators.cleaning import drop_trailing_rows
from epitally.operators.joins import (
    skew_aware_left_join,
    skew_aware_lookup_join,
    skew_aware_anti_join,
)
from epitally.operators.ordering import (
    Descending,
    position,
    previous_row,
    running_minimum,
    running_total,
    sort_columns,
    with_running_aggregates,
)
from epitally.operators.skew import find_hot_groups
from epitally.operators.statistics import exact_quantiles, compute_frequencies
from epitally.session import using_settings
from epitally.sinks.publish import publish_table
from tests.support import assert_same_rows, create_dataframe

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: 50% one hot key, 25% null keys, one dominant value and sparse row IDs."""
    return spark.range(ROW_COUNT).selectExpr(
        "id * 1000000007 AS row_id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN NULL ELSE concat('k', id % 101) END AS key",
        "CASE WHEN id % 7 = 0 THEN NULL WHEN id % 3 > 0 THEN 0 ELSE hash(id) % 500 END AS value",
        "date_add(DATE '2020-03-01', int(id % 5)) AS day",
    )


@pytest.fixture
def shuffled_joins(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with using_settings(spark, {**settings, "spark.sql.shuffle.partitions": "16"}):
        yield


def get_max_partition_fraction(df):
    return (
        df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count") / F.sum("count"))
        .first()[0]
    )


def test_find_hot_groups_detects_only_oversized_groups(skewed):
    hot_groups = find_hot_groups(skewed, ["key"])
    assert {
        row.key
        for row in skewed.filter(hot_groups.contains_row())
        .select("key")
        .distinct()
        .collect()
    } == {"hot", None}
    assert not find_hot_groups(skewed, ["row_id"])
    assert not find_hot_groups(skewed.limit(0), ["key"])


@pytest.mark.parametrize("keys", [[], ["key"], ["day", "key"]])
def test_running_aggregates_match_builtin_window_functions(
    skewed, shuffled_joins, keys
):
    order_by = [Descending("value"), "day", "row_id"]
    aggregates = {
        "place": position(),
        "total": running_total("value"),
        "lowest": running_minimum("row_id"),
        "previous": previous_row("value", "day"),
    }
    window = Window.partitionBy(*keys).orderBy(*sort_columns(order_by))
    builtin_exprs = [
        F.row_number(),
        F.sum(F.coalesce("value", F.lit(0))),
        F.min("row_id"),
        F.lag(F.struct("value", "day")),
    ]
    result = with_running_aggregates(skewed, keys, order_by, **aggregates)
    assert_same_rows(
        result, skewed.select("*", *[expr.over(window) for expr in builtin_exprs])
    )
    assert get_max_partition_fraction(result.filter(F.col("place") > 0)) < 0.25


def test_task_retries_do_not_change_rows_or_counts(skewed, shuffled_joins, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A lost task, made up for the test.")

    def inject_task_failures(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    numbered_df = with_running_aggregates(
        inject_task_failures(skewed), ["key"], ["row_id"], place=position()
    )
    published = publish_table(
        inject_task_failures(numbered_df.coalesce(2)), str(tmp_path), "numbered"
    )
    assert published.row_count == ROW_COUNT
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("row_id"))
    assert_same_rows(published.table, skewed.withColumn("place", row_number))


def test_lookup_join_matches_builtin_left_join(spark, skewed, shuffled_joins):
    lookup_df = create_dataframe(
        spark,
        "key string, label int",
        [("hot", 1), ("k3", 2), (None, 3), ("unused", 4)],
    )
    result = skew_aware_lookup_join(skewed, [lookup_df], ["key"])
    assert_same_rows(result, skewed.join(lookup_df, "key", "left"))
    assert get_max_partition_fraction(result) < 0.25


def test_anti_join_matches_builtin_anti_join(spark, skewed, shuffled_joins):
    excluded_keys_df = create_dataframe(
        spark, "key string", [("hot",), ("hot",), ("k3",), (None,)]
    )
    expected = skewed.join(excluded_keys_df, "key", "left_anti").select(*skewed.columns)
    assert_same_rows(skew_aware_anti_join(skewed, excluded_keys_df, ["key"]), expected)


def test_anti_join_spreads_duplicate_rows_across_partitions(
    spark, skewed, shuffled_joins
):
    assert (
        get_max_partition_fraction(
            skew_aware_anti_join(
                skewed.select("key"),
                create_dataframe(spark, "key string", [("k3",)]),
                ["key"],
            )
        )
        < 0.25
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_many_to_many_join_matches_builtin_left_join(
    spark, skewed, shuffled_joins, hot_side
):
    small_df = create_dataframe(
        spark,
        "row_id bigint, key string",
        [(1, "hot"), (2, "hot"), (3, "k3"), (4, None), (5, "unmatched")],
    )
    left_df, right_df = (skewed, small_df) if hot_side == "left" else (small_df, skewed)
    result = skew_aware_left_join(left_df, right_df, "key", "key", suffix="_right")
    assert_same_rows(
        result, left_df.join(right_df, left_df.key == right_df.key, "left")
    )
    assert {"key", "key_right", "row_id_right"} <= set(result.columns)
    assert get_max_partition_fraction(result) < 0.3


def test_drop_trailing_rows_handles_skewed_groups(skewed):
    df = skewed.dropna(subset=["key"])
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("row_id"))
    )
    expected = df.withColumn("place", row_number).filter("place > 2").drop("place")
    assert_same_rows(drop_trailing_rows(df, ["key"], "row_id", 2), expected)


def test_exact_quantiles_match_builtin_percentile(skewed):
    df = skewed.dropna(subset=["key"])
    quantiles = {"lowest": 0.0, "third": 0.33, "median": 0.5, "highest": 1.0}
    result = exact_quantiles(
        compute_frequencies(df, ["key"], "row_id"), ["key"], "row_id", quantiles
    )
    assert_same_rows(
        result,
        df.groupBy("key").agg(
            *[F.percentile("row_id", quantile) for quantile in quantiles.values()]
        ),
    )
