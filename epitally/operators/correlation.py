"""Pearson correlations for all column pairs, using pairwise-complete observations.

With SQL aggregates, 20 columns would need over a thousand running sums per row. Instead, each task uses matrix products
to reduce its partition to one set of moments per pair, and Spark merges the results (Chan, Golub and LeVeque, 1979).

Categories are never expanded into one-hot columns. Indicator correlations are derived from the count and mean of each
feature within each category, so the cost per row is independent of the number of categories.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.functions.columns import nested_literal
from epitally.functions.numbers import is_finite, zero_if_null
from epitally.operators.reshape import create_string_df, union_all
from epitally.storage import materialize
from epitally.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_MOMENTS = [
    "n",
    "sxy",
    "mean_x",
    "sxx",
    "min_x",
    "max_x",
    "mean_y",
    "syy",
    "min_y",
    "max_y",
]
_PAIR_COLUMNS = ["label1", "label2", "pair_count", "correlation"]


def _split_by_missing_pattern(
    values: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a (columns, rows) matrix by missing-value pattern, yielding non-missing column indices and their values."""
    is_present = np.isfinite(values)
    patterns = np.packbits(is_present, axis=0)
    order = np.lexsort(patterns)
    group_starts = np.flatnonzero(np.diff(patterns[:, order], axis=1).any(axis=0)) + 1
    for row_indices in np.split(order, group_starts):
        col_indices = np.flatnonzero(is_present[:, row_indices[0]])
        yield col_indices, values.take(row_indices, axis=1)[col_indices]


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], num_features: int
) -> Iterator[pa.RecordBatch]:
    """Compute a partition's moments. Matrix entry (i, j) describes column i over rows where j is also present."""
    n, mean, sum_squares, sum_products = np.zeros((4, num_features, num_features))
    minimum = np.full((num_features, num_features), np.inf)
    maximum = np.full((num_features, num_features), -np.inf)
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        for col_indices, block in _split_by_missing_pattern(values):
            pairs = np.ix_(col_indices, col_indices)
            count = block.shape[1]
            block_mean = block.mean(axis=1, keepdims=True)
            centred = block - block_mean
            block_products = centred @ centred.T
            delta = block_mean - mean[pairs]
            block_weight = count / (n[pairs] + count)
            sum_squares[pairs] += (
                block_products.diagonal()[:, None]
                + delta * delta * n[pairs] * block_weight
            )
            sum_products[pairs] += (
                block_products + delta * delta.T * n[pairs] * block_weight
            )
            mean[pairs] += delta * block_weight
            n[pairs] += count
            minimum[pairs] = np.minimum(
                minimum[pairs], block.min(axis=1, keepdims=True)
            )
            maximum[pairs] = np.maximum(
                maximum[pairs], block.max(axis=1, keepdims=True)
            )
    univariate_stats = [mean, sum_squares, minimum, maximum]
    observed_pairs = np.flatnonzero(n)
    moments = [
        matrix.ravel()[observed_pairs]
        for matrix in (
            n,
            sum_products,
            *univariate_stats,
            *[matrix.T for matrix in univariate_stats],
        )
    ]
    yield pa.record_batch([observed_pairs, *moments], names=["pair", *_MOMENTS])


def _clamp_correlation(correlation: Column) -> Column:
    return correlation / F.greatest(F.abs(correlation), F.lit(1.0))


def _merge_moments(moments_df: DataFrame, key: str) -> DataFrame:
    """Merge partial moments from disjoint sets of rows into a ``pair_count`` and ``correlation`` per key."""
    n = F.col("n")
    key_window = Window.partitionBy(key)
    mean_deltas = {
        f"d{axis}": F.col(f"mean_{axis}")
        - F.sum(n * F.col(f"mean_{axis}")).over(key_window) / F.sum(n).over(key_window)
        for axis in "xy"
    }

    def merge_comoment(axis1: str, axis2: str) -> Column:
        return F.sum(
            F.col(f"s{axis1}{axis2}") + n * (F.col(f"d{axis1}") * F.col(f"d{axis2}"))
        )

    both_vary = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    denominator = F.sqrt(merge_comoment("x", "x") * merge_comoment("y", "y"))
    pearson = F.when(
        both_vary,
        _clamp_correlation(F.try_divide(merge_comoment("x", "y"), denominator)),
    )
    grouped = moments_df.withColumns(mean_deltas).groupBy(key)
    return grouped.agg(
        F.sum(n).cast("bigint").alias("pair_count"), pearson.alias("correlation")
    )


def pairwise_correlations(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Return ``label1``, ``label2``, ``pair_count``, ``correlation`` and ``abs_correlation`` per ordered feature pair.

    Null, NaN and infinite values are treated as missing. The correlation is null if either feature is constant over
    the rows where both are present.
    """
    num_features = len(features)
    features_df = df.select(
        [
            value.cast("double").alias(f"f{index}")
            for index, value in enumerate(features.values())
        ]
    )
    schema = "pair bigint, " + ", ".join(f"{name} double" for name in _MOMENTS)
    partial_moments_df = features_df.mapInArrow(
        lambda batches: _compute_partition_moments(batches, num_features), schema
    )
    correlations_df = _merge_moments(partial_moments_df, "pair")
    labels = nested_literal(list(features), "array<string>")
    all_pairs_df = df.sparkSession.range(num_features * num_features).toDF("pair")
    return all_pairs_df.join(correlations_df, "pair", "left").select(
        F.get(labels, F.floor(F.col("pair") / num_features).cast("int")).alias(
            "label1"
        ),
        F.get(labels, (F.col("pair") % num_features).cast("int")).alias("label2"),
        zero_if_null("pair_count").alias("pair_count"),
        "correlation",
        F.abs("correlation").alias("abs_correlation"),
    )


def _category_moments(
    df: DataFrame, features: Sequence[str], category: Column, target: str | None
) -> DataFrame:
    """Compute per-category moments of each feature (y) with the target (x), or with itself if there is no target."""
    stack_expr = F.stack(
        F.lit(len(features)),
        *[
            arg
            for name in features
            for arg in (F.lit(name), F.col(name).cast("double"))
        ],
    )
    unpivoted_df = df.withColumn("indicator", category).select(
        "*", stack_expr.alias("feature", "value")
    )
    pair = {"x": F.col(target or "value").cast("double"), "y": F.col("value")}
    both_finite = is_finite(pair["x"]) & is_finite(pair["y"])
    unpivoted_df = unpivoted_df.select(
        "indicator",
        "feature",
        *[F.when(both_finite, value).alias(axis) for axis, value in pair.items()],
    )
    n = F.count("x")
    univariate_stats = [
        stat
        for axis in pair
        for stat in (F.avg(axis), n * F.var_pop(axis), F.min(axis), F.max(axis))
    ]
    moments_df = unpivoted_df.groupBy("indicator", "feature").agg(
        n, n * F.covar_pop("x", "y"), *univariate_stats
    )
    return materialize(moments_df.toDF("indicator", "feature", *_MOMENTS))


def _feature_indicator_correlations(moments_df: DataFrame) -> DataFrame:
    """Compute each feature's point-biserial correlation with each indicator from its category and overall means."""
    n = F.col("n")
    feature_window = Window.partitionBy("feature")
    total = F.col("pair_count")
    mean_delta = F.col("offset")
    moments_df = moments_df.withColumn("pair_count", F.sum(n).over(feature_window))
    overall_mean = F.try_divide(F.sum(n * F.col("mean_y")).over(feature_window), total)
    moments_df = moments_df.withColumn("offset", F.col("mean_y") - overall_mean)
    sum_squares = F.sum(F.col("syy") + n * mean_delta * mean_delta).over(feature_window)
    both_vary = (
        (n > 0)
        & (n < total)
        & (F.min("min_y").over(feature_window) < F.max("max_y").over(feature_window))
    )
    pearson = F.when(
        both_vary,
        _clamp_correlation(
            F.try_divide(n * mean_delta, F.sqrt(sum_squares * n * (total - n) / total))
        ),
    )
    pairs_df = moments_df.select("feature", "indicator", total, pearson).toDF(
        *_PAIR_COLUMNS
    )
    return pairs_df.filter(F.col("label2").isNotNull())


def _indicator_pair_correlations(moments_df: DataFrame) -> DataFrame:
    """Compute correlations between mutually exclusive indicators from their row counts ``n``."""
    total = moments_df.agg(F.sum("n")).scalar()
    counts_df = moments_df.select("indicator", "n").dropna()
    all_counts = counts_df.agg(F.collect_list(F.struct("*"))).scalar()
    pairs_df = (
        counts_df.repartition("indicator")
        .withColumn("other", F.explode(all_counts))
        .withColumn("total", total)
    )
    odds, other_odds = (
        F.try_divide(n, F.col("total") - n) for n in (F.col("n"), F.col("other.n"))
    )
    is_self_pair = F.col("indicator") == F.col("other.indicator")
    pearson = F.when(
        odds.isNotNull(),
        F.when(is_self_pair, 1.0).otherwise(
            _clamp_correlation(-F.sqrt(odds * other_odds))
        ),
    )
    return pairs_df.select("indicator", "other.indicator", "total", pearson).toDF(
        *_PAIR_COLUMNS
    )


def correlations_with_categories(
    df: DataFrame, features: Sequence[str], category: Column
) -> DataFrame:
    """Compute ``pairwise_correlations`` over numeric features and a 0/1 indicator for each value of ``category``."""
    df = materialize(
        df.select(*features, category.alias("_category"), F.lit(1).alias("_row"))
    )
    moments_df = _category_moments(df, [*features, "_row"], F.col("_category"), None)
    feature_indicator_df = _feature_indicator_correlations(
        moments_df.filter(F.col("feature") != "_row")
    )
    correlation_dfs = [
        pairwise_correlations(df, {name: F.col(name) for name in features}),
        feature_indicator_df,
        feature_indicator_df.toDF("label2", "label1", "pair_count", "correlation"),
        _indicator_pair_correlations(moments_df.filter(F.col("feature") == "_row")),
    ]
    return union_all(correlation_dfs).withColumn(
        "abs_correlation", F.abs("correlation")
    )


def correlations_with_target(
    df: DataFrame, features: Sequence[str], category: Column, target: str
) -> DataFrame:
    """Compute the ``correlations_with_categories`` rows for the ``target`` feature with a single JVM aggregation."""
    moments_df = _category_moments(df, features, category, target)
    numeric_df = create_string_df(df.sparkSession, "feature", features).join(
        _merge_moments(moments_df, "feature"), "feature", "left"
    )
    numeric_df = numeric_df.select(
        F.lit(target), "feature", zero_if_null("pair_count"), "correlation"
    ).toDF(*_PAIR_COLUMNS)
    pairs_df = numeric_df.union(
        _feature_indicator_correlations(moments_df.filter(F.col("feature") == target))
    )
    return pairs_df.withColumn("abs_correlation", F.abs("correlation"))


def rank_correlates(correlations_df: DataFrame, target: str) -> DataFrame:
    """Rank features by absolute correlation with ``target``, including the target itself.

    Correlations are compared at six decimal places so that floating-point noise does not break ties.
    """
    rank_window = Window.partitionBy("label1").orderBy(
        F.round("abs_correlation", 6).desc_nulls_last(), "label2"
    )
    return correlations_df.filter(F.col("label1") == target).select(
        F.col("label2").alias("feature"),
        "pair_count",
        "abs_correlation",
        F.row_number().over(rank_window).alias("position"),
    )
