"""Test smoothing, curve fitting and clustering against brute-force reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from epitally.models.clustering import kmeans
from epitally.models.lowess import lowess
from epitally.plans.growth import fit_logistic_growth, growth_features, lowess_trend
from epitally.plans.lockdown import FEATURES, cluster_regions
from epitally.session import using_settings
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_rows,
    run_reference_query,
)


def compute_reference_lowess(x, y):
    num_neighbours = min(max(2 * len(x) // 3, 2), len(x))
    robustness_weights = np.ones(len(x))
    trend = {}
    for _ in range(4):
        for target in np.unique(x):
            distances = np.abs(x - target)
            bandwidth = np.sort(distances)[num_neighbours - 1]
            tricube = [
                1 if d == 0 else (1 - (d / bandwidth) ** 3) ** 3 if d < bandwidth else 0
                for d in distances
            ]
            weights = robustness_weights * tricube
            if len(set(x[weights > 0])) > 1:
                trend[target] = np.polyfit(x - target, y, 1, w=np.sqrt(weights))[1]
            elif weights.any():
                trend[target] = np.average(y, weights=weights)
        residuals = np.abs(y - [trend[value] for value in x])
        if (scale := np.median(residuals)) < 1e-6:
            break
        robustness_weights = np.where(
            residuals < 6 * scale, (1 - (residuals / (6 * scale)) ** 2) ** 2, 0
        )
    return {
        int(target): 0.0 if abs(value) < 1e-6 else float(value)
        for target, value in trend.items()
    }


@pytest.fixture(scope="module")
def slow_trends(tables):
    region_groups = (
        run_reference_query(tables, "growth_features").to_pandas().groupby("region")
    )
    return [
        (region, *point)
        for region, group in region_groups
        for point in compute_reference_lowess(
            group.day_of_case.to_numpy(), group.daily_case.to_numpy()
        ).items()
    ]


def test_lowess_matches_reference(spark, tables, slow_trends):
    assert_same_rows(lowess_trend(spark, tables), slow_trends, tolerance=1e-7)


def test_lowess_split_across_tasks_matches_reference(spark, tables, slow_trends):
    trend_df = lowess(
        growth_features(spark, tables),
        ["region"],
        "day_of_case",
        "daily_case",
        points_per_call=5,
    )
    assert_same_rows(trend_df, slow_trends, tolerance=1e-7)


def find_min_logistic_error(x, y):
    midpoints = np.arange(-365, 366.0)[:, None]
    errors = []
    for rate in np.geomspace(0.001, 2, 60):
        curves = 0.5 + 0.5 * np.tanh(rate * (x - midpoints) / 2)
        capacity = np.clip(
            curves @ y / ((curves**2).sum(axis=1) + 1e-30), y.max() / 2, 100 * y.max()
        )
        errors.append(
            np.sqrt(((y - capacity[:, None] * curves) ** 2).mean(axis=1)).min()
        )
    return min(errors)


def test_logistic_fits_are_no_worse_than_grid_search(spark, tables):
    series = defaultdict(dict)
    for region, report_date, confirmed in collect_rows(
        run_reference_query(tables, "confirmed_series")
    ):
        series[region][report_date.toordinal()] = confirmed
    fits = {fit.region: fit for fit in fit_logistic_growth(spark, tables).collect()}
    for region, points in series.items():
        x = np.array(list(points)) - min(points)
        y = np.array(list(points.values()))
        assert (region in fits) == (len(y) >= 10 and y.max() > max(y.min(), 0))
        if fit := fits.get(region):
            assert (
                y.max() / 2 <= fit.capacity <= 100 * y.max()
                and 0.001 <= fit.rate <= 2
                and abs(fit.midpoint) <= 365
            )
            curve = fit.capacity / (1 + np.exp(-fit.rate * (x - fit.midpoint)))
            assert (fit.days, fit.rmse) == (
                len(y),
                pytest.approx(np.sqrt(np.mean((y - curve) ** 2))),
            )
            assert fit.rmse <= 1.001 * find_min_logistic_error(x, y) + 1e-4 * y.max()


def test_logistic_fits_do_not_depend_on_partitioning(spark, larger_tables):
    with using_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        repartitioned_fits = collect_rows(fit_logistic_growth(spark, larger_tables))
    assert_same_rows(
        fit_logistic_growth(spark, larger_tables), repartitioned_fits, tolerance=0
    )


def find_min_clustering_cost(points, num_restarts=200):
    rng, costs = np.random.default_rng(0), []
    weights = 1 + (points**2).sum(axis=1)
    for _ in range(num_restarts):
        centroids = rng.choice(points, 4, replace=False, p=weights / weights.sum())
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_region_clusters_converge_near_optimum(spark, larger_tables):
    means = (
        run_reference_query(larger_tables, "feature_matrix")
        .to_pandas()
        .groupby("region")[FEATURES]
        .mean()
    )
    points = ((means - means.mean()) / means.std(ddof=0)).fillna(0).to_numpy()
    regions, labels, distances = map(
        np.array, zip(*sorted(collect_rows(cluster_regions(spark, larger_tables))))
    )
    assert list(regions) == list(means.index)
    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]

    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels - 1]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels - 1) >= 0.99
    assert (distances**2).sum() <= 1.05 * find_min_clustering_cost(points)


def test_clusters_do_not_depend_on_partitioning(spark):
    points_df = spark.range(5_000).selectExpr(
        "id", "hash(id) % 100 AS a", "exp(hash(id, 1) % 7) AS b"
    )
    first_df, second_df = [
        kmeans(points_df.repartition(n), "id", ["a", "b"], k=4, seed=1) for n in (2, 7)
    ]
    assert_same_rows(first_df, second_df)


def test_cluster_count_does_not_exceed_distinct_points(spark):
    rows = [
        ("a", 0.1, 5.0, None),
        ("b", 0.7, 5.0, None),
        ("c", 0.1, 5.0, None),
        ("d", 0.1, None, None),
    ]
    points_df = create_dataframe(
        spark, "id string, varied double, constant double, absent double", rows
    )
    clusters_df = kmeans(points_df, "id", points_df.columns[1:], k=4, seed=0)
    assert_same_rows(
        clusters_df, [("a", 1, 0.0), ("b", 2, 0.0), ("c", 1, 0.0), ("d", 1, 0.0)]
    )
