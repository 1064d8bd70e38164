"""k-means clustering whose results are independent of input partitioning.

Heavy-tailed features have many poor local optima, so a single initialization is not enough. A few passes over all rows
sample candidate centres (k-means||; Bahmani et al., 2012), each weighted by the number of rows nearest to it. Multiple
restarts run on the candidates and are scored on all rows in one pass. Lloyd's algorithm then refines the best result,
with one aggregation per iteration.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from epitally.functions.columns import evaluate_once, nested_literal
from epitally.functions.numbers import zero_if_null

SEEDING_PASSES = 3
CANDIDATES_PER_CLUSTER = 10
NUM_RESTARTS = 60
ITERATIONS_PER_RESTART = 50

# Refinement stops when at most this fraction of the rows would be reassigned to another cluster.
CONVERGENCE_FRACTION = 0.005

# Relative standard deviations and squared distances below these thresholds are floating-point noise.
STDDEV_TOLERANCE = 1e-10
DISTANCE_TOLERANCE = 1e-18

Centres = list[list[float]]


def standardized_vector(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return an array of the columns' z-scores over ``df``. Missing values and constant columns become 0."""
    components = []
    stats = df.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in columns]
    ).first()
    for name, (mean, stddev) in zip(columns, stats):
        has_variance = stddev and stddev > STDDEV_TOLERANCE * abs(mean)
        components.append(
            zero_if_null((F.col(name) - mean) / stddev) if has_variance else F.lit(0.0)
        )
    return F.array(*components)


def _squared_length(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def _squared_distance(centre: Column) -> Column:
    return _squared_length(F.zip_with("vector", centre, lambda x, y: x - y))


def _nearest_centre(centres: Centres) -> Column:
    """Return a struct of the ``squared`` distance to the nearest centre and that centre's ``index``."""

    def indexed_distance(centre: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance(centre).alias("squared"), index.alias("index")
        )

    return F.array_min(
        F.transform(nested_literal(centres, "array<array<double>>"), indexed_distance)
    )


def _run_local_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, Centres]:
    """Run k-means++ seeding and Lloyd's algorithm on weighted points, and return the cost and centres."""
    centres, min_sq_dist = [], np.ones(len(points))
    while (
        len(centres) < k
        and (
            sampling_weights := weights
            * min_sq_dist
            * (min_sq_dist > DISTANCE_TOLERANCE)
        ).any()
    ):
        centres.append(rng.choice(points, p=sampling_weights / sampling_weights.sum()))
        new_sq_dist = ((points - centres[-1]) ** 2).sum(axis=1)
        min_sq_dist = (
            new_sq_dist if len(centres) == 1 else np.minimum(min_sq_dist, new_sq_dist)
        )
    centres, labels = np.array(centres), None
    for _ in range(ITERATIONS_PER_RESTART):
        nearest = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        if np.array_equal(nearest, labels):
            break
        nonempty_clusters, labels = np.unique(nearest, return_inverse=True)
        member_weights = (nearest == nonempty_clusters[:, None]) * weights
        centres = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return (
        round(
            np.average(((points - centres[labels]) ** 2).sum(axis=1), weights=weights),
            9,
        ),
        centres.tolist(),
    )


def _sample_candidates(points: DataFrame, k: int, seed: int) -> Centres:
    """Sample candidate centres in several passes, weighting rows by squared distance from the earlier candidates."""
    candidates = []
    for iteration in range(SEEDING_PASSES):
        sq_dist = (
            _nearest_centre(candidates)["squared"]
            if candidates
            else 1 + _squared_length(F.col("vector"))
        )
        sampling_key = -F.log(
            F.xxhash64(F.lit(seed), F.lit(iteration), "id") / 2.0**64 + 0.5
        ) / F.col("squared")
        eligible = points.withColumn("squared", evaluate_once(sq_dist)).filter(
            F.col("squared") > DISTANCE_TOLERANCE
        )
        sampled = (
            eligible.withColumn("wait", sampling_key)
            .orderBy("wait")
            .take(CANDIDATES_PER_CLUSTER * k)
        )
        candidates += [row.vector for row in sampled]
    return candidates


def _seed_centres(points: DataFrame, k: int, seed: int) -> Centres:
    """Run k-means restarts on the weighted candidates and return the centres with the lowest cost over all rows."""
    if not (candidates := _sample_candidates(points, k, seed)):
        return []
    clusters = _summarize_clusters(points, candidates, [])
    rng = np.random.default_rng(seed)
    vectors = np.array([row.mean for row in clusters])
    weights = np.array([row.rows for row in clusters])
    restarts = list(
        dict(
            _run_local_kmeans(vectors, weights, k, rng) for _ in range(NUM_RESTARTS)
        ).values()
    )
    restarts_literal = nested_literal(restarts, "array<array<array<double>>>")
    costs = F.transform(
        restarts_literal,
        lambda centres: F.array_min(F.transform(centres, _squared_distance)),
    )
    by_restart = points.select(F.posexplode(costs).alias("start", "cost")).groupBy(
        "start"
    )
    return restarts[
        min(
            (round(cost, 9), index) for index, cost in by_restart.avg("cost").collect()
        )[1]
    ]


def _summarize_clusters(
    points: DataFrame, centres: Centres, previous_centres: Centres
) -> list[Row]:
    """Summarize each non-empty cluster of ``centres``, counting the rows reassigned since ``previous_centres``."""
    nearest = F.col("nearest")
    clusters = (
        points.withColumn("nearest", _nearest_centre(centres))
        .groupBy(nearest["index"].alias("centre"))
        .agg(
            F.array(
                *[F.avg(F.col("vector")[dim]) for dim in range(len(centres[0]))]
            ).alias("mean"),
            F.count("*").alias("rows"),
            F.count_if(
                nearest["index"] != _nearest_centre(previous_centres)["index"]
            ).alias("moved"),
            F.min("id").alias("first_id"),
            F.max(F.struct(nearest["squared"].alias("squared"), "vector")).alias(
                "farthest"
            ),
        )
    )
    return sorted(clusters.collect())


def _refine_centres(
    points: DataFrame, centres: Centres, k: int
) -> tuple[Centres, list[Row]]:
    """Run Lloyd's algorithm until almost no rows are reassigned, and return the centres and cluster summaries."""
    clusters = _summarize_clusters(points, centres, [])
    while True:
        means = [cluster.mean for cluster in clusters]
        farthest = max(cluster.farthest for cluster in clusters)
        needs_new_centre = len(means) < k and farthest.squared > DISTANCE_TOLERANCE
        next_centres = [*means, farthest.vector] if needs_new_centre else means
        next_clusters = _summarize_clusters(points, next_centres, centres)
        n_reassigned = sum(cluster.moved for cluster in next_clusters)
        if not needs_new_centre and n_reassigned <= CONVERGENCE_FRACTION * sum(
            cluster.rows for cluster in clusters
        ):
            return centres, clusters
        centres, clusters = next_centres, next_clusters


def kmeans(
    df: DataFrame, id_column: str, columns: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Group rows by their standardized ``columns`` into ``k`` clusters, fewer only if there are fewer distinct rows.

    Returns each id with its ``cluster_no`` and its ``distance`` from the cluster mean. Clusters are numbered from 1 in
    order of their smallest id. ``df`` is read once per pass, so materialize it first if it is expensive to compute.
    """
    points = df.select(
        F.col(id_column).alias("id"),
        evaluate_once(standardized_vector(df, columns)).alias("vector"),
    )
    initial_centres = _seed_centres(points, k, seed)
    centres, clusters = (
        _refine_centres(points, initial_centres, k) if initial_centres else ([], [])
    )

    by_centre = [None] * len(centres)
    for cluster_no, cluster in enumerate(
        sorted(clusters, key=lambda cluster: cluster.first_id), start=1
    ):
        by_centre[cluster.centre] = {"cluster_no": cluster_no, "mean": cluster.mean}
    cluster_lookup = nested_literal(
        by_centre, "array<struct<cluster_no: int, mean: array<double>>>"
    )
    return points.withColumn(
        "own", F.get(cluster_lookup, _nearest_centre(centres)["index"])
    ).select(
        F.col("id").alias(id_column),
        "own.cluster_no",
        F.sqrt(_squared_distance(F.col("own.mean"))).alias("distance"),
    )
