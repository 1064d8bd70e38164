"""Incremental connected components, computed one batch of edges at a time.

Each iteration hooks every node to its smallest neighbour, finds the roots by pointer jumping, and keeps only the edges
that still cross components. Edges between duplicates mostly form star graphs, which converge in one or two iterations
regardless of partitioning. A high-degree node's edges are aggregated or salted, never shuffled to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.operators.joins import skew_aware_lookup_join
from epitally.storage import materialize


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``node`` > ``partner``, drop self-loops and duplicates, and materialize the result."""
    oriented = edges.select(
        F.greatest("node", "partner").alias("node"),
        F.least("node", "partner").alias("partner"),
    )
    return materialize(oriented.filter(F.col("node") != F.col("partner")).distinct())


def _with_target(df: DataFrame, join_key: str, pointers: DataFrame) -> DataFrame:
    return skew_aware_lookup_join(
        df, [pointers.select("node", "component").toDF(join_key, "target")], [join_key]
    )


def _follow_pointers(df: DataFrame, pointers: DataFrame, *columns: str) -> DataFrame:
    """Replace each node in ``columns`` with its target in ``pointers``, if it has one."""
    for column in columns:
        df = (
            _with_target(df, column, pointers)
            .withColumn(column, F.coalesce("target", column))
            .drop("target")
        )
    return df


def _hook_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that has a smaller neighbour to the root reached by following smallest neighbours."""
    pointers = materialize(
        edges.groupBy("node").agg(F.min("partner").alias("component"))
    )
    while True:
        with_targets = materialize(_with_target(pointers, "component", pointers))
        if with_targets.filter(F.col("target").isNotNull()).isEmpty():
            return pointers
        pointers = with_targets.select(
            "node", F.coalesce("target", "component").alias("component")
        )


def merge_components(
    edges: DataFrame, components: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest node connected to it. That root node has no row itself.

    ``edges`` has ``node`` and ``partner`` columns. Pass a previous result as ``components`` to merge the edges into it.
    """
    edges = canonicalize_edges(
        edges
        if components is None
        else _follow_pointers(edges, components, "node", "partner")
    )
    while not edges.isEmpty():
        roots = _hook_to_min_neighbour(edges)
        components = (
            roots
            if components is None
            else materialize(
                _follow_pointers(components, roots, "component").unionByName(roots)
            )
        )
        edges = canonicalize_edges(_follow_pointers(edges, roots, "node", "partner"))
    return edges.toDF("node", "component") if components is None else components
