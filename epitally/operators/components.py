"""Connected components by iterative graph contraction.

In each iteration, every task contracts its edges into local components. A node shared by several tasks links their
local roots, and those links form the next, much smaller graph. The graph is partitioned by edge, so neither a
high-degree node nor a giant component has to fit in one task. Roots are chosen at random, so long chains shrink
geometrically.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.operators.joins import skew_aware_lookup_join
from epitally.session import parallelism
from epitally.storage import materialize
from epitally.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

EDGES_PER_TASK = 1_000_000
BATCHES_PER_CHUNK = 200


def _find_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node ID in each node's component, for nodes numbered from 0."""
    parent = np.arange(num_nodes)
    while src.size:
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return parent


def _contract_edges(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        endpoints = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        random_ids = np.random.default_rng(seed).permutation(len(nodes))
        root_ids = _find_roots(
            *random_ids[node_indices.reshape(endpoints.shape)], len(nodes)
        )[random_ids]
        yield pa.record_batch(
            [nodes, nodes[np.argsort(random_ids)[root_ids]]], names=["node", "root"]
        )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of an undirected graph whose edges are distinct pairs of non-null bigints.

    Returns each ``node`` that has an edge, its ``component`` (the smallest node ID in it) and the component ``size``.
    """
    edges_df = edges_df.toDF("first", "second").repartition(
        parallelism(edges_df.sparkSession), "first", "second"
    )
    roots, label_dfs = F.col("roots"), []
    while True:
        local_roots_df = edges_df.mapInArrow(
            partial(_contract_edges, seed=len(label_dfs)), "node bigint, root bigint"
        )
        # A node has one root per edge chunk it appears in, so this set stays small even for high-degree nodes.
        node_roots_df = materialize(
            local_roots_df.groupBy("node").agg(
                F.sort_array(F.collect_set("root")).alias("roots")
            )
        )
        label_dfs.append(node_roots_df.select("node", roots[0].alias("label")))
        root_edges_df = node_roots_df.select(
            roots[0].alias("first"),
            F.explode(F.slice(roots, 2, F.size(roots))).alias("second"),
        )
        edge_count = root_edges_df.count()
        if not edge_count:
            break
        edges_df = root_edges_df.distinct().repartitionByRange(
            math.ceil(edge_count / edges_per_task), "first", "second"
        )

    labels_df = label_dfs.pop()
    for previous_labels_df in reversed(label_dfs):
        merged_df = skew_aware_lookup_join(
            previous_labels_df, [labels_df.toDF("label", "merged")], ["label"]
        )
        labels_df = materialize(
            merged_df.select("node", F.coalesce("merged", "label").alias("label"))
        )
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_aware_lookup_join(labels_df, [components_df], ["label"]).drop("label")
