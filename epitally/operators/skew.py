"""Skew detection: find groups that are too large for one task.

One region, day or null key may hold a third of a table. Joins and windows call ``find_hot_groups`` first and split only
the groups it returns, so evenly distributed data keeps its plain plan. Detection affects the plan, never the result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import nested_literal
from epitally.session import parallelism

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 7
PARTS_PER_TASK = 8
MIN_HOT_ROWS = 2_000
MAX_PARTS = 65_536


@dataclass(frozen=True)
class HotGroups:
    """The skewed groups of a table, mapping each group's key hash to the number of parts to split it into.

    There are at most ``MAX_PARTS`` parts in total, so the mapping and any table with one row per part can be broadcast.
    """

    keys: Sequence[str]
    parts_by_hash: dict[int, int]
    rows_per_part: float

    def __bool__(self) -> bool:
        return bool(self.parts_by_hash)

    def group_hash(self) -> Column:
        """Return the hash of a row's grouping keys."""
        return _group_hash(self.keys)

    def contains_row(self) -> Column:
        """Return whether a row belongs to a hot group."""
        return self.group_hash().isin(list(self.parts_by_hash))

    def parts(self) -> Column:
        """Return the number of parts for a row's group; 1 for groups that are not hot."""
        lookup = F.map_from_arrays(
            nested_literal(list(self.parts_by_hash), "array<bigint>"),
            nested_literal(list(self.parts_by_hash.values()), "array<int>"),
        )
        return F.when(self.contains_row(), lookup[self.group_hash()]).otherwise(1)


def _group_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups:
    """Estimate which groups would overload a task, in one pass over the key columns. No keys means one group."""
    max_parts = min(PARTS_PER_TASK * parallelism(df.sparkSession), MAX_PARTS)
    largest_groups = (
        df.select(_group_hash(keys).alias("group_hash"))
        .sample(SAMPLE_FRACTION, SAMPLE_SEED)
        .rollup("group_hash")
        .agg((F.count("*") / SAMPLE_FRACTION).alias("rows"))
        .filter(F.col("rows") >= MIN_HOT_ROWS)
        .orderBy(F.desc("rows"))
        .limit(max_parts // 2 + 1)
    )
    # Aggregate on an executor: collecting a top-k directly would send the top k of every partition to the driver.
    rows_by_hash = dict(largest_groups.agg(F.collect_list(F.struct("*"))).first()[0])
    rows_per_part = rows_by_hash.pop(None, 0) / max_parts
    threshold = max(2 * rows_per_part, MIN_HOT_ROWS)
    parts_by_hash = {
        group: int(size / rows_per_part)
        for group, size in rows_by_hash.items()
        if size >= threshold
    }
    return HotGroups(tuple(keys), parts_by_hash, rows_per_part)


def repartition_for_parsing(
    df: DataFrame, id_column: str, num_batches: int = 1
) -> DataFrame:
    """Repartition input that is expensive to parse so that each of its ``num_batches`` batches uses every core.

    Input that already has enough partitions is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= cores * num_batches
        else df.repartition(cores, id_column)
    )
