"""Skew-aware window aggregates: row numbers, running totals and lagged rows.

A plain window sends a whole group to one task. Here a hot group is split into contiguous slices by sort order. Each
slice is its own window partition, and state from preceding slices comes from a summary table with one row per slice.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from epitally.functions.columns import evaluate_once, nested_literal
from epitally.functions.numbers import zero_if_null
from epitally.operators.skew import SAMPLE_SEED, HotGroups, find_hot_groups

SAMPLED_ROWS_PER_SLICE = 32


@dataclass(frozen=True)
class Descending:
    """Marks an integer column of a sort order as descending. Nulls come last in both directions."""

    name: str


Order = Sequence[str | Descending]


def _column_name(key: str | Descending) -> str:
    return key.name if isinstance(key, Descending) else key


def sort_columns(order: Order) -> list[Column]:
    """Convert ``order`` to sort expressions for ``orderBy``."""
    return [
        (
            F.desc_nulls_last(key.name)
            if isinstance(key, Descending)
            else F.asc_nulls_last(key)
        )
        for key in order
    ]


def _sort_key(order: Order) -> Column:
    """Build a struct sort key whose natural ordering matches ``order``."""
    fields = []
    for key in order:
        value = F.bitwise_not(key.name) if isinstance(key, Descending) else F.col(key)
        fields += [value.isNull(), value]
    return F.struct(*[field.alias(f"k{index}") for index, field in enumerate(fields)])


@dataclass(frozen=True)
class RunningAggregate:
    """An order-dependent aggregate, decomposed so that it can be computed per slice and then merged."""

    within_slice: Callable[[WindowSpec], Column]
    summarize_slice: Callable[[Column], Column]
    fold_summaries: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


def _so_far(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def position() -> RunningAggregate:
    """Return the 1-based row number within the group, as a bigint."""
    return RunningAggregate(
        within_slice=lambda window: F.row_number().over(window).cast("bigint"),
        summarize_slice=lambda _: F.count("*"),
        fold_summaries=F.sum,
        combine=lambda current, preceding: current + zero_if_null(preceding),
    )


def running_total(column: str) -> RunningAggregate:
    """Return the sum of a column up to and including the current row; nulls count as 0."""
    return RunningAggregate(
        within_slice=lambda window: F.sum(zero_if_null(column)).over(_so_far(window)),
        summarize_slice=lambda _: F.sum(column),
        fold_summaries=F.sum,
        combine=lambda current, preceding: current + zero_if_null(preceding),
    )


def running_minimum(column: str) -> RunningAggregate:
    """Return the minimum of a column up to and including the current row."""
    return RunningAggregate(
        within_slice=lambda window: F.min(column).over(_so_far(window)),
        summarize_slice=lambda _: F.min(column),
        fold_summaries=F.min,
        combine=F.least,
    )


def previous_row(*columns: str) -> RunningAggregate:
    """Return a struct of ``columns`` from the previous row; null for a group's first row."""
    return RunningAggregate(
        within_slice=lambda window: F.lag(F.struct(*columns)).over(window),
        summarize_slice=lambda sort_key: F.max_by(F.struct(*columns), sort_key),
        fold_summaries=F.last,
        combine=F.coalesce,
    )


def _sample_slice_boundaries(
    df: DataFrame, hot_groups: HotGroups, order: Order
) -> list[dict]:
    """Sample the sorted boundary values that split the hot groups into slices of roughly equal size."""
    sampled = (
        df.filter(hot_groups.contains_row())
        .select(*map(_column_name, order))
        .sample(
            min(SAMPLED_ROWS_PER_SLICE / hot_groups.rows_per_part, 1.0), SAMPLE_SEED
        )
    )
    row_number = F.row_number().over(Window.orderBy(*sort_columns(order)))
    numbered = sampled.select(row_number.alias("place"), F.struct("*").alias("start"))
    boundaries = numbered.filter(F.col("place") % SAMPLED_ROWS_PER_SLICE == 0).select(
        "place", F.to_json("start")
    )
    return [json.loads(boundary) for _, boundary in sorted(boundaries.collect())]


def _is_at_or_after(boundary: Column, order: Order) -> Column:
    """Return whether a row sorts at or after the values in the ``boundary`` struct."""
    condition = F.lit(True)
    for key in reversed(order):
        value = F.col(_column_name(key))
        bound = boundary[_column_name(key)]
        is_after = F.coalesce(
            value < bound if isinstance(key, Descending) else value > bound,
            value.isNull(),
        )
        condition = F.when(value.eqNullSafe(bound), condition).otherwise(is_after)
    return condition


def _with_slice_id(df: DataFrame, hot_groups: HotGroups, order: Order) -> DataFrame:
    """Add ``_slice``, the number of slice boundaries at or before the row, using binary search.

    Each search step gets a literal array of only its candidate midpoints, so each boundary appears once in the plan.
    Without ``evaluate_once``, the optimizer would inline the steps, taking time exponential in their number.
    """
    df = df.withColumns({"_group": hot_groups.group_hash(), "_slice": F.lit(0)})
    order = ["_group", *order]
    boundaries = _sample_slice_boundaries(df, hot_groups, order)
    array_type = ArrayType(df.select(*map(_column_name, order)).schema)
    next_slice_id = 2 * F.col("_slice") + _is_at_or_after(F.col("_middle"), order).cast(
        "int"
    )
    for level in reversed(range(len(boundaries).bit_length())):
        midpoints = nested_literal(
            boundaries[2**level - 1 :: 2 ** (level + 1)], array_type
        )
        df = df.withColumn(
            "_middle", evaluate_once(F.get(midpoints, "_slice"))
        ).withColumn("_slice", next_slice_id)
    return df.drop("_group", "_middle")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    hot_groups: HotGroups | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates partitioned by ``keys``, or over the whole DataFrame if ``keys`` is empty.

    ``order`` must be unique within each group. ``df`` is read more than once, so materialize it first if it is
    expensive to compute. Pass ``hot_groups``, if already known, to skip skew detection.
    """
    hot_groups = find_hot_groups(df, keys) if hot_groups is None else hot_groups
    if not hot_groups:
        window = Window.partitionBy(*keys).orderBy(*sort_columns(order))
        return df.withColumns(
            {name: agg.within_slice(window) for name, agg in columns.items()}
        )

    sliced = _with_slice_id(df, hot_groups, order)
    slice_id = F.struct(*keys, "_slice")
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = [
        agg.fold_summaries(name).over(preceding_slices).alias(name)
        for name, agg in columns.items()
    ]
    prefix_summaries = (
        sliced.filter(hot_groups.contains_row())
        .groupBy(*keys, "_slice")
        .agg(
            *[
                agg.summarize_slice(_sort_key(order)).alias(name)
                for name, agg in columns.items()
            ]
        )
        .select(slice_id.alias("_slice_id"), F.struct(*prefix_aggs).alias("_earlier"))
    )

    window = Window.partitionBy(*keys, "_slice").orderBy(*sort_columns(order))
    return (
        sliced.withColumns(
            {name: agg.within_slice(window) for name, agg in columns.items()}
        )
        .join(F.broadcast(prefix_summaries), slice_id == F.col("_slice_id"), "left")
        .withColumns(
            {
                name: agg.combine(F.col(name), F.col("_earlier")[name])
                for name, agg in columns.items()
            }
        )
        .drop("_slice", "_slice_id", "_earlier")
    )
