import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epitally.operators.cleaning import blank_to_null, replace_non_finite
from epitally.operators.components import connected_components
from epitally.operators.correlation import (
    correlations_with_categories,
    correlations_with_target,
    pairwise_correlations,
)
from epitally.operators.dedupe import dedupe_by_max
from epitally.operators.joins import fill_nulls_from_row
from epitally.operators.reshape import collect_categories
from epitally.operators.selection import (
    head_tail,
    split_at_boundaries,
    compute_batch_boundaries,
)
from epitally.operators.statistics import histogram
from epitally.operators.timeseries import TimeSeriesWindow
from epitally.plans.patients import transmission_clusters
from epitally.sources.tables import read_table
from tests.support import assert_same_rows, at, day, create_dataframe

COUNT_STRATEGY = st.none() | st.integers(0, 3)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), COUNT_STRATEGY, COUNT_STRATEGY, COUNT_STRATEGY),
        min_size=20,
        max_size=50,
    )
)
def test_dedupe_by_max_keeps_first_non_null_value_in_rank_order(spark, rows):
    reports_pdf = pd.DataFrame(rows, columns=["key", "a", "b", "c"], dtype="Int64")
    expected = (
        reports_pdf.sort_values(["a", "b", "c"], ascending=False)
        .groupby("key")
        .first()
        .reset_index()
    )
    result = dedupe_by_max(
        create_dataframe(spark, "key int, a int, b int, c int", rows),
        ["key"],
        ["a", "b", "c"],
    )
    assert_same_rows(
        result, expected.astype(object).where(expected.notna(), None).values.tolist()
    )


def test_daily_change_methods_differ_on_date_gaps_and_decreases(spark):
    series_df = create_dataframe(
        spark,
        "day date, n bigint",
        [(day(1), 10), (day(2), 16), (day(3), 12), (day(5), 20)],
    )
    window = TimeSeriesWindow([], "day")
    changes = [
        window.change_from_zero("n"),
        window.change_if_known("n"),
        window.absolute_change("n"),
    ]
    assert_same_rows(
        series_df.select(changes), [(10, 0, 10), (6, 6, 6), (-4, -4, 4), (20, 0, 8)]
    )


@pytest.mark.parametrize(
    "values", [[5, 5], [-3, 0, 1, 7, 7], list(range(0, 31, 3)), [-(2**62), 0, 2**62]]
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(np.array(values, dtype=float))
    expected = list(
        zip(range(1, 11), edges[:-1].tolist(), edges[1:].tolist(), counts.tolist())
    )
    assert_same_rows(
        histogram(
            create_dataframe(spark, "x bigint", [(x,) for x in [*values, None]]), "x"
        ),
        expected,
    )


def test_correlations_match_pandas(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.normal(size=(500, 3)), columns=["a", "b", "gappy"])
    pdf["far"] = 1e6 + pdf.a + pdf.b
    pdf.loc[rng.random(500) < 0.4, "gappy"] = np.nan
    pdf["constant_beside_gappy"] = np.where(pdf.gappy.isna(), pdf.b, 0.1)
    pdf["absent"] = np.nan
    result = pairwise_correlations(
        spark.createDataFrame(pdf).repartition(7), {name: F.col(name) for name in pdf}
    )
    expected = [
        (
            left_col,
            right_col,
            int((pdf[left_col] + pdf[right_col]).count()),
            None if math.isnan(value) else value,
        )
        for (left_col, right_col), value in pdf.corr().stack(future_stack=True).items()
    ]
    assert_same_rows(result.drop("abs_correlation"), expected, tolerance=1e-7)


def compute_reference_components(nodes, edges):
    neighbours = {node: set() for node in nodes}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_by_node = {}
    for start in sorted(nodes):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component_by_node:
                component_by_node[node] = start
                frontier.extend(neighbours[node])
    sizes = Counter(component_by_node.values())
    return [
        (node, component, sizes[component])
        for node, component in component_by_node.items()
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(6_000)]
    star_edges = [(node, -1) for node in range(10_000, 14_000)]
    random_edges = [
        (2**62 + rng.randrange(3_000), 2**62 + rng.randrange(3_000))
        for _ in range(2_000)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, (-7, -7)]
    result = connected_components(
        create_dataframe(spark, "a bigint, b bigint", edges), edges_per_task=1_000
    )
    assert_same_rows(
        result,
        compute_reference_components({node for edge in edges for node in edge}, edges),
    )


def test_transmission_clusters_match_reference_components(spark, tables):
    cases = (
        read_table(spark, tables, "case_list")
        .dropna(subset=["case_id"])
        .select("case_id", "contracted")
        .collect()
    )
    case_id_by_ref = {f"P{case_id}": case_id for case_id, _ in cases}
    contact_refs = [
        (case_id, ref.strip(" "))
        for case_id, text in cases
        for ref in (text or "").split(",")
    ]
    edges = [
        (case_id, case_id_by_ref[ref])
        for case_id, ref in contact_refs
        if ref in case_id_by_ref
    ]
    assert_same_rows(
        transmission_clusters(spark, tables),
        compute_reference_components(case_id_by_ref.values(), edges),
    )


def test_fill_nulls_from_row_replaces_only_nulls(spark):
    df = create_dataframe(spark, "a int, b int", [(1, None), (None, None)])
    defaults_df = create_dataframe(spark, "a int, b int", [(8, None)])
    assert_same_rows(
        fill_nulls_from_row(df, defaults_df, ["a", "b"]), [(1, None), (8, None)]
    )
    assert_same_rows(fill_nulls_from_row(df, defaults_df.limit(0), ["a", "b"]), df)


def test_blank_and_non_finite_values_are_replaced(spark):
    df = create_dataframe(
        spark,
        "name string, x double",
        [("\t", math.inf), (" a", math.nan), ("", None), ("b", 1.5)],
    )
    cleaned_df = replace_non_finite(blank_to_null(df), ["x"], 0.0)
    assert_same_rows(cleaned_df, [(None, 0.0), (" a", 0.0), (None, 0.0), ("b", 1.5)])


def test_collect_categories_does_not_truncate_high_cardinality_column(spark):
    assert collect_categories(spark.range(20_000), "id") == list(range(20_000))


def test_correlations_with_hundreds_of_categories_match_pandas(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "a": rng.normal(size=2_000),
            "flat": 0.1,
            "phase": rng.integers(300, size=2_000),
        }
    )
    pdf["gappy"] = (pdf.a + pdf.phase).where(
        (rng.random(2_000) < 0.6) & (pdf.phase > 5)
    )
    one_hot_pdf = pd.get_dummies(pdf, columns=["phase"], dtype=float)
    pair_counts = one_hot_pdf.notna().astype(int).T @ one_hot_pdf.notna().astype(int)
    expected = [
        (*pair, int(count), None if math.isnan(value) else value)
        for (pair, value), count in zip(
            one_hot_pdf.corr().stack(future_stack=True).items(),
            pair_counts.to_numpy().ravel(),
        )
    ]
    args = (
        spark.createDataFrame(pdf),
        ["a", "flat", "gappy"],
        F.concat(F.lit("phase_"), "phase"),
    )
    assert_same_rows(
        correlations_with_categories(*args).drop("abs_correlation"),
        expected,
        tolerance=1e-7,
    )
    target_corr_df = correlations_with_target(*args, "gappy").drop("abs_correlation")
    assert_same_rows(
        target_corr_df, [row for row in expected if row[0] == "gappy"], tolerance=1e-7
    )


def test_head_and_tail_both_return_all_rows_when_limit_exceeds_row_count(spark):
    result = head_tail(create_dataframe(spark, "x int", [(None,), (4,)]), ["x"], 5)
    assert_same_rows(
        result, [("head", 1, 4), ("head", 2, None), ("tail", 1, 4), ("tail", 2, None)]
    )


@pytest.mark.parametrize(
    ("days", "sizes"),
    [
        ([1, 2, 3, 4], [2, 2]),
        ([1, 1, 1, 2], [3, 1]),
        ([1, 2, 2, 2], [1, 3]),
        ([1, 1], [2]),
        ([], [0]),
    ],
)
def test_split_at_boundaries_assigns_each_row_to_one_batch(spark, days, sizes):
    df = create_dataframe(
        spark, "arrived timestamp_ntz", [(at(day_number),) for day_number in days]
    )
    assert [
        batch_df.count()
        for batch_df in split_at_boundaries(
            df, "arrived", compute_batch_boundaries(df, "arrived", 2)
        )
    ] == sizes
