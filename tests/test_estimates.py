"""Test sketch-based estimates and sampling against exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from epitally.operators.selection import sample_rows
from epitally.plans import estimates
from epitally.plans.exploration import sample_reports
from tests.support import (
    assert_same_rows,
    day,
    collect_rows,
    run_reference_query,
    write_tables,
)


@pytest.fixture(scope="module")
def many_regions(tmp_path_factory):
    """Write tables whose region and district cardinality is far too high for the sketches to be exact."""
    rng = np.random.default_rng(2)
    reports = [
        {
            "region": f"R{region}",
            "report_date": day(day_index),
            "confirmed": int(rng.pareto(1) * 10),
        }
        for day_index, size in enumerate([1, 40, 5_000, 60_000], start=1)
        for region in rng.integers(0, 2 * size, size)
    ]
    ids = rng.zipf(1.2, 60_000).tolist()
    cases = [
        {
            "detected_state": f"S{n % 3}",
            "detected_district": None if n == 2 else f"D{n // 3}",
        }
        for n in ids
    ]
    edge_rows = [
        {"region": "India", "report_date": day(9), "confirmed": 1},
        {"region": "R1", "report_date": day(1)},
        {},
    ]
    return (
        write_tables(
            tmp_path_factory.mktemp("many"),
            daily_reports=reports + edge_rows,
            case_list=cases,
        ),
        cases,
    )


def test_approx_region_counts_are_within_tolerance(spark, many_regions):
    data_dir = many_regions[0]
    regions_by_date = defaultdict(set)
    seen_regions = set()
    for report in run_reference_query(data_dir, "panel_reports").to_pylist():
        if report["confirmed"]:
            regions_by_date[report["report_date"]].add(report["region"])
    rows = sorted(collect_rows(estimates.approx_affected_regions(spark, data_dir)))
    assert [row[0] for row in rows] == sorted(regions_by_date)
    for report_date, *estimated in rows:
        seen_regions |= regions_by_date[report_date]
        assert estimated == pytest.approx(
            [len(regions_by_date[report_date]), len(seen_regions)], rel=0.03
        )


def test_approx_deciles_have_bounded_rank_error(spark, many_regions):
    reports = (
        run_reference_query(many_regions[0], "named_reports")
        .to_pandas()
        .dropna(subset="confirmed")
    )
    rows = collect_rows(estimates.approx_decile_cutoffs(spark, many_regions[0]))
    assert len(rows) == 11 * reports.report_date.nunique()
    for report_date, percentile, count, cutoff in rows:
        values = reports.confirmed[reports.report_date == report_date].to_numpy()
        assert count == len(values) and cutoff in values
        assert (values < cutoff).sum() <= (percentile + 0.2) * count / 100 + 1
        assert (values <= cutoff).sum() >= (percentile - 0.2) * count / 100 - 1
        assert cutoff == {0: values.min(), 100: values.max()}.get(percentile, cutoff)


def test_finds_all_frequent_districts(spark, many_regions):
    data_dir, cases = many_regions
    counts = Counter(
        tuple(case.values()) for case in cases if case["detected_district"]
    )
    total = counts.total()
    expected = [
        (*district_key, count, total)
        for district_key, count in counts.items()
        if 1_000 * count >= total
    ]
    assert_same_rows(estimates.approx_frequent_districts(spark, data_dir), expected)


def test_sampled_reports_match_growth_features(spark, tables):
    sample_df = sample_reports(spark, tables)
    rows = collect_rows(sample_df)
    assert len(set(rows)) == len(rows) == 20
    assert set(rows) <= set(
        collect_rows(
            run_reference_query(tables, "growth_features").select(sample_df.columns)
        )
    )


def test_sample_depends_on_seed_not_partitioning(spark):
    def collect_sample(num_partitions, seed):
        return set(
            collect_rows(
                sample_rows(
                    spark.range(1_000).repartition(num_partitions), "id", 20, seed
                )
            )
        )

    assert (
        collect_sample(2, seed=1)
        == collect_sample(9, seed=1)
        != collect_sample(2, seed=2)
    )
    assert sample_rows(spark.range(3), "id", 20, seed=1).count() == 3
