"""Compare each job expressible in SQL with its SQL specification, run in DuckDB on the same input tables."""

import pytest

from epitally.cli import jobs
from epitally.specifications import list_specifications
from tests.support import assert_meets_specification, write_tables

JOBS = jobs()

ON_EMPTY_TABLES = """affected_region_count bubble_series correlation_matrix describe_growth_features mean_growth
    new_case_histogram profile_case_columns stream_refresh_metrics upsert_current_patients""".split()


@pytest.mark.parametrize("name", sorted(JOBS.keys() & list_specifications()))
def test_job_output_matches_sql_specification(spark, tables, name):
    assert_meets_specification(JOBS[name](spark, tables), tables, name)


@pytest.mark.parametrize(
    "name",
    ["cluster_regions", "national_distribution_ranking", "transmission_clusters"],
)
def test_job_returns_no_rows_for_empty_input(spark, tmp_path, name):
    assert JOBS[name](spark, write_tables(tmp_path)).collect() == []
