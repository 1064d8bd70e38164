"""Test job outputs, run summaries, idempotency and failure handling."""

import logging
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from epitally.cli import main
from epitally.plans import lockdown, patients, regional, runs
from epitally.plans.report_archive import archive_to_daily_metrics
from epitally.sources.tables import RAW_TABLES
from tests.odd_rows import CASE_FEEDS, DAILY_REPORTS, TEST_REPORTS
from tests.support import (
    create_arrow_table,
    assert_meets_specification,
    assert_same_rows,
    at,
    day,
    create_dataframe,
    collect_rows,
    run_reference_query,
    write_tables,
)


def test_published_panel_has_declared_types(spark, tables, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "epitally"):
        panel_df = regional.regional_daily_metrics(spark, tables, str(tmp_path))
    dtypes = dict(spark.read.parquet(str(tmp_path / "regions")).dtypes)
    assert (dtypes["recovery_rate"], dtypes["death_rate"]) == ("float", "float")
    assert dtypes["location"] == "struct<lat:double,lon:double>"
    assert f"Published {panel_df.count()} rows" in caplog.text


def test_archive_metrics_match_metrics_from_parsed_reports(spark, tables):
    reports = run_reference_query(tables, "load_report_archive")
    panel_df = archive_to_daily_metrics(spark, tables)
    assert_meets_specification(
        panel_df, tables, "regional_daily_metrics", daily_reports=reports
    )


def test_late_report_upsert_is_idempotent_and_matches_full_refresh(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", daily_reports=DAILY_REPORTS)
    out_dir = str(tmp_path / "out")
    changes = collect_rows(regional.upsert_late_reports(spark, data_dir, out_dir))
    assert changes
    assert_same_rows(regional.upsert_late_reports(spark, data_dir, out_dir), changes)
    regional.regional_daily_metrics(spark, data_dir, out_dir)
    assert_same_rows(
        regional.daily_panel_table(spark, out_dir).read(),
        spark.read.parquet(f"{out_dir}/regions"),
    )


def test_patient_merge_handles_out_of_order_and_replayed_feeds(spark, tmp_path):
    data_dir = write_tables(tmp_path / "tables", case_feeds=CASE_FEEDS)
    out_dir = str(tmp_path / "out")
    for run, feeds in enumerate([CASE_FEEDS[2:3], CASE_FEEDS[:2], CASE_FEEDS]):
        table = patients.merge_patient_feeds(
            create_dataframe(spark, RAW_TABLES["case_feeds"], feeds), out_dir, str(run)
        )
    current_df = table.read().select(*patients.FEED_FIELDS, "feed_id", "first_seen")
    assert_meets_specification(current_df, data_dir, "upsert_current_patients")
    reason_counts_df = (
        spark.read.parquet(f"{out_dir}/unmerged_case_input").groupBy("reason").count()
    )
    assert_same_rows(
        reason_counts_df, [("no patient number", 1), ("unreadable payload", 2)]
    )


def test_patient_archive_overwrites_only_refetched_partitions(spark, tmp_path):
    for name, feeds in {"first": CASE_FEEDS[:3], "second": CASE_FEEDS[1:2]}.items():
        patients.clean_case_feed(
            spark, write_tables(tmp_path / name, case_feeds=feeds), str(tmp_path)
        )
    archive_df = spark.read.csv(
        str(tmp_path / "patient_archive"), header=True, multiLine=True, escape='"'
    )
    assert_same_rows(
        archive_df.groupBy("fetch_date").count(), [(day(2), 3), (day(95), 1)]
    )


def test_case_list_with_missing_column_raises(spark, tmp_path):
    pq.write_table(
        create_arrow_table(RAW_TABLES["case_list"], []).drop_columns("source_2"),
        tmp_path / "case_list.parquet",
    )
    with pytest.raises(ValueError, match="source_2"):
        patients.clean_case_export(spark, str(tmp_path))


@pytest.mark.parametrize(("donor_reports", "beds"), [(1, None), (2, 30.0)])
def test_imputation_requires_two_reports_from_donor_region(
    spark, tmp_path, donor_reports, beds
):
    donor = "Jammu and Kashmir"
    regions = ["Alder"] + [donor] * donor_reports
    data_dir = write_tables(
        tmp_path,
        daily_reports=[
            (i, 1, region, 1, 0, 0, day(1), at(1)) for i, region in enumerate(regions)
        ],
        tourism_raw=[(1, donor, 1, 1, 1, 1)],
        hospitals=[(1, 1, "1", "Jammu & Kashmir", "10", "20", "30"), (2, 1), (3, 1)],
    )
    assert (
        lockdown.enriched_panel(spark, data_dir)
        .filter("region = 'Alder'")
        .first()
        .public_beds
        == beds
    )


def test_published_feature_matrix_has_one_column_per_phase(spark, tables, tmp_path):
    lockdown.feature_matrix(spark, tables, str(tmp_path))
    rows = pq.read_table(tmp_path / "feature_matrix").to_pylist()
    phases = sorted({row["lockdown_type"] for row in rows})
    assert {"Local", "local", "St. `Ivy`", ""} <= set(phases)
    assert all(
        [row[f"LockdowType_{phase}"] for phase in phases] == row["phase_flags"]
        for row in rows
    )


def test_daily_run_summarizes_tables_and_is_idempotent(spark, tables, tmp_path):
    first_run, second_run = [
        collect_rows(runs.daily_run_all(spark, tables, str(tmp_path))) for _ in range(2)
    ]
    dates = {
        "countries": run_reference_query(tables, "country_daily_metrics")[
            "report_date"
        ],
        "patients": run_reference_query(tables, "clean_case_feed")["dateannounced"],
        "tests": run_reference_query(tables, "testing_series")["test_date"],
        "regions": pq.read_table(tmp_path / "regions")["report_date"],
    }
    expected = [
        (dataset, step, len(column), pc.min(column).as_py(), pc.max(column).as_py())
        for step, (dataset, column) in enumerate(dates.items(), start=1)
    ]
    assert_same_rows(first_run, expected)
    assert_same_rows(second_run, expected)
    assert (
        pq.read_table(tmp_path / "undated_tests").num_rows == dates["tests"].null_count
    )


def test_daily_run_reports_failure_and_runs_remaining_jobs(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", daily_reports=DAILY_REPORTS, test_reports=TEST_REPORTS
    )
    # Simulate a corrupt input table.
    Path(data_dir, "country_feeds.parquet").write_text("not a Parquet file")
    with pytest.raises(ExceptionGroup, match="not refreshed: countries"):
        runs.daily_run_all(spark, data_dir, str(tmp_path))
    assert pq.read_table(tmp_path / "tests").num_rows == len(TEST_REPORTS)
    assert pq.read_table(tmp_path / "regions").num_rows > 0


def test_analysis_run_writes_nine_tables(spark, tables, tmp_path):
    row_counts = dict(
        collect_rows(runs.lockdown_analysis_run(spark, tables, str(tmp_path)))
    )
    points = run_reference_query(tables, "growth_features").select(
        ["region", "day_of_case"]
    )
    assert row_counts.pop("lowess_trend") == len(set(collect_rows(points)))
    assert row_counts.pop("national_distribution_ranking") == 11
    assert len(row_counts) == 7
    for name, row_count in row_counts.items():
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.count() == row_count
        assert_meets_specification(output_df, tables, name)


def test_cli_passes_typed_options(spark, tables, tmp_path):
    main(
        [
            "recovery_change",
            "--data-dir",
            tables,
            "--as-of",
            "2020-04-01",
            "--save-in",
            str(tmp_path),
        ]
    )
    assert pc.max(
        pq.read_table(tmp_path / "recovery_change")["report_date"]
    ).as_py() <= day(32)
    main(
        [
            "compare_regions",
            "--data-dir",
            tables,
            "--regions",
            "Alder",
            "Two values",
            "--save-in",
            str(tmp_path),
        ]
    )
    assert pq.read_table(tmp_path / "compare_regions").column_names == [
        "report_date",
        "alder",
        "two_values",
    ]
