"""Test job results and side outputs against hand-computed values for small input tables."""

import json
import math

import pytest

from epitally.cli import jobs, main
from epitally.models.likelihood import fit_by_likelihood
from epitally.models.series import with_moments
from epitally.plans import (
    audits,
    countries,
    dashboard,
    dashboard_pages,
    patients,
    rankings,
    report_archive,
)
from epitally.streaming import feeds
from tests.odd_rows import feed, build_status_page, build_patient_record
from tests.support import assert_same_rows, at, day, create_dataframe, write_tables

FIGURES = [
    ("Alder", 10, 1, 0, 1),
    ("Alder", 16, None, 1, 2),
    ("Alder", 15, 4, 0, 2),
    ("Alder", 12, 4, 1, 3),
    ("Orissa", 0, 0, 0, 1),
    ("Odisha", 4, 0, 0, 2),
    ("India", 99, 9, 9, 2),
]
COUNTRY_FEED = json.dumps(
    {"US": [{"date": "2020-3-5", "confirmed": 10, "recovered": 0, "deaths": 0}]}
)

MAIN_PAGE = {
    "affected_region_count": [(2,)],
    "confirmed_by_day": [(day(1), 10), (day(2), 20), (day(3), 12)],
    "new_case_share_by_day": [(day(1), 1.0), (day(2), 0.5), (day(3), -1 / 3)],
    "days_with_new_cases": [(day(1), 10), (day(2), 10)],
    "new_case_change": [(day(1), 10, 10, 1.0, 1), (day(2), 10, 20, 0.5, 2)],
    "recovery_change": [(day(1), 1, 1, 1.0, 1), (day(2), 3, 4, 0.75, 2)],
    "region_day_totals": [
        (day(1), "Alder", 10, 1, 0),
        (day(2), "Alder", 16, 4, 1),
        (day(3), "Alder", 12, 4, 1),
        (day(1), "Odisha", 0, 0, 0),
        (day(2), "Odisha", 4, 0, 0),
    ],
}
MAIN_PAGE["bubble_series"] = [row[:3] for row in MAIN_PAGE["region_day_totals"]]


def reports(daily_counts):
    return [
        (row_id, 1, *values, day(day_number), at(day_number))
        for row_id, (*values, day_number) in enumerate(daily_counts)
    ]


def test_main_page_panels_match_for_raw_and_published_inputs(spark, tmp_path):
    raw_data_dir = write_tables(tmp_path / "all", daily_reports=reports(FIGURES))
    scraped_data_dir = write_tables(
        tmp_path / "scraped",
        daily_reports=reports(row for row in FIGURES if row[-1] < 3),
        status_pages=[(1, 1, "u", at(3), build_status_page((1, "Alder", 12, 4, 1)))],
    )
    published_rows = dashboard_pages.dashboard_from_published(
        spark, scraped_data_dir
    ).collect()
    for name, expected in MAIN_PAGE.items():
        panel_df = jobs()[name](spark, raw_data_dir)
        assert_same_rows(panel_df, expected)
        assert_same_rows(
            [
                [row[c] for c in panel_df.columns]
                for row in published_rows
                if row.panel == name
            ],
            expected,
        )


def test_bubble_series_publishes_monthly_tables_and_backup(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", daily_reports=reports([*FIGURES, ("Alder", 20, 0, 0, 40)])
    )
    dashboard.bubble_series(spark, data_dir, str(tmp_path))
    row_counts = {
        path.name: spark.read.parquet(str(path)).count()
        for path in (tmp_path / "monthly_tables").iterdir()
    }
    assert row_counts == {
        "regions_2020_03": 5,
        "regions_2020_04": 1,
        "backup_regions": 6,
    }


def test_date_range_and_state_filters_apply_to_all_panels(spark, tmp_path):
    base_case = {
        "case_id": 1,
        "diagnosed_date": "2/3/2020",
        "gender": "F",
        "notes": "-",
        "detected_state": "Alder",
    }
    data_dir = write_tables(
        tmp_path / "tables",
        daily_reports=reports(FIGURES),
        test_reports=[
            ("Alder", "01-03-20", 5),
            ("Alder", "02-03-20", 12),
            ("Odisha", "02-03-20", 3),
        ],
        case_list=[base_case | {"age": age} for age in ("31", "28-35", "39", "?")]
        + [base_case | {"detected_state": "B"}],
        case_feeds=[
            (
                1,
                at(9),
                feed(
                    build_patient_record("1", "Recovered", dateannounced="2/3/2020"),
                    build_patient_record("2", "Recovered"),
                ),
            )
        ],
    )
    options = "--first-day 2020-03-02 --last-day 2020-03-02 --states Alder".split()
    main(
        [
            "dashboard_drilldown",
            "--data-dir",
            data_dir,
            "--save-in",
            str(tmp_path),
            *options,
        ]
    )
    expected = [
        ("cases", day(2), 16, 6, 3, 1),
        ("tests", day(2), 7),
        ("age_gender", 30, "Female", 3, 0.75),
        ("age_gender", -1, "Female", 1, 0.25),
        ("transmission", "Not Available", 1, 1.0),
    ]
    rows = spark.read.parquet(str(tmp_path / "dashboard_drilldown")).collect()
    assert_same_rows(
        [[x for x in row if x is not None] for row in rows],
        expected + [("Alder", *row) for row in expected],
    )


def test_negative_count_takes_precedence_over_null(spark, tmp_path):
    daily_counts = [
        ("Alder", -5, 0, 0, 1),
        ("Alder", None, 0, 0, 1),
        ("Birch", None, 0, 0, 1),
    ]
    data_dir = write_tables(tmp_path, daily_reports=reports(daily_counts))
    assert_same_rows(
        dashboard.compare_regions(spark, data_dir, ["Alder", "Birch", "Cedar"]),
        [(day(1), -5, 0, None)],
    )
    official_counts_df = audits.case_list_vs_reports(spark, data_dir).select(
        "region", "confirmed"
    )
    assert_same_rows(official_counts_df, [("Alder", -5), ("Birch", 0)])


def test_outbreak_rankings_align_on_days_since_first_case(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        daily_reports=reports(FIGURES),
        country_feeds=[(1, at(9), COUNTRY_FEED)],
    )
    expected = [
        ("region", "Alder", 0, day(1), 10, 2, 0, 1, 0),
        ("country", "United States", 0, day(5), 10, 2, 0, 1, 0),
        ("region", "Odisha", 0, day(2), 4, 2, 1, 1, 1),
        ("region", "Alder", 1, day(2), 16, 1, 0, 0, 0),
        ("region", "Alder", 2, day(3), 12, 1, 0, 0, 0),
    ]
    assert_same_rows(rankings.rank_outbreaks_by_age(spark, data_dir), expected)


def test_recurring_status_starts_new_history_interval(spark, tmp_path):
    status_updates = [
        (at(1), "A"),
        (at(2, 1), "A"),
        (at(2, 2), "C"),
        (at(2, 2), "B"),
        (at(2, 3), "A"),
        (at(3), "A"),
    ]
    feed_rows = [
        (feed_id, fetched_at, feed(build_patient_record("7", status)))
        for feed_id, (fetched_at, status) in enumerate(status_updates)
    ]
    history_df = patients.patient_status_history(
        spark, write_tables(tmp_path, case_feeds=feed_rows)
    )
    expected = [
        (1, "A", at(1), at(2, 2)),
        (2, "B", at(2, 2), at(2, 3)),
        (3, "A", at(2, 3), None),
    ]
    assert_same_rows(history_df.drop("patientnumber", "statuschangedate"), expected)


def test_split_daily_metrics_variants_differ_after_date_gap(spark, tmp_path):
    lines = ["State/UT,Confirmed_IN,Confirmed_FN,Recovered,Death,report_date"]
    lines += [
        "Alder,2,1,0,0,2020-03-01",
        "Alder,4,1,0,0,2020-03-02",
        "Alder,8,1,0,0,2020-03-04",
    ]
    data_dir = write_tables(
        tmp_path, report_files=[(1, 1, "a.csv", at(5), "\n".join(lines))]
    )
    zero_baseline_job = report_archive.split_daily_metrics
    zero_delta_job = report_archive.split_daily_metrics_zero_delta
    assert_same_rows(
        zero_baseline_job(spark, data_dir).select("confirmed", "new_cases"),
        [(3, 3), (5, 2), (9, 9)],
    )
    assert_same_rows(
        zero_delta_job(spark, data_dir).select("confirmed", "new_cases"),
        [(3, 0), (5, 2), (9, 0)],
    )


@pytest.mark.parametrize(
    ("job", "table", "side_table"),
    [
        (countries.country_daily_metrics, "country_feeds", "rejected_country_records"),
        (feeds.stream_country_metrics, "country_feeds", "rejected_country_log"),
        (patients.clean_case_feed, "case_feeds", "rejected_case_payloads"),
        (feeds.stream_patient_status_counts, "case_feeds", "rejected_case_log"),
    ],
)
def test_json_payload_with_trailing_text_is_rejected(
    spark, tmp_path, job, table, side_table
):
    valid_json = (
        COUNTRY_FEED
        if table == "country_feeds"
        else feed(build_patient_record("1", "Recovered"))
    )
    # These malformed payloads are synthetic test data.
    malformed_payloads = [
        valid_json + suffix
        for suffix in (
            valid_json,
            "}",
            " oops }",
            "," + valid_json,
            ',"x":{}',
            "]",
            '],"seal":1}',
        )
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        **{table: [(n, at(1), payload) for n, payload in enumerate(malformed_payloads)]}
    )
    assert job(spark, data_dir, str(tmp_path)).collect() == []
    rejected_df = spark.read.parquet(str(tmp_path / side_table)).select(
        "text", "reason"
    )
    assert_same_rows(
        rejected_df, [(payload, "unreadable payload") for payload in malformed_payloads]
    )


def test_density_curves_accept_custom_points_and_parameters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        daily_reports=reports([("Alder", 1, 0, 0, 1), ("Alder", 3, 0, 0, 2)]),
    )
    options = "--points 2 --skew 2 --loc 2 --scale 1".split()
    main(
        [
            "pearson3_density_curves",
            "--data-dir",
            data_dir,
            "--save-in",
            str(tmp_path),
            *options,
        ]
    )
    # The fitted curve is a normal distribution with mean 2; the given parameters define an exponential starting at 1.
    expected = [
        ("fitted", 2, (2 * math.pi) ** -0.5),
        ("given", 1, 0.0),
        ("given", 3, math.exp(-2)),
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "pearson3_density_curves")).drop("region"),
        expected,
    )


def test_moments_are_numerically_stable_for_large_counts(spark):
    row = with_moments(
        create_dataframe(
            spark, "values array<bigint>", [([10**15 + n for n in range(30)],)]
        )
    ).first()
    assert (row.mean, row.skew) == (10**15 + 14.5, 0)


def test_fit_without_likelihood_maximum_is_flagged(spark):
    peaked_sample = [1, 3, 4, 4, 5, 5, 5, 6, 6, 7, 8, 9, 12]
    long_tail_sample = [0, 0, 0, 0, 1, 2, 9, 50]
    fits_df = fit_by_likelihood(
        create_dataframe(
            spark,
            "id int, values array<bigint>",
            [(1, peaked_sample), (2, long_tail_sample)],
        )
    )
    assert_same_rows(
        fits_df.filter("family = 'gamma'").select("id", "at_gap_limit"),
        [(1, False), (2, True)],
    )
