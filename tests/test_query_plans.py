"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from epitally.plans import (
    audits,
    countries,
    dashboard,
    distributions,
    exploration,
    lockdown,
    patients,
    regional,
)
from epitally.sources.report_files import parse_report_files
from epitally.sources.status_pages import CURRENT_LAYOUT, parse_status_pages
from epitally.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_dashboard_series_prunes_unused_columns(spark, tables, plan_of):
    plan = plan_of(dashboard.confirmed_by_day(spark, tables))
    assert "ReadSchema: struct<region:string,confirmed:bigint,report_date:date>" in plan
    assert "Not(EqualTo(region,India))" in plan
    assert not count_plan_nodes(plan, "Sort")


def test_trailing_period_filter_is_pushed_down(spark, tables, plan_of):
    assert "GreaterThanOrEqual(report_date,2020-04-14)" in plan_of(
        dashboard.trailing_period_map(spark, tables)
    )


def test_daily_changes_use_one_aggregation_and_one_window(spark, tables, plan_of):
    plan = plan_of(
        regional.with_daily_changes(
            regional.daily_counts(read_table(spark, tables, "daily_reports"))
        )
    )
    assert (count_plan_nodes(plan, "Exchange"), count_plan_nodes(plan, "Window")) == (
        2,
        1,
    )
    assert "partial_max" in plan


def test_weekly_and_daily_changes_share_one_sort(spark, tables, plan_of):
    assert (
        count_plan_nodes(
            plan_of(audits.daily_change_definitions(spark, tables)), "Sort"
        )
        == 1
    )


def test_parsing_and_cleaning_avoid_python_udfs_and_shuffles(spark, tables, plan_of):
    for df in (
        parse_report_files(read_table(spark, tables, "report_files")).accepted,
        patients.parse_case_feeds(read_table(spark, tables, "case_feeds")).accepted,
        countries.parse_country_feeds(
            read_table(spark, tables, "country_feeds")
        ).accepted,
        patients.exported_cases(spark, tables),
    ):
        plan = plan_of(df)
        assert (
            not count_plan_nodes(plan, "Exchange")
            and "Python" not in plan
            and plan.count("from_json(") <= 1
        )


def test_each_page_is_parsed_once(spark, tables, plan_of):
    plan = plan_of(
        parse_status_pages(
            read_table(spark, tables, "status_pages"), CURRENT_LAYOUT
        ).accepted
    )
    assert count_plan_nodes(plan, "ArrowEvalPython") == 1


def test_nth_row_selection_applies_window_group_limit_before_shuffle(
    spark, tables, plan_of
):
    assert "row_number(), 2, Partial" in plan_of(
        exploration.second_report_per_region(spark, tables)
    )


def test_rank_distribution_fits_avoids_python_udfs_and_extra_shuffles(
    spark, tables, plan_of
):
    plan = plan_of(distributions.rank_distribution_fits(spark, tables))
    assert count_plan_nodes(plan, "Exchange") == 2 and "Python" not in plan


def test_enrichment_has_only_equi_joins(spark, tables, plan_of):
    plan = plan_of(lockdown.enriched_panel(spark, tables))
    assert not count_plan_nodes(plan, "CartesianProduct") and not count_plan_nodes(
        plan, "BroadcastNestedLoopJoin"
    )
