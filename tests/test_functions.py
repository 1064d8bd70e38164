import math
from datetime import date
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epitally.functions import numbers, special, text
from epitally.functions.dates import parse_date
from tests.support import create_dataframe

INPUT_COLUMN = "x"


def evaluate_expression(spark, expression, values, dtype="string"):
    return [
        row[0]
        for row in create_dataframe(spark, f"x {dtype}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def assert_expression_results(spark, expression, expected_by_input):
    assert (
        dict(
            zip(
                expected_by_input,
                evaluate_expression(spark, expression, expected_by_input),
            )
        )
        == expected_by_input
    )


def test_is_blank_and_strip_handle_unicode_whitespace(spark):
    assert_expression_results(
        spark,
        text.is_blank(INPUT_COLUMN),
        {
            "": True,
            text.WHITE_SPACE: True,
            " a": False,
            "~~": False,
            "é": False,
            None: None,
        },
    )
    assert_expression_results(
        spark,
        text.strip_whitespace(INPUT_COLUMN),
        {f"{text.WHITE_SPACE}a b\t\xa0": "a b", "àa…": "àa…"},
    )


def test_recode_replaces_exact_matches_without_chaining(spark):
    assert_expression_results(
        spark,
        text.recode(INPUT_COLUMN, {"a": "b", "b": "c"}),
        {"a": "b", "b": "c", "ab": "ab", None: None},
    )


def test_only_fully_spaced_names_are_joined(spark):
    assert_expression_results(
        spark,
        text.join_spaced_letters(INPUT_COLUMN),
        {"G o a": "Goa", "G oa": "G oa", "G  o": "G  o", "G": "G"},
    )


def test_contains_ignoring_case_matches_literally(spark):
    assert_expression_results(
        spark,
        text.contains_ignoring_case(INPUT_COLUMN, "a.b (c"),
        {"xA.B (Cx": True, "axb (c": False, None: None},
    )


def test_concat_key_propagates_nulls(spark):
    assert_expression_results(
        spark,
        text.concat_key(F.lit(date(2020, 3, 1)), INPUT_COLUMN),
        {"Goa": "2020-03-01-Goa", None: None},
    )


def test_count_parsing_is_strict(spark):
    assert_expression_results(
        spark,
        numbers.parse_grouped_count(INPUT_COLUMN),
        {"1,204": 1204, "-1": None, ",": None, "9" * 19: None, "1\n": None},
    )
    assert_expression_results(
        spark,
        numbers.parse_exported_count(INPUT_COLUMN),
        {"12.0": 12, "12.00": None, " 1": None, "9" * 18: int("9" * 18)},
    )


def test_extracts_leading_number_from_area(spark):
    assert_expression_results(
        spark,
        numbers.extract_leading_number(INPUT_COLUMN),
        {"114 km2": "114", " 1,204.5 km2 (465 sq mi)": "1204.5", "about 5": None},
    )


def test_geo_point_requires_two_finite_coordinates(spark):
    points = evaluate_expression(
        spark,
        numbers.geo_point(INPUT_COLUMN, F.lit(2.0)),
        [1.0, None, math.nan, -math.inf],
        "double",
    )
    assert points == [(1.0, 2.0), None, None, None]


@pytest.mark.parametrize(
    ("date_format", "expected"),
    [
        (
            "d/M/yyyy",
            {
                "3/4/2020": date(2020, 4, 3),
                "31/4/2020": None,
                "3/4/20": None,
                "1/1/0000": None,
            },
        ),
        (
            "yyyy-M-d",
            {
                "2020-2-29": date(2020, 2, 29),
                "2021-2-29": None,
                "2020-3-1 ": None,
                "2020-3": None,
            },
        ),
        (
            "dd-MM-yy",
            {
                "01-01-68": date(2068, 1, 1),
                "01-01-69": date(1969, 1, 1),
                "1-1-20": None,
            },
        ),
        ("dd/MM/yy", {"01/01/70": date(2070, 1, 1), None: None}),
        ("dd-MM-yyyy", {"13-03-2020": date(2020, 3, 13), "13-13-2020": None}),
    ],
)
def test_parse_date_enforces_format(spark, date_format, expected):
    assert_expression_results(spark, parse_date(INPUT_COLUMN, date_format), expected)


BIGINT_STRATEGY = st.integers(-(2**63) + 1, 2**63 - 1) | st.integers(-400, 400)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(BIGINT_STRATEGY, BIGINT_STRATEGY), min_size=30, max_size=60))
@example(
    [(57, 200), (-57, 200), (1, 8), (3, 8), (1, 0), (0, -5), (5 * 10**15 - 1, 10**18)]
)
def test_rounded_ratios_match_exact_fractions(spark, pairs):
    ratios = [
        numbers.rounded_ratio("a", "b", 2, use_half_even)
        for use_half_even in (False, True)
    ]
    for a, b, half_up, half_even in (
        create_dataframe(spark, "a bigint, b bigint", pairs)
        .select("*", *ratios)
        .collect()
    ):
        if b == 0:
            assert half_up is None and half_even is None
            continue
        scaled = Fraction(100 * a, b)
        assert half_up == pytest.approx(
            math.copysign(int(abs(scaled) + Fraction(1, 2)), scaled) / 100, rel=1e-15
        )
        assert half_even == pytest.approx(round(scaled) / 100, rel=1e-15)


def test_special_functions_match_closed_forms(spark):
    x, points = F.col(INPUT_COLUMN), [0.01, 0.5, 0.99]
    cases = [
        (special.log_gamma(x), math.lgamma),
        (special.normal_cdf(-20 * x), lambda v: math.erfc(20 * v / math.sqrt(2)) / 2),
        (special.incomplete_gamma(F.lit(2), x), lambda v: 1 - (1 + v) * math.exp(-v)),
        (
            special.incomplete_beta(F.lit(0.5), F.lit(0.5), x),
            lambda v: 2 * math.asin(math.sqrt(v)) / math.pi,
        ),
        (special.find_root(lambda guess: F.exp(guess) - x, 0.0, 0.1), math.log),
    ]
    for expression, reference in cases:
        assert evaluate_expression(
            spark, expression, points, "double"
        ) == pytest.approx(list(map(reference, points)), 1e-9, 0)


def test_mills_ratio_is_continuous_at_series_threshold(spark):
    below, above = evaluate_expression(
        spark, special.mills_ratio(F.col(INPUT_COLUMN)), [35 - 1e-9, 35.0], "double"
    )
    assert below == pytest.approx(above, rel=1e-9)
