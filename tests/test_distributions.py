"""Test distribution fits against reference densities evaluated and integrated in plain Python."""

import math
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from epitally.plans import distributions
from tests.support import (
    assert_same_rows,
    at,
    collect_rows,
    run_reference_query,
    write_tables,
)

TOLERANCES = {"rel": 1e-6, "abs": 1e-6}


def log_density(family, x, a, b, loc, scale):
    if family == "pearson3" and a != 0:
        sign = math.copysign(1, a)
        return log_density(
            "gamma",
            sign * x,
            4 / a**2,
            None,
            sign * (loc - 2 * scale / a),
            scale * abs(a) / 2,
        )
    if family == "weibull_max":
        return log_density("weibull_min", -x, a, b, -loc, scale)
    z = (np.asarray(x, dtype=float) - loc) / scale
    log_pdfs = {
        "norm": lambda: -(z**2 + math.log(2 * math.pi)) / 2,
        "expon": lambda: np.where(z >= 0, -z, np.nan),
        "uniform": lambda: np.where((z >= 0) & (z <= 1), 0, np.nan),
        "gamma": lambda: (a - 1) * np.log(z) - z - math.lgamma(a),
        "lognorm": lambda: -((np.log(z) / a) ** 2 + np.log(2 * math.pi * (a * z) ** 2))
        / 2,
        "invgauss": lambda: -((z - a) ** 2 / (z * a**2) + np.log(2 * math.pi * z**3))
        / 2,
        "weibull_min": lambda: math.log(a) + (a - 1) * np.log(z) - z**a,
        "triang": lambda: np.log(2 * np.where(z < a, z / a, (1 - z) / (1 - a))),
        "beta": lambda: (
            (a - 1) * np.log(z)
            + (b - 1) * np.log1p(-z)
            + math.lgamma(a + b)
            - math.lgamma(a)
            - math.lgamma(b)
        ),
    }
    with np.errstate(all="ignore"):
        return np.nan_to_num(
            log_pdfs.get(family, log_pdfs["norm"])(), nan=-np.inf, neginf=-np.inf
        ) - math.log(scale)


def integrate_density(family, low, high, parameters):
    """Integrate the density by Gauss-Legendre quadrature; return None if a finer grid disagrees (a pole or kink)."""
    estimates = []
    for num_intervals in (40, 97):
        nodes, weights = np.polynomial.legendre.leggauss(12)
        half_width = (high - low) / num_intervals / 2
        x = low + half_width * (2 * np.arange(num_intervals)[:, None] + 1 + nodes)
        estimates.append(
            half_width * (np.exp(log_density(family, x, *parameters)) * weights).sum()
        )
    return (
        estimates[1]
        if abs(estimates[0] - estimates[1]) < 1e-11 and estimates[1] > 0
        else None
    )


@pytest.fixture(scope="module")
def series(tables):
    by_region = defaultdict(list)
    for region, _, confirmed in collect_rows(
        run_reference_query(tables, "confirmed_series")
    ):
        by_region[region].append(confirmed)
    return {
        region: np.array(values, dtype=float) for region, values in by_region.items()
    }


@pytest.fixture(scope="module")
def moment_fits(spark, tables):
    closed_form = {
        row[:2]: row[3:]
        for row in collect_rows(run_reference_query(tables, "fit_distributions"))
    }
    weibull = {
        row[:2]: (row[2], None, *row[3:])
        for row in collect_rows(distributions.fit_weibull(spark, tables))
    }
    return {**closed_form, **weibull}


@pytest.fixture(scope="module")
def expected_counts(spark, tables):
    return sorted(collect_rows(distributions.expected_frequencies(spark, tables)))


def test_weibull_fits_match_sample_moments(series, moment_fits):
    for region, values in series.items():
        for family, sign in (("weibull_min", 1), ("weibull_max", -1)):
            shape, _, loc, scale = moment_fits[region, family]
            if (
                values.std() == 0
                or sign
                * (skew := np.mean((values - values.mean()) ** 3) / values.std() ** 3)
                <= -1.1
            ):
                assert (shape, loc, scale) == (None, None, None)
                continue
            g1, g2, g3 = [math.gamma(1 + k / shape) for k in (1, 2, 3)]
            assert loc + sign * scale * g1 == pytest.approx(values.mean(), **TOLERANCES)
            assert scale * math.sqrt(g2 - g1**2) == pytest.approx(
                values.std(), **TOLERANCES
            )
            assert sign * (g3 - 3 * g1 * g2 + 2 * g1**3) / (
                g2 - g1**2
            ) ** 1.5 == pytest.approx(skew, **TOLERANCES)


def test_expected_counts_match_integrated_density(
    tables, series, moment_fits, expected_counts
):
    bins = {
        row[:2]: row[2:5]
        for row in collect_rows(run_reference_query(tables, "decile_histogram"))
    }
    checked_bin_counts = defaultdict(int)
    assert len(expected_counts) == 110 * len(series)
    for region, family, bin_no, observed, expected in expected_counts:
        (low, high, bin_frequency), parameters = (
            bins[region, bin_no],
            moment_fits[region, family],
        )
        assert observed == bin_frequency
        if parameters[-1] is None or low == high:
            assert expected == (None if parameters[-1] is None else 0)
        elif (
            probability := integrate_density(family, low, high, parameters)
        ) is not None:
            assert expected == pytest.approx(
                len(series[region]) * probability, **TOLERANCES
            ), (region, family, bin_no)
            checked_bin_counts[family] += 1
    assert len(checked_bin_counts) == 11 and min(checked_bin_counts.values()) > 50


def test_fits_are_ranked_by_cumulative_score(spark, tables, expected_counts):
    scores = defaultdict(dict)
    for start in range(0, len(expected_counts), 10):
        (region, *_), (family, *_), _, observed, expected = zip(
            *expected_counts[start : start + 10]
        )
        terms = (
            (e - o) ** 2 / o
            for e, o in zip(accumulate(expected), accumulate(observed))
            if o
        )
        score = None if expected[0] is None else sum(terms)
        scores[region][family] = 0.0 if score and score < 1e-6 else score
    ranked = []
    for region, by_family in scores.items():
        order = sorted(
            (math.inf if score is None else round(score, 4), family)
            for family, score in by_family.items()
        )
        ranked += [
            (region, family, by_family[family], rank)
            for rank, (_, family) in enumerate(order, start=1)
        ]
        assert by_family["gamma"] in (None, by_family["pearson3"])
    assert_same_rows(distributions.rank_distribution_fits(spark, tables), ranked)


def test_national_rankings_treat_daily_totals_as_single_series(spark, tables, tmp_path):
    days = run_reference_query(tables, "national_trend").to_pylist()
    totals = [
        (row["day_index"], 1, "All", row["confirmed"], 0, 0, row["report_date"], at(1))
        for row in days
    ]
    totals_dir = write_tables(tmp_path, daily_reports=totals)
    moments_df = distributions.national_distribution_ranking(spark, tables).drop(
        "shape1", "shape2", "loc", "scale"
    )
    assert_same_rows(
        moments_df,
        distributions.rank_distribution_fits(spark, totals_dir).drop("region"),
    )
    mle_df = distributions.national_max_likelihood_ranking(spark, tables)
    assert_same_rows(
        mle_df,
        distributions.fit_distributions_max_likelihood(spark, totals_dir).drop(
            "region"
        ),
    )


def test_zero_location_fits_maximize_likelihood(spark, tables, series):
    positive = {
        region: values[values > 0]
        for region, values in series.items()
        if len(set(values[values > 0])) > 1
    }
    fits = collect_rows(distributions.fit_positive_max_likelihood(spark, tables))
    assert sorted(row[0] for row in fits) == sorted(list(positive) * 4)
    for region, family, count, shape, scale in fits:
        values = positive[region]
        assert count == len(values)
        if family == "gamma" and shape > 1e9:
            # The reference density loses precision at this shape; in this limit the fit matches the sample moments.
            assert (shape * scale, shape * scale**2) == pytest.approx(
                (values.mean(), values.var()), rel=1e-4
            )
            continue
        best = log_density(family, values, shape, None, 0, scale).sum()
        for shape_mult, scale_mult in [
            (1.001, 1),
            (0.999, 1),
            (1, 1.001),
            (1, 0.999),
            (1.001, 0.999),
            (0.999, 1.001),
        ]:
            assert (
                log_density(
                    family, values, shape * shape_mult, None, 0, scale * scale_mult
                ).sum()
                < best + 1e-9
            )


def test_mle_fits_are_at_least_as_likely_as_moment_fits(
    spark, tables, series, moment_fits
):
    fits = distributions.fit_distributions_max_likelihood(spark, tables).collect()
    assert len(fits) == 11 * len(series)
    for fit in fits:
        values = series[fit.region]
        moment_params = moment_fits[fit.region, fit.family]
        if values.std() == 0:
            assert fit.scale is None and fit.log_likelihood is None
            continue
        log_likelihood = log_density(
            fit.family, values, fit.shape1, fit.shape2, fit.loc, fit.scale
        ).sum()
        assert fit.log_likelihood == pytest.approx(
            log_likelihood, rel=1e-4, abs=1e-3
        ), fit
        if moment_params[-1] is not None and fit.family != "beta":
            assert (
                log_likelihood
                > log_density(fit.family, values, *moment_params).sum() - 0.01
            ), fit


def test_mle_fits_recover_known_parameters(spark, tmp_path):
    rng = np.random.default_rng(5)
    samples = {
        "gamma": (3.0, rng.gamma(3, size=2_000)),
        "lognorm": (0.5, rng.lognormal(0, 0.5, 2_000)),
        "invgauss": (0.4, rng.wald(0.4, 1, 2_000)),
        "weibull_min": (2.0, rng.weibull(2, 2_000)),
        "weibull_max": (2.0, -rng.weibull(2, 2_000)),
        "beta": (2.0, rng.beta(2, 3, 2_000)),
        "triang": (0.3, rng.triangular(0, 0.3, 1, 2_000)),
        "pearson3": (-1.0, (4 - rng.gamma(4, size=2_000)) / 2),
    }
    reports = [
        {
            "region": family,
            "confirmed": round(50_000 + 10_000 * z),
            "report_date": at(day_index).date(),
        }
        for family, (_, values) in samples.items()
        for day_index, z in enumerate(values)
    ]
    fits_df = distributions.fit_distributions_max_likelihood(
        spark, write_tables(tmp_path, daily_reports=reports)
    )
    matching_fits = [fit for fit in fits_df.collect() if fit.region == fit.family]
    assert len(matching_fits) == len(samples)
    for fit in matching_fits:
        assert (fit.shape1, fit.loc, fit.scale) == pytest.approx(
            (samples[fit.family][0], 50_000, 10_000), rel=0.2
        ), fit
