"""Maximum-likelihood distribution fitting for daily time series.

With fixed support, each family has a closed-form solution or a small system of equations. Free support is estimated by
profile likelihood: the gap between the series' minimum or maximum and the support boundary is searched on a log scale.
Several of these likelihoods are unbounded as the gap approaches zero, so the gap is constrained to a range, and fits
that reach either limit are flagged.

The estimators take values along the last axis with weights that sum to 1, and return the mean log-likelihood last.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.models.moment_fits import PARAMETERS
from epitally.models.series import with_moments
from epitally.tasks import fit_in_blocks, register_pickle_by_value

register_pickle_by_value(__name__)

# The minimum and maximum gap, as multiples of the series' range.
GAP_RANGE = (1e-6, 1e3)
GRID_POINTS = 8
REFINEMENTS = 8
SOLVER_STEPS = 12

_RESULT_FIELDS = [*PARAMETERS, "log_likelihood", "at_gap_limit"]


def _mean(values, weights):
    return np.einsum("...d,...d->...", values, weights)


def _log_gamma(x):
    return np.frompyfunc(math.lgamma, 1, 1)(x).astype(float)


def _log_minus_digamma(x):
    """Compute ln(x) - digamma(x) using ten recurrence steps followed by the asymptotic series."""
    u = (x + 10) ** -2.0
    series = 0.5 / (x + 10) + u * (1 / 12 - u * (1 / 120 - u * (1 / 252 - u / 240)))
    return series + (1 / (x[..., None] + np.arange(10))).sum(axis=-1) - np.log1p(10 / x)


def _digamma(x):
    return np.log(x) - _log_minus_digamma(x)


def _approx_trigamma(x):
    """Approximate trigamma(x) accurately enough for Newton's method."""
    v = 1 / (x + 2)
    return x**-2.0 + (x + 1) ** -2.0 + v * (1 + v * (1 / 2 + v * (1 / 6 - v * v / 30)))


def _fit_gamma(y, weights):
    mean = _mean(y, weights)
    relative = y / mean[..., None]
    spread = _mean(relative - 1 - np.log(relative), weights)
    shape = (3 - spread + np.sqrt((spread - 3) ** 2 + 24 * spread)) / (12 * spread)
    for _ in range(SOLVER_STEPS):
        shape = shape * _log_minus_digamma(shape) / spread
    return (
        shape,
        mean / shape,
        shape * (np.log(shape) - 1 - spread)
        + spread
        - np.log(mean)
        - _log_gamma(shape),
    )


def _fit_lognormal(y, weights):
    log_y = np.log(y)
    mean_log = _mean(log_y, weights)
    variance = _mean((log_y - mean_log[..., None]) ** 2, weights)
    return (
        np.sqrt(variance),
        np.exp(mean_log),
        -mean_log - (np.log(2 * np.pi * variance) + 1) / 2,
    )


def _fit_inverse_gaussian(y, weights):
    mean = _mean(y, weights)
    relative = y / mean[..., None]
    shape = _mean((relative - 1) ** 2 / relative, weights)
    return (
        shape,
        mean / shape,
        (np.log(mean / shape / (2 * np.pi)) - 1 - 3 * _mean(np.log(y), weights)) / 2,
    )


def _fit_weibull(y, weights):
    y_max = y.max(axis=-1)
    log_ratios = np.log(y / y_max[..., None])
    mean_log = _mean(log_ratios, weights)
    centred_logs = log_ratios - mean_log[..., None]
    shape = np.pi / np.sqrt(6 * _mean(centred_logs**2, weights))
    for _ in range(SOLVER_STEPS):
        tilted_weights = weights * np.exp(shape[..., None] * log_ratios)
        total_weight = tilted_weights.sum(axis=-1)
        tilted_mean = _mean(centred_logs, tilted_weights) / total_weight
        variance = (
            _mean(centred_logs**2, tilted_weights) / total_weight - tilted_mean**2
        )
        shape = shape * np.exp(
            np.clip(
                -np.log(shape * tilted_mean) / (1 + shape * variance / tilted_mean),
                -1,
                1,
            )
        )
    log_moment = np.log(_mean(np.exp(shape[..., None] * log_ratios), weights))
    return (
        shape,
        y_max * np.exp(log_moment / shape),
        np.log(shape / y_max) + (shape - 1) * mean_log - log_moment - 1,
    )


def _fit_beta(z, weights):
    mean_log_z = _mean(np.log(z), weights)
    mean_log_1mz = _mean(np.log1p(-z), weights)
    gmean_z = np.exp(mean_log_z)
    gmean_1mz = np.exp(mean_log_1mz)
    a = 0.5 + gmean_z / (2 * (1 - gmean_z - gmean_1mz))
    b = 0.5 + gmean_1mz / (2 * (1 - gmean_z - gmean_1mz))
    for _ in range(SOLVER_STEPS):
        digamma_ab = _digamma(a + b)
        trigamma_ab = _approx_trigamma(a + b)
        grad_a = _digamma(a) - digamma_ab - mean_log_z
        grad_b = _digamma(b) - digamma_ab - mean_log_1mz
        hessian_aa = _approx_trigamma(a) - trigamma_ab
        hessian_bb = _approx_trigamma(b) - trigamma_ab
        determinant = hessian_aa * hessian_bb - trigamma_ab**2
        a = np.maximum(
            a - (hessian_bb * grad_a + trigamma_ab * grad_b) / determinant, a / 4
        )
        b = np.maximum(
            b - (hessian_aa * grad_b + trigamma_ab * grad_a) / determinant, b / 4
        )
    return (
        a,
        b,
        (a - 1) * mean_log_z
        + (b - 1) * mean_log_1mz
        + _log_gamma(a + b)
        - _log_gamma(a)
        - _log_gamma(b),
    )


def _fit_triangular(z, weights):
    """Fit a triangular distribution to sorted values. The maximum-likelihood mode is always one of the values."""
    log_1mz = np.log1p(-z)
    log_odds = np.log(z) - log_1mz
    mode_scores = (
        np.cumsum(weights * log_odds, axis=-1)
        - np.cumsum(weights, axis=-1) * log_odds
        - log_1mz
    )
    mode = np.take_along_axis(z, mode_scores.argmax(axis=-1)[..., None], axis=-1)[
        ..., 0
    ]
    return (
        mode,
        np.full_like(mode, np.nan),
        mode_scores.max(axis=-1) + _mean(log_1mz, weights) + np.log(2),
    )


_HALF_LINE_ESTIMATORS = {
    "gamma": _fit_gamma,
    "invgauss": _fit_inverse_gaussian,
    "lognorm": _fit_lognormal,
    "weibull_min": _fit_weibull,
}
_INTERVAL_ESTIMATORS = {"beta": _fit_beta, "triang": _fit_triangular}


def _estimate_with_zero_location(family, values, weights):
    shape, scale, loglik = _HALF_LINE_ESTIMATORS[family](values, weights)
    return (
        shape,
        np.full_like(shape, np.nan),
        np.zeros_like(shape),
        scale,
        loglik,
        np.zeros_like(shape),
    )


def _estimate_with_free_support(gap_range, family, values, weights):
    minimum = values[:, :1]
    span = values[:, -1:] - values[:, :1]
    scaled, weights = ((values - minimum) / span)[:, None], weights[:, None]

    def fit(log_gaps):
        gaps = np.exp(log_gaps)
        if family in _HALF_LINE_ESTIMATORS:
            shape1, shape2, _, scale, loglik, _ = _estimate_with_zero_location(
                family, scaled + gaps, weights
            )
        else:
            scale = 1 + gaps.sum(axis=-1)
            shape1, shape2, loglik = _INTERVAL_ESTIMATORS[family](
                (scaled + gaps[..., :1]) / scale[..., None], weights
            )
            loglik = loglik - np.log(scale)
        return (
            shape1,
            shape2,
            minimum - gaps[..., 0] * span,
            scale * span,
            loglik - np.log(span),
        )

    def select_best_gaps(log_gaps):
        best_index = np.nan_to_num(fit(log_gaps)[-1], nan=-np.inf).argmax(axis=1)
        return np.take_along_axis(log_gaps, best_index[:, None, None], axis=1)

    n_gaps = 1 if family in _HALF_LINE_ESTIMATORS else 2
    limits = np.log(gap_range)
    grid, step = np.linspace(*limits, GRID_POINTS, retstep=True)
    best_gaps = select_best_gaps(
        np.tile(list(product(grid, repeat=n_gaps)), (len(values), 1, 1))
    )
    for _ in range(REFINEMENTS):
        step /= 2
        best_gaps = select_best_gaps(
            np.clip(best_gaps + list(product((0, -step, step), repeat=n_gaps)), *limits)
        )
    return *fit(best_gaps), np.isin(best_gaps, limits).any(axis=-1)


def _apply_estimator(estimator: Callable, family: str, values: Column) -> Column:
    @F.pandas_udf(", ".join(f"{name} double" for name in _RESULT_FIELDS))
    def fit_series(series: pd.Series) -> pd.DataFrame:
        return fit_in_blocks(partial(estimator, family), _RESULT_FIELDS, series)

    return fit_series(values)


def _result_struct(**fields: Column) -> Column:
    return F.struct(
        *[
            fields.get(name, F.lit(None)).cast("double").alias(name)
            for name in _RESULT_FIELDS
        ]
    )


def _explode_fits(
    fitted: DataFrame, passthrough_columns: list[str], fits: dict[str, Column]
) -> DataFrame:
    fit_structs = [
        F.struct(F.lit(family).alias("family"), fit.alias("fit"))
        for family, fit in fits.items()
    ]
    rows = fitted.select(*passthrough_columns, F.inline(F.array(*fit_structs)))
    rows = rows.select(
        *passthrough_columns,
        "family",
        F.size("values").cast("bigint").alias("value_count"),
        "fit.*",
    )
    rows = rows.withColumn("at_gap_limit", F.col("at_gap_limit").eqNullSafe(1))
    return rows.withColumn(
        "log_likelihood", F.col("log_likelihood") * F.col("value_count")
    )


def fit_with_zero_location(series: DataFrame) -> DataFrame:
    """Fit the four right-skewed families to each series of positive values. Constant series are dropped."""
    nonconstant = series.where(F.array_min("values") < F.array_max("values"))
    fitted = nonconstant.withColumns(
        {
            name: _apply_estimator(_estimate_with_zero_location, name, F.col("values"))
            for name in _HALF_LINE_ESTIMATORS
        }
    )
    return _explode_fits(
        fitted, series.columns, {name: F.col(name) for name in _HALF_LINE_ESTIMATORS}
    )


def fit_by_likelihood(
    series: DataFrame, gap_range: tuple[float, float] = GAP_RANGE
) -> DataFrame:
    """Fit all eleven families to each series with every parameter free. Constant series get null fits.

    ``at_gap_limit`` flags a fit that is only optimal within ``gap_range`` and is not a true maximum.
    """
    estimator = partial(_estimate_with_free_support, gap_range)
    minimum = F.col("minimum")
    mean = F.col("mean")
    std = F.col("std")
    span = F.col("maximum") - F.col("minimum")
    has_variance = std.isNotNull()
    values = F.when(has_variance, F.col("values").cast("array<double>"))
    mirrored = F.reverse(F.transform(values, lambda value: -value))
    profile_fits = {
        name: _apply_estimator(estimator, name, values)
        for name in (*_HALF_LINE_ESTIMATORS, *_INTERVAL_ESTIMATORS)
    }
    mirrored_fits = {
        f"mirrored_{name}": _apply_estimator(estimator, name, mirrored)
        for name in ("gamma", "weibull_min")
    }

    def as_pearson3(gamma: Column, skew_sign: int) -> Column:
        return _result_struct(
            shape1=skew_sign * 2 / F.sqrt(gamma["shape1"]),
            loc=skew_sign * (gamma["loc"] + gamma["shape1"] * gamma["scale"]),
            scale=F.sqrt(gamma["shape1"]) * gamma["scale"],
            log_likelihood=gamma["log_likelihood"],
            at_gap_limit=gamma["at_gap_limit"],
        )

    right = as_pearson3(F.col("gamma"), 1)
    left = as_pearson3(F.col("mirrored_gamma"), -1)
    fits = {
        **{name: F.col(name) for name in profile_fits},
        "pearson3": F.when(
            left["log_likelihood"] > right["log_likelihood"], left
        ).otherwise(right),
        "weibull_max": F.col("mirrored_weibull_min").withField(
            "loc", -F.col("mirrored_weibull_min.loc")
        ),
        "norm": _result_struct(
            loc=mean,
            scale=std,
            log_likelihood=-F.log(std) - (math.log(2 * math.pi) + 1) / 2,
        ),
        "expon": _result_struct(
            loc=minimum, scale=mean - minimum, log_likelihood=-F.log(mean - minimum) - 1
        ),
        "uniform": _result_struct(loc=minimum, scale=span, log_likelihood=-F.log(span)),
    }
    fitted = with_moments(series).withColumns({**profile_fits, **mirrored_fits})
    return _explode_fits(
        fitted,
        series.columns,
        {name: F.when(has_variance, fit) for name, fit in fits.items()},
    )
