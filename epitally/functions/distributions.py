"""Cumulative distribution functions (CDFs) for the eleven distribution families that series are compared with.

A fit is a ``family`` with ``shape1``, ``shape2``, ``loc`` and ``scale``; the family describes ``(x - loc) / scale``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.numbers import snap_to_zero
from epitally.functions.special import (
    incomplete_beta,
    incomplete_gamma,
    mills_ratio,
    normal_cdf,
    normal_density,
)

# Parameters with an absolute value below this are treated as zero.
PARAMETER_TOLERANCE = 1e-9


def _restrict_to_positive(z: Column, probability: Column) -> Column:
    return F.when(z > 0, probability).otherwise(0.0)


def _restrict_to_unit_interval(z: Column, probability: Column) -> Column:
    return F.when(z >= 1, 1.0).otherwise(_restrict_to_positive(z, probability))


def _triangular_cdf(z: Column, mode: Column) -> Column:
    return F.when(z <= mode, z * z / mode).otherwise(1 - (1 - z) ** 2 / (1 - mode))


def _inverse_gaussian_cdf(z: Column, mean: Column) -> Column:
    # The textbook form multiplies exp(2 / mean) by a normal tail, which overflows for small means.
    z_minus = (z / mean - 1) / F.sqrt(z)
    z_plus = (z / mean + 1) / F.sqrt(z)
    return normal_cdf(z_minus) + normal_density(z_minus) * mills_ratio(z_plus)


_STANDARD_CDF: dict[str, Callable[[Column, Column, Column], Column]] = {
    "beta": lambda z, a, b: _restrict_to_unit_interval(z, incomplete_beta(a, b, z)),
    "expon": lambda z, a, b: _restrict_to_positive(z, -F.expm1(-z)),
    "gamma": lambda z, a, b: _restrict_to_positive(z, incomplete_gamma(a, z)),
    "invgauss": lambda z, a, b: _restrict_to_positive(z, _inverse_gaussian_cdf(z, a)),
    "lognorm": lambda z, a, b: _restrict_to_positive(z, normal_cdf(F.log(z) / a)),
    "norm": lambda z, a, b: normal_cdf(z),
    "triang": lambda z, a, b: _restrict_to_unit_interval(z, _triangular_cdf(z, a)),
    "uniform": lambda z, a, b: _restrict_to_unit_interval(z, z),
    "weibull_max": lambda z, a, b: F.when(z < 0, F.exp(-F.pow(-z, a))).otherwise(1.0),
    "weibull_min": lambda z, a, b: _restrict_to_positive(z, -F.expm1(-F.pow(z, a))),
}


def pearson3_as_gamma(
    skew: Column, mean: Column, stddev: Column
) -> tuple[Column, Column, Column]:
    """Convert Pearson III parameters to gamma shape, location and scale. A negative scale means a reflected gamma."""
    return (
        4 / (skew * skew),
        snap_to_zero(mean - 2 * stddev / skew, PARAMETER_TOLERANCE),
        stddev * skew / 2,
    )


def _pearson3_cdf(x: Column, skew: Column, mean: Column, stddev: Column) -> Column:
    shape, loc, scale = pearson3_as_gamma(skew, mean, stddev)
    z = (x - loc) / scale
    gamma_cdf = _restrict_to_positive(z, incomplete_gamma(shape, z))
    return (
        F.when(skew > 0, gamma_cdf)
        .when(skew < 0, 1 - gamma_cdf)
        .otherwise(normal_cdf((x - mean) / stddev))
    )


def cdf(
    x: Column,
    family: Column,
    shape1: Column,
    shape2: Column,
    loc: Column,
    scale: Column,
) -> Column:
    """Evaluate the CDF of a fitted distribution at ``x``; null if the fit has no parameters."""
    z = (x - loc) / scale
    probability = F.when(scale.isNull(), None).when(
        family == "pearson3", _pearson3_cdf(x, shape1, loc, scale)
    )
    for name, standard_cdf in _STANDARD_CDF.items():
        probability = probability.when(family == name, standard_cdf(z, shape1, shape2))
    return probability
