"""Special functions that Spark SQL lacks, and a root finder, all evaluated in the JVM.

The functions come from Apache Commons Math, which every Spark distribution ships. Their arguments must not be null.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import bind


def _call_commons_math(cls_name: str, method: str, *args: Column) -> Column:
    doubles = [arg.cast("double") for arg in args]
    return F.java_method(
        F.lit(f"org.apache.commons.math3.special.{cls_name}"), F.lit(method), *doubles
    ).cast("double")


def log_gamma(x: Column) -> Column:
    """Compute the logarithm of the gamma function."""
    return _call_commons_math("Gamma", "logGamma", x)


def incomplete_gamma(a: Column, x: Column) -> Column:
    """Compute the regularized lower incomplete gamma function P(a, x)."""
    return _call_commons_math("Gamma", "regularizedGammaP", a, x)


def incomplete_beta(a: Column, b: Column, x: Column) -> Column:
    """Compute the regularized incomplete beta function I_x(a, b)."""
    return _call_commons_math("Beta", "regularizedBeta", x, a, b)


def normal_cdf(z: Column) -> Column:
    """Compute the standard normal CDF, accurate far into the lower tail."""
    return _call_commons_math("Erf", "erfc", -z / math.sqrt(2)) / 2


def normal_density(z: Column) -> Column:
    """Compute the standard normal density."""
    return F.exp(-z * z / 2) / math.sqrt(2 * math.pi)


def mills_ratio(z: Column) -> Column:
    """Divide the normal upper tail by the density, for ``z > 0``. Uses an asymptotic series where both underflow."""
    inverse_square = 1 / (z * z)
    series = 1 - inverse_square * (
        1 - 3 * inverse_square * (1 - 5 * inverse_square * (1 - 7 * inverse_square))
    )
    return F.when(z < 35, normal_cdf(-z) / normal_density(z)).otherwise(series / z)


def find_root(
    func: Callable[[Column], Column], x0: float, x1: float, max_iterations: int = 30
) -> Column:
    """Find a root of a smooth, monotonic function per row, using the secant method starting from ``x0`` and ``x1``."""

    def make_state(previous_x: Column, previous_value: Column, x: Column) -> Column:
        return F.struct(
            previous_x.alias("earlier"),
            previous_value.alias("earlier_value"),
            x.alias("latest"),
        )

    def step(state: Column, _: Column) -> Column:
        x = state["latest"]
        dx = state["latest"] - state["earlier"]

        def update_state(value: Column) -> Column:
            correction = F.try_divide(value * dx, value - state["earlier_value"])
            return make_state(x, value, x - F.coalesce(correction, F.lit(0.0)))

        return F.when(
            F.abs(dx) > 1e-10 * F.abs(x), bind(func(x), update_state)
        ).otherwise(state)

    initial_state = make_state(F.lit(x0), func(F.lit(x0)), F.lit(x1))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(max_iterations)), initial_state, step
    )["latest"]
