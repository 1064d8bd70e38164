"""Distribution fitting from a series' minimum, maximum, mean, standard deviation and skewness."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import bind
from epitally.functions.distributions import PARAMETER_TOLERANCE, pearson3_as_gamma
from epitally.functions.numbers import snap_to_zero
from epitally.functions.special import find_root, log_gamma, normal_density
from epitally.models.series import repartition_by_series, with_moments

PARAMETERS = ["shape1", "shape2", "loc", "scale"]

SYMMETRY_TOLERANCE = 0.001
MIN_BETA_CONCENTRATION = 1e-6
MIN_DENSITY = 1e-100

# Weibull skewness is bounded below by -1.1395, and the shape parameter diverges as it approaches that limit.
MIN_WEIBULL_SKEW = -1.1


def _fit_struct(
    family: str, method: str, is_defined: Column, **estimates: Column
) -> Column:
    """Build a fit result struct. Parameters are null if the family does not use them or the fit is undefined."""
    parameters = [
        estimates.get(name, F.lit(None)).cast("double").alias(name)
        for name in PARAMETERS
    ]
    fit = F.when(is_defined, F.struct(*parameters))
    return F.struct(
        F.lit(family).alias("family"), F.lit(method).alias("method"), fit.alias("fit")
    )


def _closed_form_fits() -> list[Column]:
    minimum = F.col("minimum")
    mean = F.col("mean")
    std = F.col("std")
    skew = snap_to_zero("skew", SYMMETRY_TOLERANCE)
    value_range = F.col("maximum") - minimum
    has_variance = std.isNotNull()
    is_right_skewed = skew > 0

    scaled_mean = F.try_divide(mean - minimum, value_range)
    concentration = scaled_mean * (1 - scaled_mean) * (value_range / std) ** 2 - 1
    gamma_shape, gamma_loc, gamma_scale = pearson3_as_gamma(skew, mean, std)
    variation_coeff = 2 * F.sinh(F.asinh(skew / 2) / 3)
    lognorm_params = {
        "shape1": F.sqrt(F.log1p(variation_coeff**2)),
        "loc": mean - std / variation_coeff,
        "scale": std / (variation_coeff * F.sqrt(1 + variation_coeff**2)),
    }
    invgauss_params = {
        "shape1": skew**2 / 9,
        "loc": mean - 3 * std / skew,
        "scale": 27 * std / skew**3,
    }
    beta_params = {
        "shape1": scaled_mean * concentration,
        "shape2": (1 - scaled_mean) * concentration,
    }
    mode = F.greatest(F.lit(0.0), F.least(F.lit(1.0), 3 * scaled_mean - 1))
    return [
        _fit_struct("norm", "likelihood", has_variance, loc=mean, scale=std),
        _fit_struct(
            "expon", "likelihood", has_variance, loc=minimum, scale=mean - minimum
        ),
        _fit_struct(
            "uniform", "likelihood", has_variance, loc=minimum, scale=value_range
        ),
        _fit_struct(
            "pearson3", "moments", has_variance, shape1=skew, loc=mean, scale=std
        ),
        _fit_struct(
            "gamma",
            "moments",
            is_right_skewed,
            shape1=gamma_shape,
            loc=gamma_loc,
            scale=gamma_scale,
        ),
        _fit_struct("invgauss", "moments", is_right_skewed, **invgauss_params),
        _fit_struct("lognorm", "moments", is_right_skewed, **lognorm_params),
        _fit_struct(
            "triang",
            "moments",
            has_variance,
            shape1=mode,
            loc=minimum,
            scale=value_range,
        ),
        _fit_struct(
            "beta",
            "moments",
            concentration >= MIN_BETA_CONCENTRATION,
            **beta_params,
            loc=minimum,
            scale=value_range
        ),
    ]


def _weibull_excesses(inverse_shape: Column) -> Column:
    """Return the second and third raw moments, each minus 1, of a unit-mean Weibull distribution."""
    return bind(
        log_gamma(1 + inverse_shape),
        lambda log_mean: F.array(
            *[F.expm1(log_gamma(1 + k * inverse_shape) - k * log_mean) for k in (2, 3)]
        ),
    )


def _weibull_inverse_shape(skew: Column) -> Column:
    """Solve for the reciprocal Weibull shape given the skewness. The relation is nearly linear on the asinh scale."""

    def compute_residual(inverse_shape: Column) -> Column:
        implied_skew = bind(
            _weibull_excesses(inverse_shape),
            lambda excess: (excess[1] - 3 * excess[0]) / excess[0] ** 1.5,
        )
        return F.asinh(implied_skew) - F.asinh(skew)

    return F.when(skew > MIN_WEIBULL_SKEW, find_root(compute_residual, 0.005, 0.006))


def _fit_weibull(family: str, sign: int) -> Column:
    def build_fit(inverse_shape: Column) -> Column:
        mean_offset = F.col("std") / F.sqrt(_weibull_excesses(inverse_shape)[0])
        return _fit_struct(
            family,
            "moments",
            inverse_shape.isNotNull(),
            shape1=1 / inverse_shape,
            loc=F.col("mean") - sign * mean_offset,
            scale=mean_offset / F.exp(log_gamma(1 + inverse_shape)),
        )

    return bind(_weibull_inverse_shape(sign * F.col("skew")), build_fit)


def fit_by_moments(
    series_df: DataFrame, closed_forms: bool = True, weibull: bool = True
) -> DataFrame:
    """Return one row per series and family, adding ``family``, ``method`` and the parameters (null if no fit exists).

    Nine families have closed-form estimates, three of which are also maximum-likelihood estimates. The two Weibull
    families are solved numerically.
    """
    fits = _closed_form_fits() if closed_forms else []
    if weibull:
        fits += [_fit_weibull("weibull_min", 1), _fit_weibull("weibull_max", -1)]
    parameters = [
        snap_to_zero(F.col("fit")[name], PARAMETER_TOLERANCE).alias(name)
        for name in PARAMETERS
    ]
    return (
        with_moments(series_df)
        .select(*series_df.columns, F.array(*fits).alias("fits"))
        .select(*series_df.columns, F.inline_outer("fits"))
        .select(*series_df.columns, "family", "method", *parameters)
    )


def with_pearson3_density(
    fits_df: DataFrame, points: Column, x_col: str, margin: float = 0.0
) -> DataFrame:
    """Explode the ``points`` structs and add the Pearson III ``density`` evaluated at their ``x_col`` field.

    ``fits_df`` must have ``mean``, ``std`` and ``skew`` columns. The density is 0 outside the support and within
    ``margin`` scale units of its boundary.
    """
    mean = F.col("mean")
    std = F.col("std")
    skew = snap_to_zero("skew", SYMMETRY_TOLERANCE)
    shape, _, scale = pearson3_as_gamma(skew, mean, std)
    z = (F.col(x_col) - mean) / scale + shape
    density = (
        F.when(skew == 0, normal_density((F.col(x_col) - mean) / std) / std)
        .when(
            z > margin,
            F.exp((shape - 1) * F.log(z) - z - F.col("log_gamma")) / F.abs(scale),
        )
        .when(z <= margin, 0.0)
    )
    points_df = fits_df.withColumn(
        "log_gamma", F.when(skew != 0, log_gamma(shape))
    ).select("*", F.inline(points))
    return points_df.withColumn("density", density).withColumn(
        "density", snap_to_zero("density", MIN_DENSITY)
    )


def pearson3_densities(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Fit Pearson III to each daily series and return the ``density`` at each value (null for a constant series)."""
    series_df = (
        repartition_by_series(df, keys)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(value_col, date_col))).alias("days"))
    )
    fits_df = with_moments(
        series_df.withColumn("values", F.col("days")[value_col]).filter(
            F.size("days") > 0
        )
    )
    return with_pearson3_density(fits_df, F.col("days"), value_col).select(
        *keys, date_col, value_col, "density"
    )
