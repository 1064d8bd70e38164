"""Growth curve classification for daily time series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.curves import GrowthCurves
from epitally.functions.numbers import snap_to_zero
from epitally.operators.timeseries import TimeSeriesWindow

MIN_DAYS = 3

# Results and RMSE differences below this threshold are treated as zero.
TOLERANCE = 1e-6


def _rmse(actual: Column, predicted: Column) -> Column:
    return F.sqrt(F.avg((actual - predicted) ** 2))


def find_closest_curve(
    df: DataFrame,
    window: TimeSeriesWindow,
    value: str,
    curves: GrowthCurves = GrowthCurves(),
) -> DataFrame:
    """Compute each series' RMSE against the candidate curves, and name the best one in ``closest``.

    The candidates are the fixed curves and a line whose slope is the series' mean daily change.
    """
    x = F.col("x")
    indexed = df.withColumns(
        {"x": window.index(), "change": window.absolute_change(value)}
    )
    indexed = indexed.withColumn("mean_change", F.avg("change").over(window.whole()))
    candidates = {**curves.fixed(x), "mean_slope": curves.line(x, F.col("mean_change"))}
    errors = indexed.groupBy(*window.keys).agg(
        F.count("*").alias("days"),
        *[
            _rmse(F.col(value), curve).alias(f"{name}_rmse")
            for name, curve in candidates.items()
        ],
    )
    min_rmse = F.least(*[f"{name}_rmse" for name in candidates])
    closest = F.coalesce(
        *[F.when(F.col(f"{name}_rmse") == min_rmse, name) for name in candidates]
    )
    return errors.withColumn("closest", closest)


def compare_growth_fits(
    df: DataFrame, window: TimeSeriesWindow, value: str
) -> DataFrame:
    """Fit linear and log-linear regressions to each series' positive values, and report which is ``better`` by RMSE."""
    x = F.col("x")
    y = F.col(value)
    series_window = window.whole()
    # Take logarithms relative to the first value to preserve precision when values are large and nearly constant.
    log_growth = F.log(y / F.col("first_value"))
    coefficients = {
        "intercept": F.regr_intercept(y, x).over(series_window),
        "slope": F.regr_slope(y, x).over(series_window),
        "log_level": F.regr_intercept(log_growth, x).over(series_window),
        "log_factor": F.regr_slope(log_growth, x).over(series_window),
    }
    results = {
        "intercept": F.first("intercept"),
        "slope": F.first("slope"),
        "start_level": F.first(F.col("first_value") * F.exp("log_level")),
        "daily_factor": F.exp(F.first("log_factor")),
        "linear_rmse": _rmse(y, F.col("intercept") + F.col("slope") * x),
        "exponential_rmse": _rmse(
            y,
            F.col("first_value") * F.exp(F.col("log_level") + F.col("log_factor") * x),
        ),
    }
    is_exponential = F.col("linear_rmse") - F.col("exponential_rmse") > TOLERANCE
    return (
        df.filter(y > 0)
        .withColumns(
            {
                "x": window.days_since_first(),
                "first_value": F.first(y).over(window.ordered()),
            }
        )
        .withColumns(coefficients)
        .groupBy(*window.keys)
        .agg(
            F.count("*").alias("days"),
            *[
                snap_to_zero(result, TOLERANCE).alias(name)
                for name, result in results.items()
            ],
        )
        .filter(F.col("days") >= MIN_DAYS)
        .withColumn("better", F.when(is_exponential, "exponential").otherwise("linear"))
    )
