"""Least-squares logistic growth curve fitting per series.

For a fixed rate and midpoint, the optimal capacity has a closed form. A grid search over those two gives the initial
estimate, which damped Gauss-Newton iterations refine. Re-solving for the capacity after each step avoids slow
convergence on the ill-conditioned loss surface of an outbreak that is still growing exponentially.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.models.series import repartition_by_series
from epitally.tasks import fit_in_blocks, register_pickle_by_value

register_pickle_by_value(__name__)

# Bounds on the capacity (as a multiple of the series maximum), the daily rate and the midpoint in days.
LOWER_BOUNDS = np.array([0.5, 0.001, -365.0])
UPPER_BOUNDS = np.array([100.0, 2.0, 365.0])
MIN_DAYS = 10
GRID_RATES = 20
DESCENT_STEPS = 50

_RESULT_FIELDS = ["capacity", "rate", "midpoint", "rmse"]


def _sigmoid(x, rate, midpoint):
    return 0.5 + 0.5 * np.tanh(rate * (x - midpoint) / 2)


def _best_capacity(cross_moment, second_moment):
    """Return the bounded least-squares capacity, given the weighted means of ``curve * y`` and ``curve**2``."""
    return np.clip(
        cross_moment / (second_moment + 1e-30), LOWER_BOUNDS[0], UPPER_BOUNDS[0]
    )


def _build_grid(last_day):
    """Build the (rate, midpoint) grid. Midpoints are denser at higher rates and exclude fully saturated curves."""
    points = []
    for rate in np.geomspace(LOWER_BOUNDS[1], UPPER_BOUNDS[1], GRID_RATES):
        midpoints = np.arange(-8, min(last_day, UPPER_BOUNDS[2]) * rate + 6, 0.5) / rate
        points += [
            (rate, midpoint)
            for midpoint in np.unique(
                np.clip(midpoints, LOWER_BOUNDS[2], UPPER_BOUNDS[2])
            )
        ]
    return np.array(points)


def _grid_search(x, y, weights):
    days, day_index = np.unique(x, return_inverse=True)
    indices = np.arange(len(x))[:, None], day_index.reshape(x.shape)
    weight_by_day, value_by_day = np.zeros((2, len(x), len(days)))
    np.add.at(weight_by_day, indices, weights)
    np.add.at(value_by_day, indices, weights * y)

    grid = _build_grid(days[-1])
    curves = _sigmoid(days[:, None], *grid.T)
    cross_moment = value_by_day @ curves
    second_moment = weight_by_day @ curves**2
    capacity = _best_capacity(cross_moment, second_moment)
    return grid[
        np.round(capacity * (capacity * second_moment - 2 * cross_moment), 9).argmin(
            axis=1
        )
    ]


def _fit(x, y, weights):
    y_max = y.max(axis=1)
    y = y / y_max[:, None]

    def evaluate_candidate(rate_and_midpoint):
        curve = _sigmoid(x, *rate_and_midpoint.T[..., None])
        capacity = _best_capacity(
            (weights * y * curve).sum(axis=1), (weights * curve**2).sum(axis=1)
        )
        squared_error = (weights * (y - capacity[:, None] * curve) ** 2).sum(axis=1)
        return np.column_stack([capacity, rate_and_midpoint]), squared_error

    params, error = evaluate_candidate(_grid_search(x, y, weights))
    damping = np.full(len(x), 1e-4)
    for _ in range(DESCENT_STEPS):
        capacity, rate, midpoint = params.T[..., None]
        curve = _sigmoid(x, rate, midpoint)
        derivative = capacity * curve * (1 - curve)
        jacobian = np.stack(
            [curve, derivative * (x - midpoint), -derivative * rate], axis=1
        )
        neg_gradient = np.einsum(
            "spd,sd->sp", jacobian, weights * (y - capacity * curve)
        )
        is_free = ~(
            ((params <= LOWER_BOUNDS) & (neg_gradient < 0))
            | ((params >= UPPER_BOUNDS) & (neg_gradient > 0))
        )
        hessian = (
            np.einsum("spd,sqd->spq", jacobian * weights[:, None], jacobian)
            * is_free[:, None]
            * is_free[..., None]
        )
        hessian += np.eye(3) * (hessian * damping[:, None, None] + 1e-18)
        step = np.linalg.solve(hessian, (neg_gradient * is_free)[..., None])[..., 0]
        trial_params, trial_error = evaluate_candidate(
            np.clip(params + step, LOWER_BOUNDS, UPPER_BOUNDS)[:, 1:]
        )
        improved = trial_error < error
        params = np.where(improved[:, None], trial_params, params)
        error = np.where(improved, trial_error, error)
        damping = np.where(improved, np.maximum(damping / 5, 1e-10), damping * 8)
    return params[:, 0] * y_max, params[:, 1], params[:, 2], np.sqrt(error) * y_max


def fit_logistic(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Fit ``capacity / (1 + exp(-rate * (x - midpoint)))`` to each daily series, where x is days since its start.

    Series that are shorter than ``MIN_DAYS``, constant or never positive are excluded.
    """

    @F.pandas_udf(", ".join(f"{name} double" for name in _RESULT_FIELDS))
    def fit_series(x: pd.Series, y: pd.Series) -> pd.DataFrame:
        return fit_in_blocks(_fit, _RESULT_FIELDS, x, y)

    points = F.col("points")
    series_df = (
        repartition_by_series(df, keys)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(date_col, value_col))).alias("points")
        )
    )
    elapsed_days = F.transform(
        points, lambda point: F.datediff(point[date_col], points[0][date_col])
    )
    values = points[value_col]
    return (
        series_df.where(
            (F.size(points) >= MIN_DAYS)
            & (F.array_max(values) > F.greatest(F.array_min(values), F.lit(0)))
        )
        .select(
            *keys,
            F.size(points).cast("bigint").alias("days"),
            fit_series(elapsed_days, values).alias("fit"),
        )
        .select(*keys, "days", "fit.*")
    )
