"""Helpers for running NumPy code inside Spark tasks."""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle

SERIES_PER_BLOCK = 64
WIDTH_STEP = 32


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def fit_in_blocks(
    fit: Callable, output_columns: Sequence[str], *columns: pd.Series
) -> pd.DataFrame:
    """Apply a vectorized ``fit(*matrices, weights)`` to array columns, one block of series at a time.

    Each series is a row of each matrix, padded with its last value. Its weights sum to 1 and are 0 on the padding.
    Padding depends only on the series' own length, so results are independent of the other series in the batch.
    Null and empty series produce nulls.
    """
    lengths = np.array(
        [0 if series is None else len(series) for series in columns[0]], dtype=int
    )
    padded_widths = -(-lengths // WIDTH_STEP) * WIDTH_STEP
    results = np.full((len(lengths), len(output_columns)), np.nan)
    for width in np.unique(padded_widths[padded_widths > 0]):
        bucket_rows = np.flatnonzero(padded_widths == width)
        for block_rows in np.split(
            bucket_rows, range(SERIES_PER_BLOCK, len(bucket_rows), SERIES_PER_BLOCK)
        ):
            block_lengths = lengths[block_rows, None]
            flat_indices = (
                np.cumsum(block_lengths, axis=0)
                - block_lengths
                + np.minimum(np.arange(width), block_lengths - 1)
            )
            matrices = [
                np.concatenate(column.to_numpy()[block_rows]).astype(float)[
                    flat_indices
                ]
                for column in columns
            ]
            results[block_rows] = np.column_stack(
                fit(*matrices, (np.arange(width) < block_lengths) / block_lengths)
            )
    return pd.DataFrame(results, columns=list(output_columns))
