"""Reference growth curves for comparison with outbreak data."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GrowthCurves:
    """Reference curves for a cumulative series over day index ``x``. Nothing is fitted; defaults match the charts."""

    intercept: float = 10.0
    slope: float = 1000.0
    daily_factor: float = 1.18
    capacity: float = 30000.0
    rate: float = 0.5
    midpoint: float = 20.0

    def line(self, x: Column, slope: Column | float) -> Column:
        """Evaluate the line with the configured intercept and the given slope."""
        return self.intercept + slope * x

    def fixed(self, x: Column) -> dict[str, Column]:
        """Return the linear, exponential and logistic curves, keyed by name."""
        return {
            "linear": self.line(x, self.slope),
            "exponential": self.intercept + F.pow(self.daily_factor, x),
            "logistic": self.capacity / (1 + F.exp(-self.rate * (x - self.midpoint))),
        }
