"""Time series windows and upserts for panels of cumulative counts."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epitally.functions.numbers import zero_if_null
from epitally.operators.reshape import union_all


@dataclass(frozen=True)
class TimeSeriesWindow:
    """Window expressions for a panel that has one row per entity and day.

    An entity's row count is bounded by the number of days, so its window partition fits in one task. For tables with
    multiple reports per day, use ``operators.ordering``.
    """

    keys: Sequence[str]
    day: str

    def whole(self) -> WindowSpec:
        """Return an unordered window partitioned by entity."""
        return Window.partitionBy(*self.keys)

    def ordered(self) -> WindowSpec:
        """Return a window partitioned by entity and ordered by day."""
        return self.whole().orderBy(self.day)

    def previous_row(self, column: str) -> Column:
        """Return the value in the entity's previous row, regardless of date gaps."""
        return F.lag(column).over(self.ordered())

    def last_known(self, column: str) -> Column:
        """Return the last non-null value before the current row."""
        return F.last(column, ignorenulls=True).over(
            self.ordered().rowsBetween(Window.unboundedPreceding, -1)
        )

    def days_since_previous(self) -> Column:
        """Return the number of days since the entity's previous row."""
        return F.datediff(self.day, self.previous_row(self.day))

    def days_before(self, column: str, days: int = 1) -> Column:
        """Return the value exactly ``days`` calendar days earlier, or null if that day has no row."""
        if days == 1:
            return F.when(self.days_since_previous() == 1, self.previous_row(column))
        # Only SQL supports a range frame over dates. Ordering by a day number instead would cost a second sort.
        partition = (
            "PARTITION BY " + ", ".join(f"`{key}`" for key in self.keys)
            if self.keys
            else ""
        )
        frame = f"RANGE BETWEEN {days:d} PRECEDING AND {days:d} PRECEDING"
        return F.expr(
            f"first(`{column}`) OVER ({partition} ORDER BY `{self.day}` {frame})"
        )

    def change_from_zero(self, column: str) -> Column:
        """Return the signed day-over-day change, treating missing values as 0. After a gap, this is the full count."""
        return zero_if_null(column) - zero_if_null(self.days_before(column))

    def change_if_known(self, column: str) -> Column:
        """Return the signed day-over-day change, or 0 if either day's value is missing."""
        return zero_if_null(F.col(column) - self.days_before(column))

    def absolute_change(self, column: str) -> Column:
        """Return the absolute change since the previous row, so downward revisions are also positive."""
        return F.abs(F.col(column) - zero_if_null(self.previous_row(column)))

    def running_total(self, column: str) -> Column:
        """Return the cumulative sum up to and including the current day."""
        return F.sum(column).over(self.ordered())

    def days_since_first(self) -> Column:
        """Return the number of calendar days since the entity's first row."""
        return F.datediff(self.day, F.min(self.day).over(self.ordered()))

    def index(self) -> Column:
        """Return the 0-based row index within the series. Missing days are not counted."""
        return F.row_number().over(self.ordered()) - 1


def include_adjacent_days(days: Iterable[date]) -> set[date]:
    """Return the given days plus the day before and the day after each."""
    days = set(days)
    previous_days = {day - timedelta(1) for day in days - {date.min}}
    return days | previous_days | {day + timedelta(1) for day in days - {date.max}}


def compute_upserts(
    existing: DataFrame,
    incoming: DataFrame,
    window: TimeSeriesWindow,
    derive: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the rows that ``incoming`` inserts into or updates in the ``existing`` panel, labeled by ``action``.

    ``derive`` adds columns that depend on an entity's current and previous day, so an incoming row can also update
    the next day's row. ``existing`` only needs to cover the incoming and adjacent days (``include_adjacent_days``).
    """
    row_keys = [*window.keys, window.day]
    value_columns = [name for name in incoming.columns if name not in row_keys]
    compare_columns = [
        name for name in derive(incoming).columns if name not in row_keys
    ]
    is_incoming = F.col("_fresh").isNotNull()
    sides = [
        existing.select(*row_keys, F.struct(*compare_columns).alias("_stored")),
        incoming.select(*row_keys, F.struct(*value_columns).alias("_fresh")),
    ]
    # Match rows by aggregating within the entity's partition so the window below reuses the same shuffle and sort.
    by_entity = union_all(sides).repartition(*window.keys)
    merged = by_entity.groupBy(*row_keys).agg(
        *[F.first(side, True).alias(side) for side in ("_stored", "_fresh")]
    )
    current = {
        name: F.when(is_incoming, F.col("_fresh")[name]).otherwise(
            F.col("_stored")[name]
        )
        for name in value_columns
    }
    return (
        derive(merged.withColumns(current))
        .withColumn("_affected", is_incoming | window.days_before("_fresh").isNotNull())
        .filter(
            F.col("_affected")
            & ~F.col("_stored").eqNullSafe(F.struct(*compare_columns))
        )
        .select(
            *row_keys,
            *compare_columns,
            F.when(F.col("_stored").isNull(), "insert")
            .otherwise("update")
            .alias("action"),
        )
    )
