"""Helpers for composing column expressions."""

import json
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert ``value`` to a Column. A string is an exact top-level column name, including any dots or backticks."""
    return (
        F.col("`" + value.replace("`", "``") + "`") if isinstance(value, str) else value
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters reuse its result instead of recomputing it.

    The optimizer pushes a filter below a projection by inlining the projected expression, which doubles the cost of
    parsing. A single-element generator acts as a barrier to predicate pushdown.
    """
    return F.explode_outer(F.array(value))


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a single literal from a list or dict, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
