"""The result type shared by the parsers, holding both accepted and rejected rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ParseResult:
    """Accepted and rejected rows in one DataFrame, so input is parsed once. ``reason`` is null for accepted rows."""

    rows: DataFrame
    accepted_columns: Sequence[str]
    rejected_columns: Sequence[str]

    @property
    def accepted(self) -> DataFrame:
        """The successfully parsed rows."""
        return self.rows.filter(F.col("reason").isNull()).select(*self.accepted_columns)

    @property
    def rejected(self) -> DataFrame:
        """The rejected rows, with their source metadata and rejection ``reason``."""
        return self.rows.filter(F.col("reason").isNotNull()).select(
            *self.rejected_columns, "reason"
        )
