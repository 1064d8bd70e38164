"""Date-partitioned tables in which a job overwrites only the partitions it changes."""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epitally.formats import PARQUET, FileFormat
from epitally.operators.joins import skew_aware_anti_join
from epitally.session import using_settings
from epitally.storage import (
    join_path,
    list_names,
    read_control_file,
    write_control_file,
)

# Each date partition needs its own file regardless of size, so avoid coalescing all the small ones into one task.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"
}


def collect_distinct_days(df: DataFrame, date_column: str) -> set[date]:
    """Collect the distinct non-null dates in a column. The result is small, with at most one value per calendar day."""
    return {row[0] for row in df.select(date_column).dropna().distinct().collect()}


@dataclass(frozen=True)
class DailyTable:
    """A date-partitioned table that any Spark reader can scan. Only the table's single writer uses this class.

    Spark overwrites partitions one at a time, so an interrupted merge could lose rows that existed only in the old
    files. A merge therefore stages the complete partitions and writes a pending marker; the next run completes any
    pending swap before doing anything else.
    """

    spark: SparkSession
    path: str
    schema: StructType
    day: str = "report_date"
    file_format: FileFormat = PARQUET

    def is_started(self) -> bool:
        """Return whether the initial load has completed and so does not need to be repeated."""
        return bool(read_control_file(self.spark, self._started_note))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all partitions, or only those for ``days``. The result is empty before the first write."""
        partitions = self._partitions()
        if days is None:
            paths = [self.path] if partitions else []
        else:
            paths = [
                join_path(self.path, name)
                for name in partitions & {f"{self.day}={day}" for day in days}
            ]
        reader = self.file_format.reader(self.spark, self.schema)
        return (
            (reader.option("basePath", self.path) if paths else reader)
            .load(paths)
            .select(*self.schema.names)
        )

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``, leaving the others unchanged."""
        self._finish_pending()
        self._write_days(df)
        write_control_file(self.spark, self._started_note, "yes")

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``, which must include the partition column. ``df`` is evaluated more than once."""
        if not self._partitions():
            self.replace_days(df)
        elif days := collect_distinct_days(df, self.day):
            self._stage(
                self.read(days).join(df, list(keys), "left_anti").unionByName(df)
            )
            self._swap(emptied=set())

    def supersede(self, stale_df: DataFrame, new_df: DataFrame) -> None:
        """Delete the stored rows that match ``stale_df`` on all of its columns, then insert ``new_df``.

        ``stale_df`` must include the partition column. Use this when a group of rows is replaced by more, fewer or no
        rows, or when a row moves to another partition.
        """
        if not self._partitions():
            self.replace_days(new_df)
        elif days := collect_distinct_days(
            stale_df.select(self.day).union(new_df.select(self.day)), self.day
        ):
            self._stage(
                skew_aware_anti_join(
                    self.read(days), stale_df, stale_df.columns
                ).unionByName(new_df)
            )
            self._swap(
                emptied=days - collect_distinct_days(self._read_staged(), self.day)
            )

    @property
    def _staged(self) -> str:
        return join_path(self.path, "_merge", "staged")

    @property
    def _pending_note(self) -> str:
        return join_path(self.path, "_merge", "pending")

    @property
    def _started_note(self) -> str:
        return join_path(self.path, "_started")

    def _partitions(self) -> set[str]:
        self._finish_pending()
        return set(list_names(self.spark, self.path, f"{self.day}=*"))

    def _write_days(self, df: DataFrame) -> None:
        rebalanced_df = df.select(*self.schema.names).hint("rebalance", self.day)
        writer = self.file_format.writer(rebalanced_df).option(
            "partitionOverwriteMode", "dynamic"
        )
        with using_settings(df.sparkSession, SMALL_PARTITION_SETTINGS):
            writer.partitionBy(self.day).save(self.path)

    def _stage(self, merged_df: DataFrame) -> None:
        PARQUET.writer(merged_df).save(self._staged)

    def _read_staged(self) -> DataFrame:
        return PARQUET.reader(self.spark, self.schema).load(self._staged)

    def _swap(self, emptied: set[date]) -> None:
        write_control_file(
            self.spark,
            self._pending_note,
            json.dumps({"emptied": sorted(map(str, emptied))}),
        )
        self._finish_pending()

    def _finish_pending(self) -> None:
        pending = read_control_file(self.spark, self._pending_note)
        if not pending:
            return
        staged_df = self._read_staged()
        self._write_days(staged_df)
        for day in json.loads(pending)["emptied"]:
            self.file_format.writer(staged_df.drop(self.day).limit(0)).save(
                join_path(self.path, f"{self.day}={day}")
            )
        write_control_file(self.spark, self._pending_note, "")
