"""Published tables: Parquet directories that each run fully overwrites, and quarantine tables for rejected input."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from epitally.formats import PARQUET, FileFormat
from epitally.sources.parsed import ParseResult
from epitally.storage import cached, join_path, exists, list_names, move

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """The path and row count of a published table, and a DataFrame that reads it back."""

    path: str
    row_count: int
    table: DataFrame


def publish_table(
    df: DataFrame, folder: str, name: str, file_format: FileFormat = PARQUET
) -> PublishResult:
    """Overwrite the table ``name`` in ``folder`` with ``df`` and log the row count observed during the write.

    If the table already exists, the new rows are written once to a staging directory, which is then swapped in by
    renaming. A row that cannot be written fails the job and leaves the existing table intact. The previous version
    is retained under ``_spare`` until the next run overwrites it.
    """
    spark = df.sparkSession
    path = join_path(folder, name)
    observation = Observation()
    writer = file_format.writer(df.observe(observation, F.count("*").alias("rows")))
    swap_paths = [join_path(folder, "_spare", name, slot) for slot in "ab"]
    if all(exists(spark, swap_path) for swap_path in swap_paths):
        # The previous run was interrupted between its two renames, so both swap paths hold a complete version.
        move(spark, swap_paths[0], path)
    if exists(spark, path):
        backup_path, staging_path = sorted(swap_paths, key=partial(exists, spark))
        writer.save(staging_path)
        move(spark, path, backup_path)
        move(spark, staging_path, path)
    else:
        writer.save(path)
    row_count = observation.get["rows"]
    log.info("Published %d rows to %s", row_count, path)
    return PublishResult(
        path, row_count, file_format.reader(df.sparkSession, df.schema).load(path)
    )


def scan_table_pattern(
    spark: SparkSession, folder: str, pattern: str, schema: StructType
) -> DataFrame:
    """Read all published tables whose full name matches a glob pattern in one scan. The result is empty if none do."""
    return PARQUET.reader(spark, schema).load(
        [join_path(folder, name) for name in list_names(spark, folder, pattern)]
    )


@contextmanager
def setting_aside(parsed: ParseResult, folder: str, name: str) -> Iterator[DataFrame]:
    """Quarantine rejected rows in the table ``name`` and yield the accepted rows, caching to avoid parsing twice."""
    with cached(parsed.rows) as cached_df:
        cached_result = replace(parsed, rows=cached_df)
        publish_table(cached_result.rejected.hint("rebalance"), folder, name)
        yield cached_result.accepted
