"""Shared streaming utilities: landing directories, checkpointed queries, side outputs and backfills."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from epitally.formats import PARQUET
from epitally.operators.cleaning import columns_of_type
from epitally.operators.reshape import union_all
from epitally.operators.selection import split_into_batches
from epitally.session import parallelism, using_settings
from epitally.sinks.publish import publish_table
from epitally.sources.tables import read_document_table, table_schema
from epitally.storage import (
    join_path,
    exists,
    list_names,
    materialize,
    temporary_tables,
    write_control_file,
)

# With no watermark, state holds a row for every key seen. RocksDB keeps it on disk instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark ignores files a week older than the newest it has seen, such as copies with a preserved mtime.
FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d"}


def read_landing_stream(
    spark: SparkSession, landing_dir: str, table_name: str, **options: str
) -> DataFrame:
    """Stream the Parquet files in a landing directory using a raw table's declared schema.

    ``options`` are passed to the file source. For example, ``maxBytesPerTrigger`` splits a backlog into micro-batches.
    """
    return (
        spark.readStream.schema(table_schema(table_name))
        .options(**{**FILE_SOURCE_OPTIONS, **options})
        .parquet(str(landing_dir))
    )


def batch_dir_name(batch_id: int) -> str:
    """Return the partition directory name for a micro-batch's output."""
    return f"batch={batch_id}"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch ID. A retry overwrites its own partition, so appends are idempotent."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its partition."""
        publish_table(df, self.path, batch_dir_name(batch_id))

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches."""
        paths = [self.path] if exists(self.spark, self.path) else []
        return (
            PARQUET.reader(self.spark, self.schema)
            .load(paths)
            .select(*self.schema.names)
        )


def run_until_caught_up(
    stream: DataFrame,
    out_dir: str,
    job: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with the new or updated rows of each available micro-batch, then stop.

    After a failure Spark replays the unfinished batch with the same ID, so ``process_batch`` must be idempotent. Any
    temporary tables it creates are released after each batch.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            process_batch(batch_df, batch_id)

    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(parallelism(stream.sparkSession))
    }
    with using_settings(
        stream.sparkSession, {**STATE_STORE_SETTINGS, **shuffle_settings}
    ):
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_with_cleanup)
            .option("checkpointLocation", join_path(out_dir, "_checkpoints", job))
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def run_streaming_aggregation(
    aggregated_df: DataFrame,
    out_dir: str,
    job: str,
    merge_updates: Callable[[DataFrame], None],
    **side_outputs: DataFrame,
) -> None:
    """Pass each micro-batch's updated groups to ``merge_updates`` and append ``side_outputs`` to their own tables.

    All outputs are unioned into one query, so they share a checkpoint and stay consistent. Each batch is first staged
    to Parquet. This updates the state exactly once and lets the merge use adaptive query execution, which Spark
    disables for stateful plans.
    """
    spark = aggregated_df.sparkSession
    outputs = {"changed": aggregated_df, **side_outputs}
    staging_path = join_path(out_dir, "_latest_batch", job)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        PARQUET.writer(batch_df).save(staging_path)
        staged_df = PARQUET.reader(spark, batch_df.schema).load(staging_path)
        output_dfs = {
            name: staged_df.filter(F.isnotnull(name)).select(f"{name}.*")
            for name in outputs
        }
        merge_updates(output_dfs["changed"])
        for name in side_outputs:
            publish_table(
                output_dfs[name], join_path(out_dir, name), batch_dir_name(batch_id)
            )

    combined_stream = union_all(
        stream.select(F.struct("*").alias(name)) for name, stream in outputs.items()
    )
    run_until_caught_up(combined_stream, out_dir, job, process_batch)


def stage_new_rows(df: DataFrame, landing_dir: str, waves: int) -> Iterator[DataFrame]:
    """Stage rows whose ID (the first column) is not yet in ``landing_dir``, yielding its stream after each batch.

    A batch is committed once its marker file is written. A batch interrupted before then is rewritten.
    """
    spark, id_column = df.sparkSession, df.columns[0]
    reader = spark.readStream.schema(df.schema).options(**FILE_SOURCE_OPTIONS)
    if num_committed := len(list_names(spark, landing_dir, "_wave_*_delivered")):
        staged_df = PARQUET.reader(spark, df.schema).load(
            [join_path(landing_dir, f"wave_{i + 1}") for i in range(num_committed)]
        )
        new_ids = materialize(
            df.select(id_column).join(staged_df, id_column, "left_anti")
        )
        if new_ids.isEmpty():
            yield reader.parquet(join_path(landing_dir, "wave_*"))
            return
        df = df.join(new_ids, id_column, "left_semi")
    sort_columns = [*columns_of_type(df, TimestampNTZType), id_column]
    for batch_number, batch_df in enumerate(
        split_into_batches(df, sort_columns, waves), start=num_committed + 1
    ):
        PARQUET.writer(batch_df).save(join_path(landing_dir, f"wave_{batch_number}"))
        write_control_file(
            spark, join_path(landing_dir, f"_wave_{batch_number}_delivered"), "yes"
        )
        yield reader.parquet(join_path(landing_dir, "wave_*"))


def backfill(
    spark: SparkSession, data_dir: str, out_dir: str, table_name: str, waves: int
) -> Iterator[DataFrame]:
    """Replay a stored table as a stream. Each run adds the rows not yet staged, regardless of their age."""
    return stage_new_rows(
        read_document_table(spark, data_dir, table_name, waves),
        join_path(out_dir, "inboxes", table_name),
        waves,
    )
