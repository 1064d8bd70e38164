"""File system helpers for the cluster's shared storage, and scratch space for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from epitally.session import is_local, using_settings

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be any URI that Spark can read."""
    return "/".join([str(folder).rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of the entries in ``folder`` that fully match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, join_path(folder, pattern))
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(hadoop_path)
    )
    # Join the paths in the JVM so a long listing takes one Py4J call instead of several per entry.
    listing = (
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0") if paths else ""
    )
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a fully qualified URI that resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    (file_system, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if file_system.exists(dst_path) or not file_system.rename(src_path, dst_path):
        raise OSError(f"{source} could not be moved to {target}.")


def read_control_file(spark: SparkSession, path: str) -> str | None:
    """Read a small control file as text, or return None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_control_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small control file with ``text``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="epitally-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Make a new, empty folder under ``spark.checkpoint.dir``. It lasts until the application ends."""
    path = join_path(_scratch_root(spark), f"epitally-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output directory: ``out_dir`` if given, otherwise a new scratch directory."""
    return str(out_dir) if out_dir else create_scratch_dir(spark)


class ScratchTable:
    """A DataFrame materialized once to a private scratch directory and exposed as ``rows``."""

    def __init__(self, df: DataFrame):
        self._folder = create_scratch_dir(df.sparkSession)
        path = join_path(self._folder, "rows")
        df.write.parquet(path)
        self.rows = df.sparkSession.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete this table's scratch directory. ``rows`` cannot be read afterwards."""
        file_system, hadoop_path = _resolve_hadoop_path(
            self.rows.sparkSession, self._folder
        )
        if file_system.delete(hadoop_path, True):
            file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the scratch tables that the current thread created with ``materialize`` inside the block."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. This truncates its lineage and survives executor loss.

    The table is deleted when the enclosing ``temporary_tables`` block exits or, without one, at application exit.
    """
    table = ScratchTable(df)
    if stack := _cleanup_stack.get():
        stack.callback(table.release)
    return table.rows


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` while the block writes it to multiple sinks. Lost partitions are recomputed."""
    with using_settings(
        df.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
