"""SparkSession setup, and helpers for parallelism, concurrent actions and temporary config overrides."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_ACTIONS = 6

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """A session whose master, resources and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    return (
        SparkSession.builder.appName("epitally")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def create_local_session(
    cores: int | None = None,
    memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core."""
    cores = cores or os.cpu_count() or 1
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return create_cluster_session({**local_settings, **(settings or {})})


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def parallelism(spark: SparkSession) -> int:
    """Return the target task count for a wide stage. Spark's default of 200 suits a cluster, not local mode."""
    default = "1" if is_local(spark) else "200"
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", default)),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> None:
    """Run independent Spark actions concurrently, so that stages with few tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]:
            future.result()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
