"""Session settings. The caller owns the Spark session; the library only fills in defaults."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# For streams whose state grows with their input: RocksDB keeps state on executor disks instead of
# the heap, and changelog checkpointing writes only each micro-batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "quayside",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a UTC session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base_settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Spark's default Parquet timestamp type (INT96) has no statistics for data skipping.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Capturing the Python call site of every column doubles the time to build a query plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    return builder.config(map={**base_settings, **(settings or {})}).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent jobs concurrently to use cores that would otherwise be idle.

    Jobs inherit the caller's job group and share the session, so they must not change its settings.
    Waits for all jobs to finish, then raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor(len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def small_file_settings(spark: SparkSession) -> dict[str, int]:
    """Return Spark settings for reading many small files.

    By default, Spark launches one listing task per file in a batch and reads only 32 files per
    task, because it estimates the cost of opening a file at 4 MiB.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": core_count(spark),
        "spark.sql.files.openCostInBytes": 64 * 1024,
    }


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer partitions than cores to parallelize expensive per-row work."""
    n_cores = core_count(df.sparkSession)
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df
