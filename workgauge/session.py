"""Spark session configuration and a helper for running independent actions concurrently."""

import re
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

# Static settings, which must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs share many stages, such as selecting the latest delivery, so a larger cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the cluster or the caller can override.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A shuffled hash join avoids a sort when filtering a table by its much smaller list of latest deliveries.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Time series compress to a few bytes per row, so use smaller partitions than Spark's defaults.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}

# Streaming state grows with the number of markets, so on a cluster it is kept on disk instead of the heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_session_lock = threading.RLock()


def get_running_session() -> SparkSession | None:
    """Return this process's session, regardless of which thread started it, or None if there is none."""
    try:
        return SparkSession.active()
    except PySparkRuntimeError:
        return None


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one with the recommended settings. `master` defaults to spark-submit's."""
    if active_session := get_running_session():
        return active_session
    builder = SparkSession.builder.appName("workgauge").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in (
        DEFAULT_SETTINGS if is_local(spark) else DEFAULT_SETTINGS | CLUSTER_SETTINGS
    ).items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, in a single process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def changed_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. A lock serializes threads so that the original value is always restored."""
    with _session_lock:
        original_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if original_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_value)


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent actions concurrently so that one job's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
        return {key: future.result() for key, future in futures.items()}
