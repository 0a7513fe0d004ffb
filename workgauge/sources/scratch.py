"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from workgauge.datasets import MARKET_ID
from workgauge.errors import InvalidInput
from workgauge.session import changed_setting, is_local, run_concurrently
from workgauge.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_lock = threading.Lock()

# This process writes all its scratch data under one randomly named subdirectory of the checkpoint directory.
_OWN_FOLDER = f"workgauge-{uuid.uuid4().hex}"
_subfolder = ContextVar("subfolder", default="")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    with _scratch_lock:
        configured_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if configured_dir:
            return configured_dir
        if not is_local(spark):
            raise InvalidInput(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        return _get_local_temp_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{_get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def removing_own_results(spark: SparkSession) -> Iterator[None]:
    """Delete this process's scratch directory on exit. Wrap all of the process's work in this context."""
    fs, scratch_dir = files.resolve_hadoop_path(spark, _get_scratch_dir(spark))
    try:
        yield
    finally:
        fs.delete(scratch_dir, True)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's intermediate results to a new subdirectory and delete it on exit."""
    token = _subfolder.set(f"/temporary-{uuid.uuid4().hex}")
    try:
        with removing_own_results(spark):
            yield
    finally:
        _subfolder.reset(token)


def materialize(rows: DataFrame, num_buckets: int | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, for reuse by multiple consumers or the next pass.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer actual sizes. If the rows are
    partitioned by market, set `num_buckets` to the partition count to preserve that partitioning on read.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    if num_buckets:
        return _materialize_bucketed(rows, num_buckets, path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and have Spark clean up the step's shuffle files immediately."""
    with changed_setting(rows.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"):
        return materialize(rows)


def materialize_all(
    tables: Mapping[str, DataFrame], num_buckets: int | None = None
) -> dict[str, DataFrame]:
    """Materialize independent tables concurrently."""
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark,
        {name: partial(materialize, df, num_buckets) for name, df in tables.items()},
    )


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the named aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized_df, observation.get


def _materialize_bucketed(rows: DataFrame, num_buckets: int, path: str) -> DataFrame:
    # Bucketing requires a catalog table. It is external, so the files and the DataFrame stay valid after the drop.
    spark = rows.sparkSession
    table_name = f"workgauge_{uuid.uuid4().hex}"
    try:
        rows.write.bucketBy(num_buckets, MARKET_ID).saveAsTable(
            table_name, "parquet", path=path
        )
        # A union preserves its inputs' partitioning only if their columns are not qualified by a table name.
        return spark.table(table_name).toDF(*rows.columns)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _get_scratch_dir(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{_OWN_FOLDER}{_subfolder.get()}"


@cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="workgauge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"
