"""Spark session setup and helpers for checkpointing intermediate results."""

import atexit
import shutil
import sys
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from posixpath import normpath
from urllib.parse import urlsplit
from uuid import uuid4
from weakref import WeakSet

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by a hot location, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single run or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The labels stream keeps one reply per location in state, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Listing a year or two of daily partitions on the driver is faster than launching a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "800",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_materialized: WeakSet[DataFrame] = WeakSet()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. Master, memory and partition counts are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def _local_checkpoint_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="meteoseries-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the context if needed.

    The path comes from `spark.checkpoint.dir`. The setting is optional only in local mode,
    which falls back to a temporary directory that is removed when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir is None and current_dir is not None:
        return current_dir
    if configured_dir is None and not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    checkpoint_dir = configured_dir or _local_checkpoint_dir()
    if (
        current_dir is None
        or f"{normpath(urlsplit(checkpoint_dir).path)}/" not in current_dir
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/meteoseries-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a path from `new_scratch_path` and delete it when the `with` block exits."""
    scratch_dir = new_scratch_path(spark)
    try:
        yield scratch_dir
    finally:
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, unless it is already materialized.

    Unlike a cache, the checkpoint survives executor loss and is unaffected when its source
    tables are overwritten.
    """
    if rows not in _materialized:
        get_checkpoint_dir(rows.sparkSession)
        rows = rows.checkpoint()
        _materialized.add(rows)
    return rows


def _attach_observation(
    rows: DataFrame, aggregates: tuple[Column, ...]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metrics = (
        aggregate.alias(f"value_{index}") for index, aggregate in enumerate(aggregates)
    )
    return rows.observe(observation, *metrics), observation


def collect_aggregates(rows: DataFrame, *aggregates: Column) -> tuple:
    """Compute small `aggregates` in one pass without a shuffle. All columns of `rows` are read."""
    observed_df, observation = _attach_observation(rows, aggregates)
    observed_df.write.format("noop").mode("overwrite").save()
    return tuple(observation.get.values())


def materialize_with_aggregates(rows: DataFrame, *aggregates: Column) -> tuple:
    """Return the materialized DataFrame followed by the values of `aggregates`, computed in the same pass."""
    if rows in _materialized:
        return rows, *collect_aggregates(rows, *aggregates)
    observed_df, observation = _attach_observation(rows, aggregates)
    return materialize(observed_df), *observation.get.values()


def ship_code_with_tasks() -> None:
    """Pickle this package's functions by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
