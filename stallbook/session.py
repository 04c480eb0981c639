"""SparkSession creation and configuration, and helpers for running jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from itertools import takewhile
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# Runtime defaults that the plans rely on. Values set by the user take precedence.
PLAN_SETTINGS = {
    # Split skewed join partitions at lower thresholds, even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Streams accept arbitrarily late data, so their state must not be limited by the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# String IDs are slow to sort, so allow a shuffled hash join when all partitions on one side are small.
# Hash joins cannot spill, so these settings apply only when each task has enough memory.
HASH_JOIN_SETTINGS = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}
HASH_JOIN_TASK_MB = 1000

# Settings that only take effect when the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for this library. ``master`` defaults to the cluster's setting."""
    builder = SparkSession.builder.appName("stallbook").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply runtime defaults suited to the session without overriding existing settings."""
    settings = dict(PLAN_SETTINGS)
    if _memory_per_task_mb(spark) >= HASH_JOIN_TASK_MB:
        settings |= HASH_JOIN_SETTINGS
    if is_local(spark):
        # Spark's default of 200 shuffle partitions would also produce 200 files per bucketed table.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
        # Python workers don't inherit the driver's sys.path. On a cluster, the package is shipped with --py-files.
        spark.sparkContext.environment.setdefault(
            "PYTHONPATH", str(Path(__file__).parents[1])
        )
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _memory_per_task_mb(spark: SparkSession) -> float:
    conf = spark._jsc.getConf()
    if is_local(spark):
        return (
            conf.getSizeAsMb("spark.driver.memory", "1g")
            / spark.sparkContext.defaultParallelism
        )
    return conf.getSizeAsMb("spark.executor.memory", "1g") / conf.getInt(
        "spark.executor.cores", 1
    )


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with a copy of the current settings. Temporary views and later changes are isolated."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        if new_session.conf.isModifiable(key):
            new_session.conf.set(key, value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so executors don't sit idle waiting for straggler tasks."""
    with started_side_by_side(spark, actions) as futures:
        return [future.result() for future in futures]


@contextmanager
def started_side_by_side(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> Iterator[list[Future]]:
    """Submit actions to a thread pool and yield their futures. Unfinished actions are cancelled on exit."""
    job_tag = f"stallbook-{uuid.uuid4().hex}"

    def run_with_job_tag(action: Callable[[], Result]) -> Result:
        spark.sparkContext.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor() as pool:
        inherit_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_session(run_with_job_tag), action)
            for action in actions
        ]
        try:
            yield futures
        finally:
            # An action may be between Spark jobs, so keep cancelling until it stops.
            while running := [
                future for future in futures if not (future.cancel() or future.done())
            ]:
                spark.sparkContext.cancelJobsWithTag(job_tag)
                wait(running, timeout=0.1)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, from driver-side rows and a DDL schema."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def summarize_error(error: Exception) -> str:
    """Return the error message without the JVM stack trace that Spark appends."""
    lines = takewhile(
        lambda line: not line.startswith(("\tat ", "JVM stacktrace")),
        str(error).splitlines(),
    )
    return " ".join(line.strip() for line in lines).strip() or type(error).__name__
