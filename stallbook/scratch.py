"""Scratch storage for intermediate results, kept in a shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stallbook.session import is_local
from stallbook.sources.files import HadoopFileSystem

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="stallbook-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new scratch folder path, cleaned up when the application or the enclosing scope exits."""
    if scope_folder := _scope_folder.get():
        return _generate_unique_path(scope_folder, purpose)
    folder = _generate_unique_path(get_shared_folder(spark), purpose)
    HadoopFileSystem(spark).make_folder_until_exit(folder)
    return folder


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder under the shared folder and delete it on exit."""
    folder = _generate_unique_path(get_shared_folder(spark), purpose)
    with HadoopFileSystem(spark).new_folder(folder):
        yield folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate in long-running jobs."""
    with passing_folder(spark, "scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and read them back.

    Use this for results that are read more than once. Unlike a cache, the files survive executor loss.
    They also give the optimizer accurate size statistics, so only small results are broadcast.
    Set ``partition_by`` to enable partition pruning on that column.
    """
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    rows.write.parquet(folder, mode="append", partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


def _generate_unique_path(parent: str, purpose: str) -> str:
    return f"{parent.rstrip('/')}/stallbook-{purpose}-{uuid.uuid4().hex}"
