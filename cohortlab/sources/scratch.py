"""Intermediate tables stored in the cluster's shared checkpoint directory."""

from __future__ import annotations

import atexit
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from cohortlab.session import get_checkpoint_dir
from cohortlab.sources.files import resolve_hadoop_path, remove_owned_folder

_RUN_ID = f"cohortlab-{uuid4().hex}"
_SCOPE: ContextVar[str] = ContextVar("scope", default=_RUN_ID)
_RUN_FOLDERS: dict[str, tuple] = {}
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Spark falls back to sorting at this limit, so it must exceed a nullable boolean's three values.
_MAX_OPEN_FILES = 4


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``, which every executor can reach.

    It lasts until the enclosing :func:`scratch_scope` ends, or else until the program does.
    """
    scratch_dir = f"{get_checkpoint_dir(spark)}/{_SCOPE.get()}"
    if _SCOPE.get() == _RUN_ID and scratch_dir not in _RUN_FOLDERS:
        _RUN_FOLDERS[scratch_dir] = resolve_hadoop_path(spark, scratch_dir)
    return f"{scratch_dir}/{name}-{uuid4().hex}"


@atexit.register
def _remove_run_folders() -> None:
    """Delete this run's scratch directories.

    The file systems are resolved in advance because the session may already be stopped.
    """
    for file_system, hadoop_path in _RUN_FOLDERS.values():
        with suppress(Py4JError, ConnectionError):
            file_system.delete(hadoop_path, True)


def materialize(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, to avoid recomputing a reused result.

    Unlike a cache, the table survives executor loss. Unlike a row-based checkpoint, it supports
    column pruning and row counts from Parquet footers. Filters on the boolean column ``split_by``
    also benefit from partition pruning.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    if split_by is None:
        df.write.parquet(path)
    else:
        with _allow_concurrent_writers(spark):
            df.write.partitionBy(split_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _allow_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task write several partitions concurrently, avoiding the default sort."""
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, max(int(previous_limit), _MAX_OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the block and delete it on exit.

    DataFrames built on scratch tables inside the block must not be used outside it.
    """
    scope_id = f"cohortlab-{uuid4().hex}"
    scratch_dir = f"{get_checkpoint_dir(spark)}/{scope_id}"
    token = _SCOPE.set(scope_id)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        remove_owned_folder(spark, scratch_dir)
