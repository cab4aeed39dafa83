"""Helpers for storing intermediate data and running independent job steps concurrently."""

import logging
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sensorgrid.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")

_log = logging.getLogger(__name__)
_setup_lock = threading.Lock()
_temporary_paths: ContextVar[list[str]] = ContextVar("short_lived_intermediates")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_folder or tempfile.mkdtemp(prefix="sensorgrid-")
            )
    return (configured_folder or sc.getCheckpointDir()).rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None, label: str) -> str:
    """Return `output` if given, otherwise a unique path inside the shared folder."""
    folder = output or f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    _log.info("Writing %s to %s", label, folder)
    return folder


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back, so it is computed once and survives executor loss.

    Downstream reads benefit from column pruning, and from partition pruning on `partition_by`.
    """
    folder = f"{get_shared_folder(df.sparkSession)}/intermediate-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(folder)
    _temporary_paths.get([]).append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def releasing_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `materialize` wrote in the block. DataFrames that read them become invalid."""
    folders: list[str] = []
    token = _temporary_paths.set(folders)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for folder in folders:
            FileSystem(spark).remove_own(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Faster to write but slower to read than `materialize`, which suits small DataFrames."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def repartition_across_cores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition small, compute-heavy groups across all cores. Spark would otherwise coalesce them into one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, so that straggler tasks in one step do not leave the cluster idle."""
    with ThreadPoolExecutor(thread_name_prefix="sensorgrid") as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
