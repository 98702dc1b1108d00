"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reachline.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared root. It is deleted when the application exits."""
    root = Folder(spark, get_shared_root(spark))
    name = f"reachline-{purpose}-{uuid4().hex}"
    root.make(name)
    root.remove_on_exit(name)
    return root.path(name)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit. Required for long-running jobs."""
    root = Folder(spark, get_shared_root(spark))
    name = f"reachline-steps-{uuid4().hex}"
    token = _enclosing_folder.set(root.path(name))
    try:
        yield
    finally:
        _enclosing_folder.reset(token)
        root.remove(name)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it ends, not at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch and read it back to avoid recomputation and truncate lineage."""
    spark = rows.sparkSession
    path = f"{_enclosing_folder.get() or create_scratch_folder(spark, 'step')}/{uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
