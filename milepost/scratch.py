"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from milepost.folders import Folder, TemporaryFolder
from milepost.session import is_local

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_output_root: ContextVar[str | None] = ContextVar("kept_under", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="milepost-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory that is removed when its ``scratch_scope`` or the application exits."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), label)
    if scope := _scope.get():
        scope.callback(temp_dir.remove)
    return temp_dir.path


def resolve_output_dir(spark: SparkSession, label: str) -> str:
    """Return a plan's output path: under the ``keeping_outputs`` root, or a scratch directory."""
    root = _output_root.get()
    return f"{root}/{label}" if root else create_scratch_dir(spark, label)


@contextmanager
def keeping_outputs(spark: SparkSession, root: str) -> Iterator[None]:
    """Retain plan outputs (tables, quarantined records, summaries) in a new ``root`` directory."""
    if Folder(spark, root).exists():
        raise FileExistsError(f"{root} exists already")
    token = _output_root.set(root.rstrip("/"))
    try:
        yield
    finally:
        _output_root.reset(token)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the block's scratch directories on exit so they don't accumulate in streaming jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, by default in its own session.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
