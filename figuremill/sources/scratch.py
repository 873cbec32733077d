"""Scratch storage in the cluster's shared checkpoint directory.

Data written here survives executor loss and is deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from figuremill.sources.filesystem import FileSystem

_session_folders: dict[str, str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory set in ``spark.checkpoint.dir`` or on the SparkContext.

    The setting is required except in local mode, which falls back to the system temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )


def _session_folder(spark: SparkSession) -> str:
    parent_dir = get_checkpoint_dir(spark)
    if parent_dir not in _session_folders:
        _session_folders[parent_dir] = FileSystem(
            spark, parent_dir
        ).make_session_folder(parent_dir)
    return _session_folders[parent_dir]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage."""
    return (
        f"{_block_folder.get() or _session_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch files on exit. Streaming jobs need this cleanup after every micro-batch."""
    parent_dir = _session_folder(spark)
    with FileSystem(spark, parent_dir).temporary_folder(parent_dir) as temp_dir:
        token = _block_folder.set(temp_dir)
        try:
            yield
        finally:
            _block_folder.reset(token)


def materialise(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back, so it is computed only once.

    This truncates the lineage and replaces the optimiser's size estimate with the size on disk, so
    downstream joins broadcast the result only if it is actually small.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    if partition_by:
        df = df.hint("rebalance", partition_by)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)
