"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.paths import TemporaryFolder

# Skip the _SUCCESS marker to save a storage request when completion is tracked another way.
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def is_local_mode(spark: SparkSession) -> bool:
    """Return True in local mode, where tasks share the driver's memory and disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_root(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the SparkContext checkpoint directory.

    If neither is set, create a temporary folder in local mode and raise an error otherwise.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder under the shared root and return its path.

    The folder lasts until the current scratch scope exits or, without one, the application ends.
    """
    folder = TemporaryFolder(spark, get_shared_root(spark), f"millrace-{label}")
    _scope.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block. Intended for long-running jobs."""
    token = _scope.set([])
    try:
        yield
    finally:
        created_folders = _scope.get()
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer the actual size.
    """
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.options(**NO_SUCCESS_FILE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
