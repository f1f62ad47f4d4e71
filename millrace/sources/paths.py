"""File utilities for any Hadoop-compatible filesystem (HDFS, object stores, local)."""

import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that any process can resolve."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basenames of all paths matching a glob, in ascending order."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def get_last_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the last entry of ``list_matching_names``, or None, without fetching the others."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[-1].getPath().getName() if statuses else None


def require_exists(spark: SparkSession, pattern: str) -> str:
    """Return ``pattern``, or fail fast with ``FileNotFoundError`` if it matches nothing."""
    if get_last_matching_name(spark, pattern) is None:
        raise FileNotFoundError(f"Input not found: {pattern}")
    return pattern


def find_unused_path(spark: SparkSession, path: str) -> str:
    """Return the first unused path of ``path``, ``path-2``, ``path-3``, ... to avoid overwrites."""
    candidate, attempt = path, 1
    while exists(spark, candidate):
        attempt += 1
        candidate = f"{path}-{attempt}"
    return candidate


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


class TemporaryFolder:
    """A uniquely named temporary folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately. Nothing else in the package deletes files."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Raise ``OSError`` if ``target`` exists or the rename fails."""
    fs, hadoop_path = _resolve(spark, source)
    if exists(spark, target) or not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move(spark, temp_path, path)
