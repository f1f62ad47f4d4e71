"""Incremental ingestion of new files from a folder or new loads from an upstream table."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.sources import paths
from millrace.sources.tables import IncrementalTable, Table

# Writes a DataFrame under a load id and returns the row count. Repeating a load id is a no-op.
LoadFunction = Callable[[DataFrame, str], int]

_STARTED = "files-"
_FINISHED = "finished-"
_UP_TO = "up-to-"


class FileLedger:
    """Tracks which files have been ingested. A rewritten file is treated as a new file.

    A load's files are recorded before its rows are written. An interrupted load is retried with
    the same files and load id, even if more files have arrived since.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        schema = "path string, length bigint, modificationTime timestamp"
        self.files = IncrementalTable(spark, path, schema)

    def load_new_files(
        self, source_path: str, schema: str | None, load_fn: LoadFunction
    ) -> int:
        """Load unprocessed Parquet files from ``source_path`` and return the row count written."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        listing_df = reader.load(paths.require_exists(self.spark, source_path)).select(
            *self.files.schema.names
        )
        resumed_count = self._finish(source_path, schema, load_fn)
        new_files_df = listing_df.join(
            self.files.read(), listing_df.columns, "left_anti"
        )
        self.files.add(new_files_df, f"{_STARTED}{self.files.version()}")
        return resumed_count + self._finish(source_path, schema, load_fn)

    def _finish(
        self, source_path: str, schema: str | None, load_fn: LoadFunction
    ) -> int:
        load_id = self.files.last_load_id()
        if not load_id.startswith(_STARTED):
            return 0
        pending_df = self.files.read(self.files.folders_added(load_id))
        # Safe to collect: Spark needs the same file list on the driver to plan the scan anyway.
        files = [path for (path,) in pending_df.select("path").collect()]
        rows_written = (
            load_fn(self._scan(files, source_path, schema), load_id) if files else 0
        )
        self.files.adopt(None, [], f"{_FINISHED}{load_id}")
        return rows_written

    def _scan(
        self, files: list[str], source_path: str, schema: str | None
    ) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        base_path = f"{paths.qualify_path(self.spark, source_path)}/"
        # Without basePath, reading an explicit file list drops partition columns such as "day=1".
        if all(
            file.startswith(base_path) and "=" in file.removeprefix(base_path)
            for file in files
        ):
            reader = reader.option("basePath", base_path)
        return reader.parquet(
            *[re.sub(r"[][{}*?\\]", r"\\\g<0>", file) for file in files]
        )


def get_sync_load_id(source: Table) -> str:
    """Return the load id that marks a derived table as synced to the current ``source`` version."""
    return f"{_UP_TO}{source.version()}"


def sync_derived_table(derived: Table, source: Table, load_fn: LoadFunction) -> int:
    """Call ``load_fn`` with the rows added to ``source`` since ``derived`` was last synced.

    Rows rewritten by compaction are redelivered, so ``load_fn`` must not double-count them.
    """
    synced_version = int(derived.last_load_id().removeprefix(_UP_TO) or 0)
    folders = source.folders_since(synced_version)
    return load_fn(source.read(folders), get_sync_load_id(source)) if folders else 0
