"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, and a folder cannot be overwritten while it is being read. Each
write therefore goes to a new folder and is committed by a manifest listing the table's folders::

    load=0000000002-5f1c0a9e/event_date=2024-07-01/part-00000.parquet
    _versions/0000000002
    _loads/<hash of a load id>/0000000002

This module never deletes data. Earlier versions stay readable, and ``retired_folders`` lists what a
retention policy may clean up. Concurrent writers are not supported.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from millrace.sources import paths
from millrace.sources.files import to_struct_type, create_literal_df
from millrace.sources.workspace import NO_SUCCESS_FILE

# Load ids reserved for internal commits.
_CREATED = "(created)"
_COMPACTED = "(compacted)"


class _Version(NamedTuple):
    """The manifest of one table version.

    ``created`` and ``compacted`` are the version numbers of the latest creation and compaction.
    """

    folders: Sequence[str] = ()
    load_id: str = ""
    named_loads: int = 0
    last_named_load: str = ""
    created: int = 0
    compacted: int = 0


def _load_prefix(version: int) -> str:
    return f"load={version:010d}-"


class Table:
    """A versioned Parquet table with an explicit schema. It reads as empty until the first write.

    ``partition_by`` names the partition column and ``sort_by`` sorts rows within each file,
    enabling partition pruning and row group skipping. Writes never shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType = StructType(),
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = to_struct_type(schema)
        self.partition_by = partition_by
        self.sort_by = tuple(sort_by)
        self._latest = 0
        self._last_read = (0, _Version())

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Table":
        """Open an existing table, inferring its schema and partitioning from its files."""
        folders = cls(spark, paths.require_exists(spark, path)).folders()
        if not folders:
            return cls(spark, path)
        latest_df = (
            spark.read.option("basePath", path)
            .parquet(f"{path}/{folders[-1]}")
            .drop("load")
        )
        partition_by = folders[-1].partition("/")[2].partition("=")[0]
        return cls(spark, path, latest_df.schema, partition_by or None)

    def create(self, recreate: bool = False) -> None:
        """Create the table if it does not exist. With ``recreate``, reset it to empty."""
        if recreate or not self.version():
            self._publish([], _CREATED)

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        # Versions are contiguous, so exponential search finds the latest without listing them all.
        step = 1
        while step:
            found = paths.exists(self.spark, self._version_path(self._latest + step))
            self._latest += step * found
            step = step * 2 if found else step // 2
        return self._latest

    def folders(self, version: int | None = None) -> list[str]:
        """Return the folders in ``version`` (default: latest), relative to the table path."""
        return list(self._read_version(version).folders)

    def folders_since(self, version: int) -> list[str]:
        """Return the current folders that were written after ``version``."""
        return [
            folder for folder in self.folders() if folder >= _load_prefix(version + 1)
        ]

    def partitions(self) -> dict[str, list[str]]:
        """Group the current folders by partition value, using "" for an unpartitioned table."""
        folders_by_partition: dict[str, list[str]] = {}
        for folder in self.folders():
            folders_by_partition.setdefault(
                folder.partition(f"/{self.partition_by}=")[2], []
            ).append(folder)
        return folders_by_partition

    def retired_folders(self) -> list[str]:
        """Return paths not in the current version: replaced, expired or never committed."""
        load_folders = paths.list_matching_names(self.spark, f"{self.path}/load=*")
        all_folders = {
            folder
            for load_folder in load_folders
            for folder in self._folders_of(load_folder)
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(all_folders - set(self.folders()))
        ]

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current snapshot of the table, or only the given folders."""
        folders = self.folders() if folders is None else folders
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(*[f"{self.path}/{folder}" for folder in folders])
        return df.select(*self.schema.names)

    def has_load(self, load_id: str) -> bool:
        """Return whether ``load_id`` was committed since the table was last created."""
        return self._version_of(load_id) > self._read_version().created

    def last_load_id(self) -> str:
        """Return the latest load id committed since the table was last created."""
        return self._read_version().last_named_load

    def named_loads(self) -> int:
        """Return the number of commits with a load id since the table was last created."""
        return self._read_version().named_loads

    def folders_added(self, load_id: str) -> list[str]:
        """Return the folders added by ``load_id``, or an empty list if it wrote no rows."""
        version = self._version_of(load_id)
        return [
            name
            for name in self.folders(version)
            if name.startswith(_load_prefix(version))
        ]

    def append(self, df: DataFrame, load_id: str | None = None) -> int:
        """Append ``df`` and return the row count. An already committed ``load_id`` is a no-op."""
        return self.replace(df, [], load_id)

    def replace(
        self,
        df: DataFrame,
        folders: Sequence[str] | None = None,
        load_id: str | None = None,
    ) -> int:
        """Replace ``folders`` (default: all) with ``df`` and return the number of rows written."""
        if load_id and self.has_load(load_id):
            return 0
        return self._swap(
            df, self.folders() if folders is None else folders, load_id or ""
        )

    def adopt(
        self, staging_path: str | None, folders: Sequence[str], load_id: str
    ) -> None:
        """Replace ``folders`` by moving ``staging_path`` into the table. None adds no rows."""
        if not self.has_load(load_id):
            new_folders = [self._next_load()] if staging_path else []
            if staging_path:
                paths.make_folder(self.spark, self.path)
                paths.move(self.spark, staging_path, f"{self.path}/{new_folders[0]}")
            self._publish(self._without(folders) + new_folders, load_id)

    def drop(self, folders: Sequence[str]) -> None:
        """Remove folders from the table in a metadata-only commit."""
        if folders:
            self._publish(self._without(folders), "")

    def _next_load(self) -> str:
        return f"{_load_prefix(self.version() + 1)}{uuid.uuid4().hex[:8]}"

    def _swap(self, df: DataFrame, folders: Sequence[str], load_id: str) -> int:
        load_folder = self._next_load()
        rows_written = self._write(df, f"{self.path}/{load_folder}")
        self._publish(
            self._without(folders)
            + (self._folders_of(load_folder) if rows_written else []),
            load_id,
        )
        return rows_written

    def _without(self, folders: Sequence[str]) -> list[str]:
        return sorted(set(self.folders()) - set(folders))

    def _write(self, df: DataFrame, path: str) -> int:
        df = df.select(*[col(field.name).cast(field.dataType) for field in self.schema])
        partition_cols = [self.partition_by] if self.partition_by else []
        observation = Observation()
        df = df.observe(observation, count("*").alias("rows"))
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *self.sort_by)
        df.write.options(**NO_SUCCESS_FILE).partitionBy(*partition_cols).parquet(path)
        return observation.get["rows"]

    def _folders_of(self, load_folder: str) -> list[str]:
        if not self.partition_by:
            return [load_folder]
        names = paths.list_matching_names(
            self.spark, f"{self.path}/{load_folder}/{self.partition_by}=*"
        )
        return [f"{load_folder}/{name}" for name in names]

    def _publish(self, folders: Sequence[str], load_id: str) -> None:
        version = self.version() + 1
        manifest = self._read_version(version - 1)._replace(
            folders=folders, load_id=load_id
        )
        if load_id == _CREATED:
            manifest = _Version(load_id=load_id, created=version)
        elif load_id == _COMPACTED:
            manifest = manifest._replace(compacted=version)
        elif load_id:
            manifest = manifest._replace(
                named_loads=manifest.named_loads + 1, last_named_load=load_id
            )
            paths.touch(self.spark, f"{self._attempts(load_id)}/{version:010d}")
        paths.write_text(
            self.spark, self._version_path(version), json.dumps(manifest._asdict())
        )
        self._latest, self._last_read = version, (version, manifest)

    def _version_path(self, version: int) -> str:
        return f"{self.path}/_versions/{version:010d}"

    def _read_version(self, version: int | None = None) -> _Version:
        version = self.version() if version is None else version
        if version != self._last_read[0]:
            manifest_json = (
                paths.read_text(self.spark, self._version_path(version))
                if version
                else "{}"
            )
            self._last_read = version, _Version(**json.loads(manifest_json))
        return self._last_read[1]

    def _attempts(self, load_id: str) -> str:
        return f"{self.path}/_loads/{hashlib.sha256(load_id.encode()).hexdigest()[:32]}"

    def _version_of(self, load_id: str) -> int:
        """Return the version committed by ``load_id``, or 0 if there is none.

        An attempt counts as committed only if that version's manifest has the same load id.
        """
        attempted_version = int(
            paths.get_last_matching_name(
                self.spark, f"{self._attempts(load_id)}/[0-9]*"
            )
            or 0
        )
        is_committed = (
            attempted_version <= self.version()
            and self._read_version(attempted_version).load_id == load_id
        )
        return attempted_version if is_committed else 0


class IncrementalTable(Table):
    """A table built from many small loads, such as streaming micro-batches.

    With ``merge``, it stores partial results such as counters or the latest row per key. ``merge``
    combines rows that share a key and must be commutative and associative. Each load writes only
    its own delta, so write cost is independent of table size, and loads are merged on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        max_loads: int = 64,
    ):
        super().__init__(spark, path, schema, partition_by, sort_by)
        self.merge = merge
        self.max_loads = max_loads

    def add(self, df: DataFrame, load_id: str | None = None) -> int:
        """Append an already merged batch and return the number of rows written.

        Recent loads are compacted once any partition has received ``max_loads`` loads since the
        last compaction. Older folders are untouched, so this rewrites each row at most once.
        """
        rows_written = self.append(df, load_id)
        min_prefix = _load_prefix(self._read_version().compacted + 1)
        uncompacted = [
            [f for f in folders if f >= min_prefix]
            for folders in self.partitions().values()
        ]
        if any(len(folders) >= self.max_loads for folders in uncompacted):
            self._fold(uncompacted)
        return rows_written

    def compact(self) -> None:
        """Compact each partition into a single load."""
        self._fold(self.partitions().values())

    def merged(self) -> DataFrame:
        """Return one merged row per key. Single-load partitions are read without a shuffle."""
        partitions = self.partitions().values()
        single_load_df = self.read(
            [folders[0] for folders in partitions if len(folders) == 1]
        )
        fragmented_folders = _find_fragmented_folders(partitions)
        return (
            single_load_df.unionByName(self.merge(self.read(fragmented_folders)))
            if fragmented_folders
            else single_load_df
        )

    def _fold(self, partitions: Iterable[list[str]]) -> None:
        if folders := _find_fragmented_folders(partitions):
            self._swap(self.merge(self.read(folders)), folders, _COMPACTED)


def _find_fragmented_folders(partitions: Iterable[list[str]]) -> list[str]:
    """Return the folders of all partitions that span more than one folder."""
    return [folder for folders in partitions if len(folders) > 1 for folder in folders]


def write_table(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Create or replace the table at ``path``. Return the stored DataFrame and its row count."""
    table = Table(df.sparkSession, path, df.schema.toNullable())
    rows_written = table.replace(df)
    return table.read(), rows_written
