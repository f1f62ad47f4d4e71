"""Merge-on-read tables with one current row per key. Upserts write only the affected keys."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.cleaning import dedup_by_key
from millrace.operators.joins import filter_by_keys
from millrace.sources import paths
from millrace.sources.tables import IncrementalTable, Table

_MERGE_RULES_FILE = "_rules.json"


class KeyedTable(IncrementalTable):
    """A table that keeps the latest row per key by ``order``, regardless of load order.

    Nulls in the latest row overwrite earlier values. Columns in ``earliest`` are creation
    timestamps and keep their minimum per key. ``deleted`` names a tombstone column: a key is
    treated as deleted if it is set on the latest row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        earliest: Sequence[str] = (),
        deleted: str | None = None,
    ):
        keep_latest = partial(
            dedup_by_key, keys=keys, order=order, keep="last", smallest=earliest
        )
        super().__init__(spark, path, schema, keep_latest)
        self.order, self.deleted = order, deleted
        self._rules = dict(
            schema=schema, keys=keys, order=order, earliest=earliest, deleted=deleted
        )

    def create(self, recreate: bool = False) -> None:
        """Create the table if it does not exist, and persist its merge rules for ``open_table``."""
        if not paths.exists(self.spark, f"{self.path}/{_MERGE_RULES_FILE}"):
            paths.write_text(
                self.spark, f"{self.path}/{_MERGE_RULES_FILE}", json.dumps(self._rules)
            )
        super().create(recreate)

    def upsert(self, df: DataFrame, load_id: str | None = None) -> int:
        """Upsert rows without reading existing ones, and return the number of keys written."""
        return self.add(self.merge(df.select(*self.schema.names)), load_id)

    def current(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current row per key, without the ordering and tombstone columns.

        If given, ``keys_df`` filters the result on some or all of the key columns.
        """
        if keys_df is None:
            df = self.merged()
        else:
            df = self.merge(filter_by_keys(self.read(), keys_df, keys_df.columns))
        if self.deleted:
            df = df.filter(~col(self.deleted)).drop(self.deleted)
        return df.drop(*self.order)


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the table at ``path``, as a ``KeyedTable`` if it has stored merge rules."""
    if not paths.exists(spark, f"{path}/{_MERGE_RULES_FILE}"):
        return Table.open(spark, path)
    return KeyedTable(
        spark, path, **json.loads(paths.read_text(spark, f"{path}/{_MERGE_RULES_FILE}"))
    )
