"""Field-level differences between two versions of a row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit, struct

from millrace.functions.collections import array_where

CHANGES_TYPE = (
    "array<struct<field_changed: string, old_value: string, new_value: string>>"
)


def field_changes(old: Column, new: Column, fields: Sequence[str]) -> Column:
    """Compare two structs null-safely and return the changed fields as ``CHANGES_TYPE``."""

    def compare_field(name: str) -> tuple[Column, Column]:
        entry = struct(
            lit(name).alias("field_changed"),
            old[name].cast("string").alias("old_value"),
            new[name].cast("string").alias("new_value"),
        )
        return ~old[name].eqNullSafe(new[name]), entry

    return array_where(compare_field(name) for name in fields)


def audit_changes(
    old_df: DataFrame, new_df: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per key and changed field between two snapshots with unique keys.

    Keys present in only one snapshot are inserts or deletes and are not reported.
    """
    before_df = old_df.select(key, struct(*fields).alias("_old"))
    after_df = new_df.select(key, struct(*fields).alias("_new"))
    changes = field_changes(col("_old"), col("_new"), fields)
    return before_df.join(after_df, key).select(key, inline(changes))
