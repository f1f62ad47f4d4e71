"""Insert, upsert, update and delete as pure functions that return the new table state."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    shiftright,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from millrace.functions.predicates import any_of
from millrace.operators.cleaning import dedup_by_key
from millrace.operators.skew import is_broadcastable


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Explicit nulls are preserved."""
    return df.withColumns(
        {n: value for n, value in defaults.items() if n not in df.columns}
    )


def append_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Append source rows to the target, filling missing columns with their default or null."""
    return target_df.unionByName(
        with_defaults(source_df, defaults or {}), allowMissingColumns=True
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys and overwrite existing rows, even with nulls. Keys must not be null.

    The source is deduplicated to the last row per key by ``order``; omit ``order`` if keys are
    unique. Columns in ``keep`` are insert-only, such as creation timestamps: existing keys retain
    the target value, and new keys take the minimum source value.
    """
    latest_df = (
        dedup_by_key(source_df, keys, order, "last", smallest=keep)
        if order
        else source_df
    )
    values = struct(*[name for name in target_df.columns if name not in keys])
    joined_df = target_df.select(*keys, values.alias("_old")).join(
        latest_df.select(*keys, values.alias("_new")), list(keys), "full"
    )

    def merge_column(name: str) -> Column:
        row = coalesce("_old", "_new") if name in keep else coalesce("_new", "_old")
        return row[name].alias(name)

    return joined_df.select(
        *[name if name in keys else merge_column(name) for name in target_df.columns]
    )


def _key_range_predicate(
    source_df: DataFrame, key: str, num_buckets: int = 64
) -> Column:
    """Build a range predicate covering all values of an integer key, for row group pruning.

    Using multiple ranges stops one late-arriving low key from forcing a scan of all keys above it.
    """
    bounds = F.min(key).alias("low"), F.max(key).alias("high")
    low, high = source_df.agg(*bounds).first()
    if low is None:
        return lit(False)
    bucket = shiftright(key, ((high - low) // num_buckets).bit_length())
    ranges = source_df.filter(isnotnull(key)).groupBy(bucket).agg(*bounds).collect()
    return any_of(col(key).between(row.low, row.high) for row in ranges)


def rows_to_insert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the first source row by ``order`` for each key missing from the target.

    A large target is pruned to the batch's key ranges and then semi-joined with the batch's keys,
    so the cost scales with the batch size rather than the target size.
    """
    keys = list(keys)
    target_keys = target_df.select(*keys)
    source_keys = source_df.select(*keys)
    if not is_broadcastable(target_keys):
        if isinstance(source_keys.schema[0].dataType, IntegralType):
            target_keys = target_keys.filter(_key_range_predicate(source_keys, keys[0]))
        target_keys = target_keys.join(source_keys.distinct(), keys, "left_semi")
    return (
        dedup_by_key(source_df, keys, order)
        .join(target_keys, keys, "left_anti")
        .select(*source_df.columns)
    )


def insert_if_absent(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Insert the first source row by ``order`` for each new key, skipping existing keys."""
    return target_df.unionByName(
        rows_to_insert(target_df, source_df, keys, order).select(*target_df.columns)
    )


def update_where(
    df: DataFrame, predicate: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update all matching rows. New columns are null for non-matching rows."""
    return df.withColumns(
        {
            name: when(predicate, value).otherwise(
                col(name) if name in df.columns else None
            )
            for name, value in assignments.items()
        }
    )


def update_first(
    df: DataFrame, predicate: Column, assignments: Mapping[str, Column], key: str
) -> DataFrame:
    """Update the matching row with the lowest ``key``, if any. ``key`` must be unique."""
    first_key = df.filter(predicate).agg(F.min(key)).scalar()
    return update_where(df, col(key) == first_key, assignments)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Delete matching rows. Rows where the predicate evaluates to null are kept."""
    return df.filter(~predicate.eqNullSafe(True))
