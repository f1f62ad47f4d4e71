"""Skew-aware joins that filter, impute or count rows without fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull

from millrace.operators.cleaning import drop_incomplete
from millrace.operators.skew import lookup_join


def filter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose join key is in ``keys`` (left semi join)."""
    return lookup_join(df, keys.select(*on), on, "left_semi").select(*df.columns)


def exclude_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose join key is not in ``keys`` (left anti join)."""
    return lookup_join(df, keys.select(*on), on, "left_anti").select(*df.columns)


def unambiguous_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row for each key that has exactly one distinct non-null value."""
    non_null_df = drop_incomplete(df.select(*keys, value_col), [*keys, value_col])
    bounds_df = non_null_df.groupBy(*keys).agg(
        F.min(value_col).alias(value_col), F.max(value_col).alias("_largest")
    )
    return bounds_df.filter(col(value_col) == col("_largest")).drop("_largest")


def fill_nulls_by_key(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    column: str,
    flag: str | None = None,
) -> DataFrame:
    """Fill nulls in ``column`` from a lookup with unique keys. ``flag`` marks the filled rows."""
    joined_df = lookup_join(
        df, lookup_df.select(*keys, col(column).alias("_patch")), keys
    )
    flag_cols = [(isnull(column) & isnotnull("_patch")).alias(flag)] if flag else []
    output_cols = [
        coalesce(n, "_patch").alias(n) if n == column else n for n in df.columns
    ]
    return joined_df.select(*output_cols, *flag_cols)


def impute_from_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], target_col: str
) -> DataFrame:
    """Fill nulls in ``target_col`` where the lookup has exactly one distinct value for the key."""
    return fill_nulls_by_key(
        df, unambiguous_values(lookup_df, keys, target_col), keys, target_col
    )


def count_by_dimension(
    dim_df: DataFrame, fact_df: DataFrame, on: str, count_col: str
) -> DataFrame:
    """Add a fact count to each dimension row, or 0 if none. Aggregates facts before the join."""
    counts_df = fact_df.groupBy(on).agg(count("*").alias(count_col))
    return lookup_join(dim_df, counts_df, [on]).fillna({count_col: 0})
