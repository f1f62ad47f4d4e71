"""Data profiling: null counts, distinct values and value frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    when,
)

from millrace.operators.rows import stack_columns
from millrace.sources.files import create_literal_df


def null_count_exprs(columns: Sequence[str]) -> list[Column]:
    """Build a null-count expression for each column, for use with ``agg`` or ``observe``."""
    return [count_if(isnull(name)).alias(name) for name in columns]


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return a single row with the null count of each column."""
    return df.agg(*null_count_exprs(columns or df.columns))


def value_counts(df: DataFrame, columns: Sequence[str], count_col: str) -> DataFrame:
    """Count rows per distinct value, including null."""
    return df.groupBy(*columns).agg(count("*").alias(count_col))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(column).distinct()


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Summarise key uniqueness in one row: counts of rows, distinct keys and duplicated keys."""
    return value_counts(df, [key], "_rows").agg(
        coalesce(F.sum("_rows"), lit(0)).alias("row_count"),
        count("*").alias("distinct_keys"),
        count_if(col("_rows") > 1).alias("repeated_keys"),
    )


def ambiguous_keys(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Return keys with multiple distinct values, ordered by descending distinct count."""
    counts_df = df.groupBy(*keys).agg(count_distinct(value_col).alias(count_col))
    return counts_df.filter(col(count_col) > 1).orderBy(desc(count_col), *keys)


def column_profile(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts (including null) per column in a single scan."""
    string_cols = {name: col(name).cast("string") for name in df.columns}
    unpivoted_df = stack_columns(df, string_cols, "column_name", "value")
    names_df = create_literal_df(
        df.sparkSession, [[name] for name in df.columns], "column_name string"
    )
    row_count = coalesce("rows", lit(0))
    return (
        value_counts(unpivoted_df, ["column_name", "value"], "rows")
        .unionByName(names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(isnull("value"), row_count).otherwise(0)).alias("null_count"),
            count("rows").alias("distinct_values"),
        )
    )


def pivot_counts(
    df: DataFrame, group_col: str, pivot_col: str, values: Sequence[str]
) -> DataFrame:
    """Count rows per group, pivoted on the given ``values``. Missing combinations are null."""
    count_exprs = [
        F.sum(when(col(pivot_col) == value, 1)).alias(value) for value in values
    ]
    return df.groupBy(group_col).agg(*count_exprs)
