"""Top-k queries. Callers must end each ordering with a tie-breaker for deterministic results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number

from millrace.functions import ColumnOrName
from millrace.operators.profiling import value_counts


def first_rows(
    df: DataFrame,
    n: int,
    order: Sequence[ColumnOrName],
    predicate: Column | None = None,
) -> DataFrame:
    """Return the first ``n`` matching rows. Each task keeps its top ``n``, avoiding a full sort."""
    filtered_df = df if predicate is None else df.filter(predicate)
    return filtered_df.orderBy(*order).limit(n)


def top_rows(df: DataFrame, k: int, order: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1 in ``place``. The window runs after the limit."""
    rank = row_number().over(Window.orderBy(*order))
    return first_rows(df, k, order).select(rank.alias("place"), "*")


def top_rows_per_group(
    df: DataFrame, group_col: str, k: int, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1 in ``place``.

    Spark applies the limit in each task before the shuffle, which avoids shuffling entire groups.
    This requires ``k`` to be at most ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    other_cols = [name for name in df.columns if name != group_col]
    return df.select(group_col, rank.alias("place"), *other_cols).filter(
        col("place") <= k
    )


def top_values(df: DataFrame, column: str, k: int, count_col: str) -> DataFrame:
    """Return the ``k`` most frequent values, including null. Ties sort ascending, nulls last."""
    return top_rows(
        value_counts(df, [column], count_col),
        k,
        [desc(count_col), asc_nulls_last(column)],
    )


def top_by_sum(
    df: DataFrame, key: str, amount_col: str, k: int, total_col: str
) -> DataFrame:
    """Return the ``k`` keys with the largest sums, breaking ties by ascending key."""
    totals_df = df.groupBy(key).agg(F.sum(amount_col).alias(total_col))
    return top_rows(totals_df, k, [desc(total_col), asc_nulls_last(key)])
