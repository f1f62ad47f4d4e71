"""Projections, filters and reshaping."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    inline,
    lit,
    spark_partition_id,
    stack,
    struct,
)

from millrace.functions.json_values import Reader, allow_duplicate_keys, parse_object
from millrace.functions.predicates import is_above


def project(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select, drop and then rename columns. ``keep`` accepts dotted paths to nested fields."""
    return (
        df.select(*(keep or ["*"])).drop(*drop).withColumnsRenamed(dict(rename or {}))
    )


def filter_by_values(
    df: DataFrame, column: str, values: Sequence[object] | None
) -> DataFrame:
    """Return rows where ``column`` is in ``values``, or all rows if ``values`` is None."""
    return df if values is None else df.filter(col(column).isin(*values))


def above_threshold(
    df: DataFrame, column: str, threshold: float, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return rows where ``column`` is strictly above ``threshold``, in descending order."""
    # Use the input partition ID as the last sort key so ties do not skew one range partition.
    order = [desc(column), *tie_breakers, spark_partition_id()]
    return df.filter(is_above(column, threshold)).orderBy(*order)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    With ``withColumn``, the optimizer inlines the expression into every filter that uses it, so a
    document would be parsed once per condition. A generator acts as an optimization barrier.
    """
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(values)))


def decode_documents(
    df: DataFrame, json_col: str, fields: Mapping[str, Reader]
) -> DataFrame:
    """Parse a JSON column into typed ``fields`` and add a ``well_formed`` flag.

    The flag is true if the value is a single JSON object, regardless of ``fields``. Duplicate keys
    resolve to the last value at any nesting depth.
    """
    allow_duplicate_keys(df.sparkSession)
    parsed_df = compute_once(df, _document=parse_object(json_col, list(fields)))
    document = col("_document")
    values = {name: reader(document[name]) for name, reader in fields.items()}
    return parsed_df.withColumns({**values, "well_formed": document.isNotNull()}).drop(
        "_document"
    )


def stack_columns(
    df: DataFrame,
    values: Mapping[str, Column],
    label_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``values`` into label-value rows, so one scan can feed multiple aggregations."""
    stack_args = [
        expr for label, column in values.items() for expr in (lit(label), column)
    ]
    return df.select(
        stack(lit(len(values)), *stack_args).alias(label_col, value_col), *keep
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, prepending a column that identifies each row's source."""
    labelled_dfs = [
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)
