"""Column name normalisation, type casting, deduplication and null handling."""

import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    raise_error,
    struct,
)
from pyspark.sql.types import StructType

from millrace.functions.arithmetic import rounded_ratio
from millrace.functions.parsing import parse_as, parse_integer_part
from millrace.functions.predicates import any_null
from millrace.functions.text import NULL_TOKENS, empty_to_null, tokens_to_null
from millrace.operators.rows import compute_once


def normalize_names(df: DataFrame, strict: bool = True) -> DataFrame:
    """Convert names like ``Price Per Unit`` to ``price_per_unit``, raising on collisions.

    Strict mode replaces each run of non-alphanumeric characters with one underscore and strips a
    trailing underscore. Non-strict mode only lowercases and replaces spaces.
    """
    if strict:
        names = [
            re.sub(r"[\W_]+", "_", n.strip().lower()).removesuffix("_")
            for n in df.columns
        ]
    else:
        names = [name.lower().replace(" ", "_") for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Columns collide after normalising their names: {duplicates}")
    return df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns using a name-to-type mapping. Invalid values become null."""
    return df.withColumns(
        {name: parse_as(name, data_type) for name, data_type in types.items()}
    )


def cast_with_null_tokens(
    df: DataFrame, types: Mapping[str, str], null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Cast a spreadsheet export that uses null tokens and may format integers like ``3.0``.

    In string columns, null tokens become null and other values are left untrimmed. In other
    columns, null tokens are treated like any unparseable value.
    """

    def parse_column(name: str, data_type: str) -> Column:
        if data_type == "string":
            return tokens_to_null(name, null_tokens)
        if data_type in ("int", "bigint"):
            return parse_integer_part(name, data_type)
        return parse_as(name, data_type)

    return df.withColumns(
        {name: parse_column(name, data_type) for name, data_type in types.items()}
    )


def enforce_schema(df: DataFrame, schema: str, required: Sequence[str]) -> DataFrame:
    """Select and cast the columns of a schema. A null in a required column fails the job."""

    def check_required(name: str) -> Column:
        if name not in required:
            return col(name)
        return coalesce(name, raise_error(f"Required column {name} is null"))

    fields = StructType.fromDDL(schema)
    return df.select(
        *[check_required(f.name).cast(f.dataType).alias(f.name) for f in fields]
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.filter(~any_null(columns))


def split_by_required_fields(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with no nulls in ``columns`` and those with at least one."""
    return drop_incomplete(df, columns), df.filter(any_null(columns))


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: str = "first",
    smallest: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate to the ``first`` or ``last`` row per key by ``order``. Null keys compare equal.

    Columns in ``smallest``, such as creation timestamps, take their per-key minimum instead.
    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    agg_fn = {"first": min_by, "last": max_by}[keep]
    value_cols = [name for name in df.columns if name not in (*keys, *smallest)]
    deduped_df = df.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*order)).alias("_row"),
        *[F.min(name).alias(name) for name in smallest],
    )
    return deduped_df.select(
        *[col("_row")[n].alias(n) if n in value_cols else n for n in df.columns]
    )


def fill_blank(df: DataFrame, column: str, default: str) -> DataFrame:
    """Replace nulls and empty strings with a default. Whitespace-only strings are preserved."""
    return df.withColumn(column, coalesce(empty_to_null(column), lit(default)))


def impute_ratio(
    df: DataFrame, target_col: str, numerator: str, denominator: str, scale: int
) -> DataFrame:
    """Fill nulls with a rounded ratio. Values stay null on division by zero or overflow."""
    ratio = rounded_ratio(numerator, denominator, scale).try_cast(
        df.schema[target_col].dataType
    )
    # Inlining the ratio into downstream filters would push generated code past the JIT size limit.
    filled_df = compute_once(df, _filled=coalesce(target_col, ratio))
    return filled_df.withColumn(target_col, col("_filled")).drop("_filled")
