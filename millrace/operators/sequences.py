"""Skew-tolerant window operations per key: lag, running sum and rank.

A window shuffles all rows of a key to one task. To avoid that, each hot key is split into range
buckets on the ordering columns. Each bucket gets one carry-over row that summarizes the preceding
buckets, and the window runs per bucket. Without hot keys, the plan is a regular window.

Several operations on the same keys can reuse one hot-key detection result by passing it as ``hot``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    from_json,
    get,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    rank,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from millrace.operators.skew import (
    MAX_SALT_BUCKETS,
    HotKeys,
    find_hot_keys,
    key_hash,
    lookup_join,
    materialize_if_large,
)
from millrace.sources.workspace import materialize

SAMPLES_PER_SLICE = 16


def _range_bucket_id(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], hot: HotKeys
) -> Column:
    """Return a bucket id that is non-decreasing in ``order`` for a hot key, and 0 for other keys.

    The id is the number of range boundaries at or before the row. Boundaries come from a sample of
    bounded size, so buckets are balanced regardless of how the ordering values are distributed.
    """
    sort_key = struct(key_hash(keys).alias("_key"), *order)
    sort_keys = df.filter(hot.contains(keys)).select(sort_key.alias("position"))
    sample = sort_keys.sample(SAMPLES_PER_SLICE / hot.piece_rows, seed=1)
    sorted_sample = sample.orderBy("position").limit(
        2 * MAX_SALT_BUCKETS * SAMPLES_PER_SLICE
    )
    sample_json = [
        text for (text,) in sorted_sample.select(to_json("position")).collect()
    ]
    bounds_json = sample_json[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    bounds = from_json(
        lit(f"[{','.join(bounds_json)}]"), ArrayType(sort_keys.schema[0].dataType)
    )

    def search_step(index: Column, stride: Column) -> Column:
        can_advance = get(bounds, index + stride - 1) <= sort_key
        return when(can_advance, index + stride).otherwise(index)

    strides = [2**power for power in range(len(bounds_json).bit_length(), -1, -1)]
    binary_search = aggregate(lit(strides), lit(0), search_step)
    return when(hot.contains(keys), binary_search).otherwise(0)


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the previous row's values per key. ``columns`` maps output names to source columns.

    ``order`` is ascending with nulls first. The order of tied rows is nondeterministic.
    """

    def add_lags(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return input_df.withColumns(
            {name: lag(src).over(window) for name, src in columns.items()}
        )

    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return add_lags(df, *keys)
    bucketed = df.withColumn("_slice", _range_bucket_id(df, keys, order, hot))
    carry_fields = struct(*dict.fromkeys([*order, *columns.values()]))
    next_bucket = lead("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
    carry_rows = (
        bucketed.filter(hot.contains(keys))
        .groupBy(*keys, "_slice")
        .agg(max_by(carry_fields, struct(*order)).alias("_last"))
        .select(
            *keys, next_bucket.alias("_slice"), "_last.*", lit(True).alias("_carried")
        )
        .filter(col("_slice").isNotNull())
    )
    lagged = add_lags(
        bucketed.unionByName(carry_rows, allowMissingColumns=True), *keys, "_slice"
    )
    return lagged.filter(isnull("_carried")).drop("_slice", "_carried")


def with_exclusive_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``amount_col`` over the preceding rows of the same key; 0 on the first row."""

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str | Column]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(amount_col).over(preceding_frame), lit(0))

    hot = find_hot_keys(df, keys)
    if not hot:
        return df.withColumn(output_col, sum_preceding(keys, order))
    bucketed = df.withColumn("_slice", _range_bucket_id(df, keys, order, hot))
    carry_rows = (
        bucketed.filter(hot.contains(keys))
        .groupBy(*keys, "_slice")
        .agg(F.sum(amount_col).alias(amount_col))
        .withColumns(
            {amount_col: sum_preceding(keys, ["_slice"]), "_carried": lit(True)}
        )
    )
    return (
        bucketed.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(
            output_col,
            sum_preceding([*keys, "_slice"], [asc_nulls_last("_carried"), *order]),
        )
        .filter(isnull("_carried"))
        .drop("_slice", "_carried")
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Rank a numeric column per key, descending with nulls last. Ties share a rank, with gaps."""
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        window = Window.partitionBy(*keys).orderBy(desc_nulls_last(value))
        return df.withColumn(output_col, rank().over(window))
    # All rows of a key may tie on one value, so compute ranks per distinct value.
    df = materialize_if_large(df, "ranked")
    counts = materialize(
        df.groupBy(*keys, value).agg(count("*").alias("_rows")), "ties"
    )
    counts = counts.withColumns({"_missing": isnull(value), "_negated": -col(value)})
    offsets = with_exclusive_running_sum(
        counts, keys, ["_missing", "_negated"], "_rows", "_ahead"
    )
    join_key = struct(*keys, value).alias("_tie")
    ranks = offsets.select(join_key, (col("_ahead") + 1).cast("int").alias(output_col))
    return lookup_join(df.select("*", join_key), ranks, ["_tie"], "inner").drop("_tie")


def period_change(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    previous: str,
    change: str,
    keys: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the previous row's value and the signed difference from it, even across period gaps."""
    lagged = with_lag(df, keys, order, {previous: value}, hot)
    return lagged.withColumn(change, col(value) - col(previous))
