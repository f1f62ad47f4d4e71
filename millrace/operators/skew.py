"""Size estimation, hot-key detection and salted joins for skewed data.

Sampling only affects partitioning. Every row is always processed, and results do not depend on
how the rows are partitioned. Small inputs need no skew handling, so for them these functions stay
lazy and trigger no Spark job.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, VariantType

from millrace.functions import ColumnOrName
from millrace.sources.workspace import materialize

SAMPLE_FRACTION = 0.01
SALT_BUCKETS_PER_TASK = 4
MAX_SALT_BUCKETS = 16_384
MIN_SALT_BUCKET_ROWS = 1_000
ONE_TASK_BYTES = 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which tends to be too high after filters and joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """True if Spark would broadcast the frame, by ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= max(
        df.sparkSession._jconf.autoBroadcastJoinThreshold(), 0
    )


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize a large DataFrame for reuse. A small one is left to be recomputed."""
    return df if is_broadcastable(df) else materialize(df, label)


def ensure_parallelism(df: DataFrame, key: str, min_bytes: int = 0) -> DataFrame:
    """Repartition a scan with too few splits so that expensive per-row work uses every core.

    Input with enough files or full splits is returned unchanged, as is input below ``min_bytes``,
    for which the shuffle would cost more than it saves.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    split_bytes = df.sparkSession._jconf.filesMaxPartitionBytes()
    if (
        min_bytes <= estimated_bytes(df) < cores * split_bytes
        and len(df.inputFiles()) < cores
    ):
        return df.repartition(cores, key)
    return df


def key_hash(keys: Sequence[ColumnOrName]) -> Column:
    """Hash a composite key. A collision only causes a non-skewed key to be treated as hot."""
    return xxhash64(lit(0), *keys)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that are too large for one task, with the bucket count for each."""

    pieces: dict[int, int]
    piece_rows: float

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def contains(self, keys: Sequence[ColumnOrName]) -> Column:
        return key_hash(keys).isin(*self.pieces)

    def pieces_of(self, keys: Sequence[ColumnOrName]) -> Column:
        counts = create_map(
            *[lit(item) for pair in self.pieces.items() for item in pair]
        )
        return when(self.contains(keys), counts[key_hash(keys)]).otherwise(1)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find up to ``MAX_SALT_BUCKETS`` keys whose estimated row count exceeds the bucket size."""
    if estimated_bytes(df) <= ONE_TASK_BYTES and is_broadcastable(df):
        return HotKeys({}, math.inf)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(num_partitions * SALT_BUCKETS_PER_TASK, MAX_SALT_BUCKETS)
    sample = df.select(key_hash(keys).alias("key")).sample(SAMPLE_FRACTION, seed=1)
    top_keys = (
        sample.rollup("key")
        .count()
        .orderBy(desc("count"))
        .limit(num_buckets + 1)
        .collect()
    )
    estimated_rows = {
        key: sample_count / SAMPLE_FRACTION for key, sample_count in top_keys
    }
    bucket_rows = max(estimated_rows.pop(None, 0) / num_buckets, MIN_SALT_BUCKET_ROWS)
    bucket_counts = {
        key: math.ceil(n / bucket_rows)
        for key, n in estimated_rows.items()
        if n > bucket_rows
    }
    return HotKeys(bucket_counts, bucket_rows)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join facts to a lookup table with one row per key, using an inner, left, semi or anti join.

    Spark broadcasts a lookup that is small enough. Otherwise hot keys are salted, and only their
    lookup rows are replicated. Adaptive query execution (AQE) is not sufficient here: it does not
    split a skewed join whose other side is an aggregate on the same key.

    If the ``hot`` keys of the facts are already known, passing them saves a scan.
    """
    on = list(on)
    if hot is None and not is_broadcastable(lookup):
        hot = find_hot_keys(facts, on)
    if not hot:
        return facts.join(lookup, on, how)
    # The salt depends on the row's values and input partition, never on row order. This keeps it
    # deterministic across task retries while still distributing exact duplicates.
    atomic_cols = [
        field.name
        for field in facts.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    salt = pmod(xxhash64(spark_partition_id(), *atomic_cols), hot.pieces_of(on)).cast(
        "int"
    )
    cast_keys = [col(key).try_cast(dict(facts.dtypes)[key]) for key in on]
    salts = sequence(lit(0), hot.pieces_of(cast_keys) - 1)
    salted_lookup = lookup.withColumn("_salt", explode(salts))
    return (
        facts.withColumn("_salt", salt)
        .join(salted_lookup, [*on, "_salt"], how)
        .drop("_salt")
    )
