"""Partition a corpus into size-bounded shards using extendible hashing.

A shard is the set of rows whose key hashes share a bit prefix (Fagin et al., "Extendible
Hashing", 1979). Starting from the empty prefix, a bucket over the byte limit splits on the next
bit without affecting other buckets. As the corpus grows, only the shards that overflow get new
IDs, and a key's shard can be looked up in the directory without reading any data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    substr,
    xxhash64,
)

from millrace.llm.frames import partitions_for, replicate, unpack
from millrace.operators.skew import lookup_join
from millrace.sources import paths
from millrace.sources.workspace import materialize

MAX_SHARD_BYTES = 16 * 2**20
HASH_BITS = 60
BITS_PER_PASS = 12
# Slot numbers must fit in a 32-bit partition ID.
MAX_SLOT_BITS = 31


@dataclass(frozen=True)
class ShardingResult:
    """The ``rows`` with their shard assignments, and a ``directory`` with one row per shard."""

    rows: DataFrame
    directory: DataFrame

    def write(self, path: str) -> str:
        """Write one Parquet file per shard under ``shards``, then write the ``directory``.

        Returns the output path, which has a numeric suffix if ``path`` is already in use.
        """
        path = paths.find_unused_path(self.rows.sparkSession, path)
        self.rows.write.partitionBy("shard_id").parquet(f"{path}/shards")
        self.directory.write.parquet(f"{path}/directory")
        return path


def shard_rows(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    key_cols: Sequence[str] = ("doc_id",),
    row_size: Column | None = None,
) -> ShardingResult:
    """Assign each row to a shard of at most ``max_bytes`` and co-locate each shard's rows.

    Adds ``shard_id`` (the hash prefix with a leading 1 bit), ``shard_prefix`` (the prefix as a
    binary string) and ``shard_bytes``; the directory also has ``shard_rows``. Input order is
    preserved within a shard. ``row_size`` defaults to the UTF-8 byte length of ``text``, and a null
    size counts as 0.

    Rows with the same key, including null, go to the same shard if they fit. Otherwise they are
    salted and distributed like distinct keys. Only a single-row shard can exceed the limit. Empty
    input produces no shards. Existing columns with the same names are overwritten.
    """
    if max_bytes <= 0:
        raise ValueError("max_bytes must be positive")
    row_size = octet_length("text") if row_size is None else row_size
    rows = docs.select(
        struct("*").alias("row"),
        _hash(*key_cols).alias("hash"),
        greatest(row_size.cast("long"), lit(0)).alias("bytes"),
        # Wrap the row position in a struct to exclude it from salts, which must be stable on retry.
        struct(monotonically_increasing_id()).alias("place"),
    )
    keys = _totals_by_hash(rows)
    is_heavy = (col("bytes") > max_bytes) & (col("rows") > 1)
    if max_key_rows := keys.filter(is_heavy).agg(F.max("rows")).first()[0]:
        rows = _salt_heavy_keys(
            rows, materialize(keys.filter(is_heavy), "keys"), max_key_rows
        )
        keys = _totals_by_hash(rows)
    directory = materialize(_split_buckets(keys, max_bytes), "directory")

    # No shard prefix is shorter than a slot's, so one shuffle by slot covers the join and grouping.
    # Assign slots to partitions round-robin, since hashing would make some several times larger.
    min_depth, total_bytes = directory.agg(F.min("depth"), F.sum("shard_bytes")).first()
    slot_depth = min(min_depth or 0, MAX_SLOT_BITS)
    num_partitions = min(partitions_for(docs, total_bytes or 0), 2**slot_depth)
    shard_slot = _shift_right("prefix", col("depth") - slot_depth).cast("int")
    slots = directory.withColumn("in_slot", shard_slot).repartitionById(
        num_partitions, "in_slot"
    )
    join_cond = (col("slot") == col("in_slot")) & (
        _hash_prefix(col("depth")) == col("prefix")
    )
    sharded = (
        rows.withColumn("slot", _hash_prefix(lit(slot_depth)).cast("int"))
        .repartitionById(num_partitions, "slot")
        .join(slots.hint("shuffle_hash"), join_cond)
        .sortWithinPartitions("shard_id", "place")
    )
    shard_cols = {
        name: col(name) for name in ("shard_id", "shard_prefix", "shard_bytes")
    }
    return ShardingResult(
        unpack(sharded, **shard_cols), directory.select(*shard_cols, "shard_rows")
    )


def _hash(*columns: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(*columns), 64 - HASH_BITS)


def _shift_right(col_name: str, bits: Column) -> Column:
    return call_function("shiftright", col(col_name), bits)


def _hash_prefix(depth: Column) -> Column:
    return _shift_right("hash", HASH_BITS - depth)


def _totals_by_hash(rows: DataFrame) -> DataFrame:
    totals = rows.groupBy("hash").agg(
        F.sum("bytes").alias("bytes"), count("*").alias("rows")
    )
    return materialize(totals, "keys")


def _salt_heavy_keys(
    rows: DataFrame, heavy_keys: DataFrame, max_key_rows: int
) -> DataFrame:
    """Rehash the rows of ``heavy_keys`` by their content and their index among duplicate rows.

    Duplicates are counted before the shuffle and replicated after it, so they never all land in
    one task.
    """
    heavy_keys = heavy_keys.select("hash")
    grouped = lookup_join(rows, heavy_keys, ["hash"], "left_semi").groupBy(
        "row", "bytes"
    )
    row_counts = grouped.agg(count("*").alias("copies"), F.min("place").alias("place"))
    salted = replicate(row_counts, "copies", max_key_rows).select(
        "row", _hash(col("row").cast("string"), "copy").alias("hash"), "bytes", "place"
    )
    return lookup_join(rows, heavy_keys, ["hash"], "left_anti").unionByName(salted)


def _split_buckets(keys: DataFrame, max_bytes: int) -> DataFrame:
    """Split buckets until each fits in ``max_bytes`` or holds one hash, and return the leaves.

    Each pass over the keys resolves ``BITS_PER_PASS`` levels of splits. Only keys in buckets that
    are still oversized are processed in the next pass.
    """
    agg_exprs = [F.sum(name).alias(name) for name in ("bytes", "rows", "hashes")]
    is_oversized = (col("bytes") > max_bytes) & (col("hashes") > 1)
    keys = keys.withColumn("hashes", lit(1))
    shards = []
    for max_depth in range(BITS_PER_PASS, HASH_BITS + 1, BITS_PER_PASS):
        prefix_totals = keys.groupBy(_hash_prefix(lit(max_depth)).alias("cell")).agg(
            *agg_exprs
        )
        depths = sequence(lit(max_depth - BITS_PER_PASS), lit(max_depth))
        buckets = (
            prefix_totals.withColumn("depth", explode(depths))
            .groupBy(
                "depth", _shift_right("cell", max_depth - col("depth")).alias("prefix")
            )
            .agg(*agg_exprs)
        )
        buckets = materialize(buckets, "buckets")
        oversized = buckets.filter(is_oversized)
        children = oversized.select(
            (col("depth") + 1).alias("depth"),
            explode(array(col("prefix") * 2, col("prefix") * 2 + 1)).alias("prefix"),
        )
        bounded = buckets.filter(~is_oversized)
        shards += [
            bounded.filter("depth = 0"),
            bounded.join(children, ["depth", "prefix"], "semi"),
        ]
        pending = oversized.filter(col("depth") == max_depth)
        if pending.isEmpty():
            break
        keys = keys.join(pending, _hash_prefix(lit(max_depth)) == col("prefix"), "semi")
    shard_id = call_function("shiftleft", lit(1).cast("long"), col("depth")) + col(
        "prefix"
    )
    return reduce(DataFrame.unionByName, shards).select(
        "depth",
        "prefix",
        shard_id.alias("shard_id"),
        substr(F.bin(shard_id), lit(2)).alias("shard_prefix"),
        col("bytes").alias("shard_bytes"),
        col("rows").alias("shard_rows"),
    )
