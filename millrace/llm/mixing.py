"""Mix sources to target weights using Poisson resampling.

Sources below their target size are upsampled, and those above it are downsampled. In both cases,
each document's copy count is drawn from a Poisson distribution whose mean is its source's sampling
rate. The draw applies the inverse CDF to a hash of the document, so it needs no random state and
is deterministic across retries and partitionings.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    element_at,
    floor,
    greatest,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from millrace.functions import let
from millrace.llm.frames import partitions_for, replicate, unpack
from millrace.operators.skew import lookup_join
from millrace.sources.files import create_literal_df
from millrace.sources.workspace import materialize

# Counts more than this many standard deviations from the mean have a probability below 2**-53,
# the resolution of a uniform draw.
TAIL_DEVIATIONS = 9


def text_size(text: str = "text") -> Column:
    """Return a document's character count, plus one for the end-of-document marker."""
    return coalesce(length(text), lit(0)) + 1


def source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    source: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Compute ``n_docs``, ``size``, ``target_share`` and sampling ``rate`` for each ``source``.

    Shares are proportional to ``weights``. Unlisted sources get weight 0, and listed sources with
    no documents are ignored. Without weights, shares are proportional to
    ``size ** (1 / temperature)``, which flattens the distribution. The mix is ``epochs`` times the
    input size. ``size`` defaults to ``text_size`` but can be, for example, a token count; null or
    negative sizes count as 0. A null source is treated as a regular source.
    """
    if not all(0 <= weight < math.inf for weight in (weights or {}).values()):
        raise ValueError("weights must be finite and not negative")
    if temperature <= 0 or epochs <= 0:
        raise ValueError("temperature and epochs must be positive")
    size = greatest(text_size() if size is None else size, lit(0))
    sources = docs.groupBy(col(source).cast("string").alias("source")).agg(
        F.count("*").alias("n_docs"), F.sum(size).alias("size")
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = create_literal_df(
            docs.sparkSession, rows, "name string, weight double"
        )
        sources = sources.join(
            weights_df, col("source").eqNullSafe(col("name")), "left"
        )
    weight = coalesce(when(col("size") > 0, col("weight")), lit(0.0))
    sources = materialize(sources.withColumn("weight", weight), "sources")
    total_weight, total_size = sources.agg(F.sum("weight"), F.sum("size")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = coalesce(
        try_divide(share * (epochs * float(total_size or 0)), "size"), lit(0.0)
    )
    return sources.select(
        "source", "n_docs", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    source: str = "source",
    identity_cols: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Resample documents at their source's rate (see ``source_rates``) and shuffle them globally.

    ``annotate`` adds ``copy``, a zero-based copy index per document, and ``shuffle_key`` in [0, 1),
    the global sort key. The text is shuffled once, on that key, so large sources do not cause
    partition skew. The partition count is derived from the expected ``size`` of the mix,
    interpreted as bytes.

    Sampling hashes ``identity_cols``, including nulls; rows with equal values get the same number
    of copies. Sources without a rate are dropped. Empty input produces empty output, and input
    columns with the same names as the added ones are replaced.
    """
    cdf_tables = rates.select(
        array("source").alias("source"),
        poisson_table(col("rate")).alias("table"),
        (col("rate") * col("size")).alias("mixed_size"),
    )
    cdf_tables = materialize(cdf_tables, "poisson")
    max_copies_expr = F.max(col("table.first") + F.size("table.cumulative"))
    max_copies, mixed_size = cdf_tables.agg(
        max_copies_expr, F.sum("mixed_size")
    ).first()
    rows = docs.select(
        struct("*").alias("row"),
        array(col(source).cast("string")).alias("source"),
        xxhash64(lit(seed), *identity_cols).alias("hash"),
    )
    sampled = lookup_join(
        rows, cdf_tables.drop("mixed_size"), ["source"], "inner"
    ).select(
        "row",
        "hash",
        poisson_count(col("table"), _hash_to_uniform(col("hash"))).alias("copies"),
    )
    copies = replicate(sampled, "copies", max_copies or 0).select(
        "row", "copy", _hash_to_uniform(xxhash64("hash", "copy")).alias("shuffle_key")
    )
    # The key is uniform, so equal-width ranges give balanced partitions without a sampling pass.
    n_partitions = partitions_for(docs, mixed_size or 0)
    partition_id = floor(col("shuffle_key") * n_partitions).cast("int")
    ordered = copies.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
    return unpack(
        ordered, **{name: col(name) for name in ("copy", "shuffle_key") if annotate}
    )


def poisson_table(rate: Column) -> Column:
    """Build a Poisson CDF table: ``cumulative`` probabilities for counts starting at ``first``.

    Probability masses are computed relative to the first count and normalized at the end, because
    ``exp(-rate)`` underflows to zero for rates above 745.
    """
    half_width = TAIL_DEVIATIONS * sqrt(rate)
    min_count = greatest(floor(rate - half_width), lit(0))

    def accumulate(acc: Column, count: Column) -> Column:
        mass = acc["mass"] * rate / count
        sums = acc["sums"]
        updated_sums = array_append(sums, element_at(sums, -1) + mass)
        return struct(mass.alias("mass"), updated_sums.alias("sums"))

    def normalize(acc: Column) -> Column:
        return transform(acc["sums"], lambda x: x / element_at(acc["sums"], -1))

    initial = struct(lit(1.0).alias("mass"), array(lit(1.0)).alias("sums"))
    counts = sequence(min_count + 1, ceil(rate + half_width) + 2 * TAIL_DEVIATIONS)
    cumulative = aggregate(counts, initial, accumulate, normalize)
    return struct(min_count.alias("first"), cumulative.alias("cumulative"))


def poisson_count(cdf_table: Column, uniform: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds ``uniform``."""
    cdf_prefix = let(
        uniform, lambda draw: F.filter(cdf_table["cumulative"], lambda p: p <= draw)
    )
    return cdf_table["first"] + F.size(cdf_prefix)


def _hash_to_uniform(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 11) / float(2**53)
