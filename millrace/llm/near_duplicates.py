"""Group near-duplicate texts using similarity sketches, LSH banding and exact verification.

1. Sketch each text map-side. Exact duplicates collapse into one *node* before any shuffle.
2. Bucket nodes by sketch band. Each bucket's best-connected member becomes its *pivot*, and all
   buckets with the same pivot form a *neighbourhood*.
3. Verify each neighbourhood on full shingle sets in bounded-size blocks, replicating the pivot to
   every block. A block emits at most one edge per member rather than all matching pairs.
4. Compute connected components over the edges.
5. Find cross-component edges missed in multi-block neighbourhoods. A text is pruned if too many of
   its shingles occur in no other component; the rest are compared block by block.

Every pair of texts that shares a band is therefore compared, connected or proven dissimilar,
regardless of bucket size. Large near-duplicate clusters and common passages take linear work. Only
large sets of texts just below the threshold cost more, and that work is distributed across tasks.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from millrace.llm.frames import text_key, unpack
from millrace.llm.sketches import band_keys, similarity_components, shingle_set
from millrace.operators.components import connected_components
from millrace.operators.skew import HotKeys, find_hot_keys, lookup_join
from millrace.sources.workspace import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching and for partitioning the comparisons.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``threshold``. Rows per band are maximised while a pair exactly at the threshold misses
    all ``bands`` with probability at most ``miss_rate``. A block holds about ``block_texts`` texts
    or ``block_shingles`` shingles; neither setting affects which texts match.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    miss_rate: float = 1e-5
    block_texts: int = 200
    block_shingles: int = 500_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError("threshold must be in (0, 1], and shingles need a word")
        if (1 - self.threshold) ** self.bands > self.miss_rate:
            raise ValueError("too few bands for this threshold and miss rate")

    @property
    def band_rows(self) -> int:
        min_collision_prob = 1 - self.miss_rate ** (1 / self.bands)
        return max(int(math.log(min_collision_prob, min(self.threshold, 0.95))), 1)

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def blocks_needed(self, members: Column) -> Column:
        """Return an aggregate counting the blocks needed for rows where ``members`` is true."""
        block_fraction = greatest(
            col("n_shingles") / self.block_shingles, lit(1 / self.block_texts)
        )
        return ceil(F.sum(when(members, block_fraction).otherwise(0)))


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key in the document's connected component, and ``kept`` is true
    if that is the document's own key. A text shorter than a shingle forms a single shingle. Null or
    wordless texts have no shingles and match nothing. The threshold is inclusive.

    Matching uses only the full text: duplicate rows get the same result, and a row with a null key
    is kept only if every key in its component is null. Empty input produces empty output.
    Other columns are ignored.
    """
    sketches, text_groups, hot = _group_texts(docs, similarity, key, text)
    component_id = coalesce("component_id", "id")
    return _partitioned_join(sketches, text_groups, "text_key", hot, "left").select(
        col("id").alias(key),
        "n_shingles",
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents to one row per near-duplicate group, preserving all columns.

    The row with the smallest key is kept, with ties broken by text fingerprint and then by row
    hash. Texts without words are never grouped and are all kept.
    """
    sketches, text_groups, hot = _group_texts(docs, similarity, key, text)
    duplicates = sketches.groupBy("text_key", "id").count().filter("count > 1")
    ties = duplicates.join(text_groups.filter("leads"), "text_key").filter(
        "id <=> component_id"
    )
    ties = materialize(ties.select("text_key", "component_id"), "tied")
    group_lookup = text_groups.join(
        ties.select("text_key", lit(True).alias("tied")), "text_key", "left"
    )

    rows = docs.select(struct("*").alias("row"), text_key(text).alias("text_key"))
    has_min_key = col("row")[key].eqNullSafe(col("component_id"))
    should_keep = isnull("leads") | (col("leads") & has_min_key & isnull("tied"))
    deduped = (
        _partitioned_join(rows, group_lookup, "text_key", hot, "left")
        .filter(should_keep)
        .select("row")
    )
    if not ties.isEmpty():
        tied_rows = lookup_join(rows, ties, ["text_key"], "inner", hot).filter(
            has_min_key
        )
        first_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
        deduped = deduped.unionByName(
            tied_rows.groupBy("text_key").agg(first_row).select("row")
        )
    return unpack(deduped)


def _partitioned_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, hot: HotKeys, how: str = "inner"
) -> DataFrame:
    """Shuffle hash join a corpus-scale lookup, to avoid broadcasting it or sorting the text."""
    return lookup_join(df, lookup_df.hint("shuffle_hash"), [join_key], how, hot)


def _group_texts(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text: str
) -> tuple[DataFrame, DataFrame, HotKeys]:
    """Return the sketched rows, the texts in groups of two or more rows, and the hot text keys.

    Each grouped text has a ``component_id``, and ``leads`` marks exactly one text per group.
    """
    sketches = docs.select(
        col(key).alias("id"),
        text_key(text).alias("text_key"),
        _compute_sketch(col(text), similarity).alias("sketch"),
    )
    sketches = materialize(sketches.select("id", "text_key", "sketch.*"), "sketches")
    nodes = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("text_key", "n_shingles", "bands")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    texts = docs.select(
        text_key(text).alias("text_key"), col(text).cast("binary").alias("text")
    )
    hot = find_hot_keys(sketches, ["text_key"])
    candidates = _partitioned_join(
        texts, _build_neighbourhoods(nodes), "text_key", hot
    ).drop("text_key")
    components = _find_components(
        materialize(candidates.dropDuplicates(["node"]), "texts"), similarity
    )

    roots = components.unionByName(
        components.select(col("root").alias("node"), "root").distinct()
    )
    grouped = (
        nodes.join(roots, "node", "left")
        .filter(col("root").isNotNull() | (col("copies") > 1))
        .select("text_key", "id", coalesce("root", "node").alias("root"))
    )
    grouped = materialize(grouped, "grouped")
    sort_key = struct(col("id").isNull().alias("unnamed"), "id", "text_key")
    leaders = materialize(
        grouped.groupBy("root").agg(F.min(sort_key).alias("leader")), "leaders"
    )
    text_groups = lookup_join(grouped, leaders, ["root"], "inner").select(
        "text_key",
        col("leader.id").alias("component_id"),
        (col("text_key") == col("leader.text_key")).alias("leads"),
    )
    return sketches.drop("bands"), materialize(text_groups, "texts"), hot


def _compute_sketch(text: Column, similarity: SimilarityConfig) -> Column:
    shingle_words = similarity.shingle_words
    n_bands = similarity.bands
    band_rows = similarity.band_rows

    @arrow_udf("n_shingles long, bands array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        shingle_counts, bucket_keys = [], []
        for value in texts:
            shingles = shingle_set(value.as_py(), shingle_words)
            shingle_counts.append(len(shingles))
            bucket_keys.append(band_keys(shingles, n_bands, band_rows))
        columns = [
            pa.array(shingle_counts, pa.int64()),
            pa.array(bucket_keys, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "bands"])

    return sketch(text.cast("binary"))


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return each node that shares a bucket, with the ``pivots`` of its buckets.

    The pivot is the member with the largest total bucket size. Among edited copies this is the
    original, which the others are most likely to match, so they end up in one neighbourhood.
    """
    node_buckets = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    hot = find_hot_keys(node_buckets, ["bucket"])
    members = _partitioned_join(node_buckets, shared_buckets, "bucket", hot)
    members = materialize(
        members.select("bucket", "node", total_bucket_size.alias("reach")), "members"
    )
    pivots = members.groupBy("bucket").agg(
        F.max(struct("reach", "node"))["node"].alias("pivot")
    )
    node_pivots = _partitioned_join(
        members, pivots, "bucket", find_hot_keys(members, ["bucket"])
    )
    node_pivots = node_pivots.groupBy("node").agg(collect_set("pivot").alias("pivots"))
    return materialize(
        node_pivots.join(nodes.select("node", "text_key", "n_shingles"), "node"),
        "homes",
    )


def _find_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify all neighbourhoods and map each non-root ``node`` to its component's ``root``."""
    members = texts.select(
        "node", "n_shingles", "text", explode("pivots").alias("pivot")
    )
    block_counts = members.groupBy("pivot").agg(
        similarity.blocks_needed(lit(True)).alias("blocks")
    )
    oversized = materialize(block_counts.filter("blocks > 1"), "crowded")

    n_blocks = coalesce("blocks", lit(1))
    assigned_block = array(pmod(xxhash64("node"), n_blocks))
    tiles = when(col("node") == col("pivot"), _index_range(n_blocks)).otherwise(
        assigned_block
    )
    tiled_members = lookup_join(members, oversized, ["pivot"]).withColumn(
        "tile", explode(tiles)
    )
    components = connected_components(
        _links_within_tiles(tiled_members, similarity), "node", "root"
    )
    if oversized.isEmpty():
        return components
    oversized_members = lookup_join(members, oversized, ["pivot"], "left_semi").join(
        components, "node", "left"
    )
    oversized_members = materialize(
        oversized_members.withColumn("root", coalesce("root", "node")), "crowd"
    )
    cross_block_edges = materialize(
        _find_cross_block_edges(oversized_members, similarity), "links"
    )
    if cross_block_edges.isEmpty():
        return components
    return connected_components(
        components.unionByName(cross_block_edges), "node", "root"
    )


def _find_cross_block_edges(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the cross-component edges missed by per-block verification, as pairs of roots.

    Members outside the pivot's component are hashed into the leading (outer) blocks, and those
    inside it into the remaining (inner) blocks. A tile pairs an outer block with itself or a later
    block, so the pivot's component is not compared with itself again.
    """
    pivot_stats = members.groupBy("pivot").agg(
        F.max(when(col("node") == col("pivot"), col("root"))).alias("main"),
        (F.min("root") < F.max("root")).alias("is_mixed"),
    )
    members = lookup_join(
        members,
        materialize(pivot_stats.filter("is_mixed"), "mixed"),
        ["pivot"],
        "inner",
    )
    members = members.join(
        _find_cross_component_candidates(members.dropDuplicates(["node"]), similarity),
        "node",
    )
    members = materialize(
        members.withColumn("outside", col("root") != col("main")), "crowd"
    )
    block_counts = members.groupBy("pivot").agg(
        similarity.blocks_needed(col("outside")).alias("outer_blocks"),
        similarity.blocks_needed(~col("outside")).alias("inner_blocks"),
    )
    pending_pivots = materialize(block_counts.filter("outer_blocks > 0"), "crowded")
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    node_hash = xxhash64("node")
    block_id = when(col("outside"), pmod(node_hash, n_outer)).otherwise(
        n_outer + pmod(node_hash, n_inner)
    )
    partner_blocks = _index_range(
        when(col("outside"), n_outer + n_inner).otherwise(n_outer)
    )
    tiled_members = (
        lookup_join(members, pending_pivots, ["pivot"], "inner")
        .withColumn("partner", explode(partner_blocks))
        .withColumn(
            "tile",
            least(block_id, "partner") * (n_outer + n_inner)
            + greatest(block_id, "partner"),
        )
    )
    return _links_within_tiles(
        tiled_members.withColumn("node", col("root")), similarity
    )


def _find_cross_component_candidates(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share enough shingles with other components to possibly match one."""
    shingle_words = similarity.shingle_words
    threshold = similarity.exact_threshold

    @arrow_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = [
            shingle_set(text.as_py(), shingle_words).view(np.int64) for text in batch
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    shingle_sets = texts.select(
        "node", "root", "n_shingles", hash_shingles("text").alias("hash")
    )
    node_shingles = materialize(shingle_sets, "sets").withColumn(
        "hash", explode("hash")
    )
    shared_shingles = node_shingles.groupBy("hash").agg(
        (F.min("root") < F.max("root")).alias("is_common")
    )
    shared_shingles = materialize(
        shared_shingles.filter("is_common").select("hash"), "common"
    )
    counts = (
        lookup_join(node_shingles, shared_shingles, ["hash"], "left_semi")
        .groupBy("node", "n_shingles")
        .count()
    )
    scaled_min_overlap = col("n_shingles") * threshold.numerator
    return counts.filter(
        col("count") * threshold.denominator >= scaled_min_overlap
    ).select("node")


def _links_within_tiles(placed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges from each ``node`` to its ``root``, the smallest connected node in its tile."""
    shingle_words = similarity.shingle_words
    threshold = similarity.exact_threshold

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        shingle_sets = [
            shingle_set(text, shingle_words) for text in tile["text"].to_pylist()
        ]
        roots = nodes[similarity_components(shingle_sets, threshold)]
        return pa.table({"node": nodes[roots != nodes], "root": roots[roots != nodes]})

    tiles = placed.select("pivot", "tile", "node", "text").groupBy("pivot", "tile")
    return tiles.applyInArrow(verify_tile, "node long, root long")


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)
