"""Extract the main text of web pages with one inferred wrapper per host.

Pages are parsed into patterns map-side, and statistics for identical patterns are aggregated before
the shuffle, so large hosts do not cause skew. Each host's distinct patterns are then aligned in two
stages, and the wrapper is joined back to the pages. Inference uses every page, without sampling.
"""

import json
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from xxhash import xxh3_64_intdigest

from millrace.llm.frames import shuffle_partitions, unpack, with_fields
from millrace.llm.main_text import article_blocks
from millrace.llm.page_tokens import page_tokens
from millrace.llm.urls import extract_host
from millrace.llm.wrappers import (
    NodeStats,
    Node,
    apply_wrapper_stats,
    as_regex,
    from_rows,
    generalise,
    prune_unshared_nodes,
    build_page_pattern,
    to_rows,
)
from millrace.operators.skew import lookup_join
from millrace.sources.workspace import materialize

# Number of hash buckets per host. Patterns are aligned within each bucket, then across buckets.
PARTS_PER_HOST = 1024

# A wrapper with more nodes is sent once per group of pages instead of being joined to every page.
MAX_JOINED_NODES = 1000
MIN_RUN_PAGES = 1000

SHAPE_FIELDS = {
    "depth": pa.int32(),
    "tag": pa.string(),
    "name": pa.string(),
    "role": pa.string(),
    "optional": pa.bool_(),
    "repeated": pa.bool_(),
}
PATTERN_TYPE = pa.list_(
    pa.struct(SHAPE_FIELDS | dict.fromkeys(NodeStats._fields, pa.int64()))
)
SHAPED_PATTERN_TYPE = pa.struct({"shape": pa.int64(), "pattern": PATTERN_TYPE})
WRAPPERS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "part": pa.int64(),
        "pattern": PATTERN_TYPE,
        "expression": pa.string(),
    }
)


def infer_wrappers(
    pages_df: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    max_nodes: int = 1000,
) -> DataFrame:
    """Return one row per ``host``, with its wrapper as a ``pattern`` and a regular ``expression``.

    Every page is aligned in full. If a ``pattern`` exceeds ``max_nodes``, nodes unique to one page
    are then pruned, since their statistics can be recomputed from that page. Shared nodes are kept
    regardless of size. Pages without a host are ignored. Patterns are aligned in a deterministic
    order, so the result does not depend on input row order.
    """

    @arrow_udf(from_arrow_type(SHAPED_PATTERN_TYPE))
    def parse_patterns(bodies: pa.Array) -> pa.Array:
        def parse_and_hash(body: pa.BinaryScalar) -> tuple:
            rows = to_rows(_parse_page(body)[0])
            shape = repr([row[: len(SHAPE_FIELDS)] for row in rows])
            return xxh3_64_intdigest(shape.encode()) >> 1, rows

        return pa.array(
            map(parse_and_hash, bodies), SHAPED_PATTERN_TYPE, size=len(bodies)
        )

    with_host_df = pages_df.select(
        extract_host(col(url_col)).alias("host"), col(html_col).alias("html")
    )
    parsed_df = with_fields(
        with_host_df.where("host != ''"), parse_patterns(col("html").cast("binary"))
    )
    nodes_df = parsed_df.select(
        "host", "shape", posexplode("pattern").alias("place", "node")
    )
    agg_by_prefix = {"least": F.min, "most": F.max}
    agg_exprs = [
        agg_by_prefix.get(n.split("_")[0], F.sum)(n).alias(n) for n in NodeStats._fields
    ]
    flattened_df = nodes_df.select("host", "shape", "place", "node.*")
    node_stats_df = flattened_df.groupBy("host", "shape", "place", *SHAPE_FIELDS).agg(
        *agg_exprs
    )
    node = struct("place", struct(*SHAPE_FIELDS, *NodeStats._fields).alias("node"))
    patterns_df = node_stats_df.groupBy("host", "shape").agg(
        sort_array(collect_list(node))["node"].alias("pattern")
    )
    partial_df = _align_patterns(
        patterns_df.withColumn("part", col("shape") % PARTS_PER_HOST)
    )
    rekeyed_df = partial_df.select(
        "host", col("part").alias("shape"), "pattern", lit(0).alias("part")
    )
    return materialize(_align_patterns(rekeyed_df, max_nodes).drop("part"), "wrappers")


def extract_main_text(
    pages_df: DataFrame,
    wrappers_df: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, in page order, one per line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    excluded. A page whose host has no wrapper, or whose URL is null, uses only its own statistics.
    Null or empty HTML, or a page without an article, yields an empty string. Ties between article
    containers go to the first. Duplicate rows get the same result, and empty input gives empty
    output. An existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        parse_wrapper = lru_cache(maxsize=256)(_pattern_from_json)

        def extract_page(body: pa.BinaryScalar, stored: pa.StringScalar) -> str:
            return _extract_page_text(
                body, parse_wrapper(stored.as_py()) if stored.is_valid else None
            )

        for bodies, wrapper_jsons in batches:
            yield pa.array(
                map(extract_page, bodies, wrapper_jsons), pa.string(), size=len(bodies)
            )

    packed_df = pages_df.select(
        struct("*").alias("row"), extract_host(col(url_col)).alias("host")
    )
    body = col("row")[html_col].cast("binary")
    is_large = size("pattern") > MAX_JOINED_NODES
    serialized_df = wrappers_df.select(
        "host",
        when(~is_large, to_json("pattern")).alias("wrapper"),
        is_large.alias("large"),
    )
    joined_df = lookup_join(packed_df, serialized_df, ["host"]).where(
        "large IS NOT TRUE"
    )
    extracted_df = unpack(joined_df, text=extract(body, "wrapper"))
    large_wrappers_df = wrappers_df.where(is_large)
    return (
        extracted_df
        if large_wrappers_df.isEmpty()
        else extracted_df.union(_extract_in_runs(packed_df, large_wrappers_df, body))
    )


def _extract_in_runs(
    packed_df: DataFrame, wrappers_df: DataFrame, body: Column
) -> DataFrame:
    """Extract text for the wrappers' hosts in salted groups, each preceded by one wrapper row."""

    @arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        wrapper = None
        for bodies, wrapper_jsons in batches:
            texts = []
            for page, wrapper_json in zip(bodies, wrapper_jsons):
                if wrapper_json.is_valid:
                    wrapper = _pattern_from_json(wrapper_json.as_py())
                texts.append(
                    None if wrapper_json.is_valid else _extract_page_text(page, wrapper)
                )
            yield pa.array(texts, pa.string())

    num_partitions = shuffle_partitions(packed_df)
    num_salts = least(
        ceil(col("pattern")[0]["pages"] / MIN_RUN_PAGES), lit(num_partitions)
    )
    joined_df = lookup_join(
        packed_df,
        wrappers_df.select("host", num_salts.alias("runs")),
        ["host"],
        "inner",
    )
    salt = pmod(xxhash64(spark_partition_id(), body), col("runs"))
    serialized_df = wrappers_df.select(
        "host", to_json("pattern").alias("wrapper"), num_salts.alias("runs")
    )
    replicated_df = serialized_df.withColumn(
        "run", explode(sequence(lit(0), col("runs") - 1))
    )
    sorted_df = (
        joined_df.withColumn("run", salt)
        .unionByName(replicated_df, allowMissingColumns=True)
        .repartition(num_partitions, "host", "run")
        .sortWithinPartitions("host", "run", col("wrapper").isNull())
    )
    # The UDF depends on preceding rows, so mark it nondeterministic to prevent filter pushdown.
    extracted_df = sorted_df.select(
        "row", extract.asNondeterministic()(body, "wrapper").alias("text")
    )
    return unpack(extracted_df.where("text IS NOT NULL"), text=col("text"))


def _pattern_from_json(stored: str) -> Node:
    return from_rows(node.values() for node in json.loads(stored))


def _extract_page_text(body: pa.BinaryScalar, wrapper: Node | None) -> str:
    page, blocks = _parse_page(body)
    if wrapper:
        apply_wrapper_stats(page, wrapper)
    return "\n".join(blocks[index] for index in article_blocks(page))


def _parse_page(body: pa.BinaryScalar) -> tuple[Node, list[str]]:
    return build_page_pattern(
        page_tokens((body.as_py() or b"").decode("utf-8-sig", errors="replace"))
    )


def _align_patterns(
    patterns_df: DataFrame, prune_threshold: float = math.inf
) -> DataFrame:
    """Align patterns per host and part in ``shape`` order, keeping two in memory at a time.

    Only prune a host's final result: a node seen once in one part may also occur in another.
    """

    def align_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for (host, part), group in groupby(
            rows, lambda row: (row[0].as_py(), row[1].as_py())
        ):
            samples = (
                from_rows(node.values() for node in row[2].as_py()) for row in group
            )
            wrapper = next(samples)
            for sample in samples:
                generalise(wrapper, sample)
            expression = as_regex(wrapper)
            if sum(1 for _ in wrapper.walk()) > prune_threshold:
                prune_unshared_nodes(wrapper)
            columns = [[host], [part], [to_rows(wrapper)], [expression]]
            yield pa.record_batch(columns, schema=WRAPPERS_SCHEMA)

    return (
        patterns_df.repartition(shuffle_partitions(patterns_df), "host", "part")
        .sortWithinPartitions("host", "part", "shape")
        .select("host", "part", "pattern")
        .mapInArrow(align_groups, from_arrow_schema(WRAPPERS_SCHEMA))
    )
