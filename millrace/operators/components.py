"""Connected components of an undirected graph.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never grows, and the number of iterations
is logarithmic in the longest path length. Adjacency lists are never collected: each node's
neighbours are aggregated to their minimum, which is then joined back.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from millrace.operators.skew import (
    HotKeys,
    find_hot_keys,
    is_broadcastable,
    lookup_join,
    materialize_if_large,
)
from millrace.sources.workspace import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest node in its component.

    Roots, including isolated nodes, are omitted from the output.
    """
    edges = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(edges.distinct(), "links")
    converged_dfs = []
    while not (
        non_star_nodes := materialize_if_large(_non_star_nodes(edges), "tangled")
    ).isEmpty():
        hot_keys = find_hot_keys(_explode_endpoints(edges), ["node"])
        if is_broadcastable(edges):
            large_star_edges = _large_star(edges, hot_keys)
        else:
            # Most components are tiny and converge immediately, so only iterate on the rest.
            centres = materialize(
                _unconverged_centres(edges, non_star_nodes, hot_keys), "centres"
            )
            converged_dfs.append(
                lookup_join(edges, centres, ["low"], "left_anti", hot_keys)
            )
            active_edges = materialize(
                lookup_join(edges, centres, ["low"], "left_semi", hot_keys), "links"
            )
            large_star_edges = materialize(_large_star(active_edges, hot_keys), "links")
        edges = materialize(_small_star(large_star_edges, hot_keys), "links")
    star_edges = reduce(DataFrame.unionByName, converged_dfs, edges)
    return star_edges.select(col("high").alias("node"), col("low").alias("root"))


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(posexplode(array("low", "high")).alias("points_down", "node"))


def _smallest_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = lookup_join(
        edges, _smallest_neighbours(edges, "low"), ["low"], "left", hot_keys
    )
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(
        edges, _smallest_neighbours(edges, "high"), ["high"], "inner", hot_keys
    )
    high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(high.alias("high"), col("smallest").alias("low")).distinct()


def _non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with a smaller neighbour and degree above 1. A converged star has none."""
    nodes = (
        _explode_endpoints(edges)
        .groupBy("node")
        .agg(F.max("points_down").alias("points_down"), count("*").alias("links"))
    )
    return nodes.filter((col("points_down") == 1) & (col("links") > 1)).select("node")


def _unconverged_centres(
    edges: DataFrame, non_star_nodes: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the non-star nodes and their smaller neighbours as distinct ``low`` endpoints."""
    non_star_edges = lookup_join(
        edges, non_star_nodes.toDF("high"), ["high"], "left_semi", hot_keys
    )
    return (
        non_star_edges.select("low").unionByName(non_star_nodes.toDF("low")).distinct()
    )
