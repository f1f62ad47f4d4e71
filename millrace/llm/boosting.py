"""Gradient-boosted trees for binary classification, trained and scored with the DataFrame API.

The trees are oblivious: all nodes at a level share the same split, as in Prokhorenkova et al.
(2018). A tree is therefore a short list of comparisons and a table of leaves, which compiles to one
array lookup. Each level's split is chosen from one aggregation of gradients into histograms. Only
the histograms are collected to the driver, and their size is bounded by the parameters.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, posexplode

from millrace.sources.workspace import materialize

# Number of distinct training examples per task in each pass.
POINTS_PER_TASK = 100_000

# (feature name, threshold), representing the condition ``feature > threshold``.
Split = tuple[str, float]


@dataclass(frozen=True)
class Tree:
    """An oblivious tree. The results of ``splits`` form the bits of an index into ``leaves``."""

    splits: tuple[Split, ...]
    leaves: tuple[float, ...]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose log-odds are ``bias`` plus one leaf value from each tree."""

    bias: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the positive class probability, computed from the feature columns."""
        leaf_exprs = [
            f"array({', '.join(map(_double_literal_sql, tree.leaves))})[{_leaf_index_sql(tree.splits)}]"
            for tree in self.trees
        ]
        return 1 / (
            1 + exp(-expr(" + ".join([_double_literal_sql(self.bias), *leaf_exprs])))
        )


def fit_trees(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    trees: int = 12,
    depth: int = 3,
    learning_rate: float = 0.5,
    num_bins: int = 32,
    l2: float = 1.0,
) -> BoostedTrees:
    """Minimise the logistic loss on a boolean ``label_col``, fitting one tree per Newton step.

    Features must not be null. They are bucketed into ``num_bins`` quantile bins; ties between
    splits go to the first feature and the lowest threshold. Training stops early if no split
    reduces the loss. With no training examples, the model predicts 0.5.
    """
    # Aggregate duplicate examples into weights, making repeated passes cheap for discrete features.
    weighted = train_df.groupBy(
        *feature_cols, col(label_col).cast("int").alias("label")
    )
    weighted = materialize(weighted.agg(count("*").alias("weight")), "examples")
    percentiles_sql = ", ".join(
        _double_literal_sql(step / num_bins) for step in range(1, num_bins)
    )
    distinct_count, total_count, positive_count, *quantiles = weighted.agg(
        count("*"),
        F.sum("weight"),
        F.sum(col("weight") * col("label")),
        *[
            expr(f"percentile(`{name}`, array({percentiles_sql}), weight)")
            for name in feature_cols
        ],
    ).first()
    if not distinct_count:
        return BoostedTrees(0.0)
    thresholds = {
        name: sorted(set(values)) for name, values in zip(feature_cols, quantiles)
    }
    num_partitions = math.ceil(distinct_count / POINTS_PER_TASK)
    binned_df = weighted.withColumn("bins", _bin_features(thresholds)).coalesce(
        num_partitions
    )
    binned_df = materialize(binned_df, "examples").coalesce(num_partitions)
    model = BoostedTrees(
        math.log((positive_count + 0.5) / (total_count - positive_count + 0.5))
    )
    for _ in range(trees):
        splits, leaf_sums = (), []
        while len(splits) < depth:
            best = _find_best_split(
                _compute_histograms(binned_df, model, splits),
                thresholds,
                2 ** len(splits),
                l2,
            )
            if best is None:
                break
            splits, leaf_sums = (*splits, best[0]), best[1]
        if not splits:
            break
        leaves = tuple(
            round(-learning_rate * gradient / (hessian + l2), 6)
            for gradient, hessian in leaf_sums
        )
        model = BoostedTrees(model.bias, (*model.trees, Tree(splits, leaves)))
    return model


def _double_literal_sql(value: float) -> str:
    return f"{float(value)!r}D"


def _leaf_index_sql(splits: Sequence[Split]) -> str:
    bits = [
        f"if(`{name}` > {_double_literal_sql(threshold)}, {2**bit_index}, 0)"
        for bit_index, (name, threshold) in enumerate(reversed(splits))
    ]
    return " + ".join(bits) or "0"


def _bin_features(thresholds: Mapping[str, Sequence[float]]) -> Column:
    """Return each feature's bin index: the number of its thresholds below its value."""
    bin_exprs = [
        f"size(filter(array({', '.join(map(_double_literal_sql, values))}), cut -> `{name}` > cut))"
        for name, values in thresholds.items()
    ]
    return expr(f"array({', '.join(bin_exprs)})")


def _compute_histograms(
    binned_df: DataFrame, model: BoostedTrees, splits: Sequence[Split]
) -> Mapping[tuple[int, int], Mapping[int, tuple[float, float]]]:
    """Return the gradient and Hessian sums, keyed by (feature, leaf) and then by bin."""
    scored_df = binned_df.select(
        "*",
        expr(_leaf_index_sql(splits)).alias("leaf"),
        model.probability().alias("chance"),
    )
    probability = col("chance")
    weight = col("weight")
    # Decimal sums are order-independent, so the model does not depend on partitioning.
    gradients_df = scored_df.select(
        "leaf",
        ((probability - col("label")) * weight).cast("decimal(28, 9)").alias("slope"),
        (probability * (1 - probability) * weight)
        .cast("decimal(28, 9)")
        .alias("curve"),
        "bins",
    ).select("leaf", "slope", "curve", posexplode("bins").alias("feature", "bin"))
    histograms = defaultdict(dict)
    for feature, leaf, bin_index, gradient, hessian in (
        gradients_df.groupBy("feature", "leaf", "bin")
        .agg(F.sum("slope"), F.sum("curve"))
        .collect()
    ):
        histograms[feature, leaf][bin_index] = (float(gradient), float(hessian))
    return histograms


def _find_best_split(
    histograms: Mapping[tuple[int, int], Mapping[int, tuple[float, float]]],
    thresholds: Mapping[str, Sequence[float]],
    num_leaves: int,
    l2: float,
) -> tuple[Split, list[tuple[float, float]]] | None:
    """Return the best split and its per-leaf gradient and Hessian sums, or None if no gain."""

    def sum_bins(
        histogram: Mapping[int, tuple[float, float]], bins: range
    ) -> tuple[float, float]:
        entries = [histogram[bin_index] for bin_index in bins if bin_index in histogram]
        return math.fsum(entry[0] for entry in entries), math.fsum(
            entry[1] for entry in entries
        )

    def score_leaves(leaf_sums: Sequence[tuple[float, float]]) -> float:
        return sum(
            gradient * gradient / (hessian + l2) for gradient, hessian in leaf_sums
        )

    best, best_gain = None, 0.0
    for feature, (name, values) in enumerate(thresholds.items()):
        bins = range(len(values) + 1)
        leaf_histograms = [histograms[feature, leaf] for leaf in range(num_leaves)]
        parent_score = score_leaves(
            [sum_bins(histogram, bins) for histogram in leaf_histograms]
        )
        for bin_index, threshold in enumerate(values, 1):
            sides = (bins[:bin_index], bins[bin_index:])
            leaf_sums = [
                sum_bins(histogram, side)
                for histogram in leaf_histograms
                for side in sides
            ]
            if (gain := round(score_leaves(leaf_sums) - parent_score, 6)) > best_gain:
                best = ((name, threshold), leaf_sums)
                best_gain = gain
    return best
