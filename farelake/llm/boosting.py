"""Gradient-boosted trees with logistic loss, trained on histograms aggregated in Spark SQL."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.session import cached

# The (gradient, hessian) of the loss, summed over a set of rows.
GradientSums = tuple[float, float]


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size, tree depth, binning and regularization."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.6
    bins: int = 32
    l2: float = 1.0
    min_gain: float = 0.5
    max_step: float = 3.0


@dataclass
class Tree:
    """A decision tree rooted at node 1.

    Node n routes rows to 2n if `feature <= threshold`, otherwise to 2n + 1.
    """

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, outputs: Mapping[int, float] | None = None, node: int = 1) -> str:
        """Build a SQL expression for a row's leaf output, or its leaf id if `outputs` is None."""
        if node not in self.splits:
            return str(node) if outputs is None else f"{outputs[node]!r}D"
        feature, threshold = self.splits[node]
        left = self.sql(outputs, 2 * node)
        right = self.sql(outputs, 2 * node + 1)
        return f"if(`{feature}` <= {threshold!r}D, {left}, {right})"


@dataclass
class BoostedTrees:
    """A binary classifier whose log-odds are `base` plus the sum of its tree outputs."""

    base: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability as an expression over the feature columns."""
        margin = " + ".join(
            [f"{self.base!r}D", *(tree.sql(tree.values) for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({margin})))")


def fit_boosted_trees(
    sample: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit a model on a bounded-size sample with non-null numeric `features` and a boolean `label`.

    The sample is binned and aggregated into weighted rows once. Each tree level then takes one
    aggregation, and only its histogram is collected. An empty sample gives a probability of 0.5.
    """
    with cached(_bin_features(sample, features, label, params.bins)) as binned:
        class_counts = defaultdict(int, binned.groupBy("label").sum("weight").collect())
        model = BoostedTrees(math.log((class_counts[1] + 1) / (class_counts[0] + 1)))
        for _ in range(params.trees if class_counts[0] and class_counts[1] else 0):
            scored = binned.coalesce(1).withColumn("chance", model.probability())
            tree = _grow_tree(scored, features, params)
            if not tree.splits:
                break
            model.trees.append(tree)
    return model


def _bin_features(
    sample: DataFrame, features: Sequence[str], label: str, num_bins: int
) -> DataFrame:
    """Replace each value with its bin's upper edge and aggregate identical rows into a weight.

    Edges are evenly spaced over a feature's distinct values, so rare values keep their bins.
    """
    value_exprs = {name: f"double(`{name}`)" for name in features}
    edge_rank = f"int(ceil(size(seen) * i / {num_bins}))"
    edges_lambda = (
        f"seen -> transform(sequence(1, {num_bins}), i -> get(seen, {edge_rank} - 1))"
    )
    distinct_exprs = (
        f"sort_array(collect_set({value}))" for value in value_exprs.values()
    )
    edges = sample.selectExpr(
        *[f"transform(array({d}), {edges_lambda})[0]" for d in distinct_exprs]
    ).first()
    binned_cols = []
    for (name, value), feature_edges in zip(value_exprs.items(), edges, strict=True):
        sorted_edges = sorted({edge or 0.0 for edge in feature_edges})
        when_clauses = " ".join(
            f"WHEN {value} <= {edge!r}D THEN {edge!r}D" for edge in sorted_edges
        )
        binned_cols.append(F.expr(f"CASE {when_clauses} END").alias(name))
    grouped = sample.groupBy(*binned_cols, F.col(label).cast("int").alias("label"))
    return grouped.agg(F.count("*").alias("weight")).repartition(1)


def _grow_tree(
    scored: DataFrame, features: Sequence[str], params: BoostingParams
) -> Tree:
    """Grow one tree, level by level, on the gradients of the current model."""
    tree = Tree()
    for level in range(params.depth):
        histograms = _build_histograms(scored, features, tree)
        splits_before = len(tree.splits)
        for node, histogram in histograms.items():
            if node >= 2**level:
                _split_leaf(tree, node, histogram, params)
        if len(tree.splits) == splits_before:
            break
    return tree


def _build_histograms(
    scored: DataFrame, features: Sequence[str], tree: Tree
) -> dict[int, dict[str, dict[float, GradientSums]]]:
    """Sum gradients and hessians by leaf, feature and bin, with bins in ascending order."""
    exploded = scored.selectExpr(
        f"{tree.sql()} AS node",
        "weight * (chance - label) AS gradient",
        "weight * chance * (1 - chance) AS curvature",
        f"posexplode(array({', '.join(f'`{name}`' for name in features)}))",
    )
    histograms: dict = defaultdict(lambda: defaultdict(dict))
    sums = exploded.groupBy("node", "pos", "col").sum("gradient", "curvature")
    for node, feature_idx, edge, gradient, hessian in sorted(sums.collect()):
        histograms[node][features[feature_idx]][edge] = (
            round(gradient, 6),
            round(hessian, 6),
        )
    return histograms


def _sum_gradients(partial_sums: Iterable[GradientSums]) -> GradientSums:
    gradients, hessians = zip(*partial_sums, strict=True)
    return math.fsum(gradients), math.fsum(hessians)


def _split_leaf(
    tree: Tree,
    node: int,
    histogram: Mapping[str, Mapping[float, GradientSums]],
    params: BoostingParams,
) -> None:
    """Apply the highest-gain split to a leaf if its gain exceeds `min_gain`."""

    def compute_leaf_score(sums: GradientSums) -> float:
        return sums[0] ** 2 / (sums[1] + params.l2) / 2

    def compute_leaf_value(sums: GradientSums) -> float:
        newton_step = -sums[0] / (sums[1] + params.l2)
        return params.learning_rate * max(
            -params.max_step, min(newton_step, params.max_step)
        )

    best_gain = params.min_gain
    for feature, bins in histogram.items():
        edges, sums = list(bins), list(bins.values())
        for split_idx in range(1, len(edges)):
            left = _sum_gradients(sums[:split_idx])
            right = _sum_gradients(sums[split_idx:])
            gain = round(
                compute_leaf_score(left)
                + compute_leaf_score(right)
                - compute_leaf_score(_sum_gradients(sums)),
                3,
            )
            if gain > best_gain:
                best_gain = gain
                tree.splits[node] = (feature, edges[split_idx - 1])
                tree.values |= {
                    2 * node: compute_leaf_value(left),
                    2 * node + 1: compute_leaf_value(right),
                }
