"""Exact per-feature Shapley values (path-dependent TreeSHAP) for tree model scores.

The value of a feature subset is the expected model output when splits on those features follow the row and all other
splits are weighted by the background distribution. If each feature is included independently with probability t, a
feature's Shapley value is the integral over t of its expected marginal contribution. The integrand is a low-degree
polynomial, so Gauss-Legendre quadrature with a few points evaluates it exactly in a single tree traversal.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.polynomial.legendre import leggauss
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, lit

from riskspark.batches import (
    Batches,
    matrix_to_list_array,
    list_array_to_matrix,
    map_batches,
)
from riskspark.models.inputs import select_inputs
from riskspark.models.trees import (
    LOG_ODDS,
    BroadcastTreeEnsemble,
    Tree,
    accumulate_over_parts,
    broadcast_model_parts,
)
from riskspark.workspace import BROADCAST_MAX_BYTES

BASE_VALUE = "base_value"
CONTRIBUTIONS = "contributions"
# Small enough for the working arrays to fit in the CPU cache.
BLOCK_ROWS = 4_096


def explain_scores(
    df: DataFrame,
    background_df: DataFrame,
    model: DataFrame,
    features: Sequence[str],
    keep_cols: Sequence[str],
    part_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Return ``keep_cols``, ``log_odds``, ``base_value`` (the background mean) and the Shapley ``contributions``.

    Contributions are ordered like ``features``, which must include every feature the model uses. The contributions
    and the base value sum to the log-odds.
    """
    initial_sums = {
        LOG_ODDS: lit(0.0),
        BASE_VALUE: lit(0.0),
        CONTRIBUTIONS: array_repeat(lit(0.0), len(features)),
    }

    def add_part(
        part: BroadcastTreeEnsemble, acc_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        ensemble_bc = part.forest
        counts_bc = df.sparkSession.sparkContext.broadcast(
            _count_leaf_rows(background_df, part)
        )
        feature_indices = [features.index(name) for name in part.inputs.features]
        output_cols = [*passthrough_cols, *initial_sums]

        def explain_batches(batches: Batches) -> Batches:
            for block in (
                batch.slice(start, BLOCK_ROWS)
                for batch in batches
                for start in range(0, len(batch), BLOCK_ROWS)
            ):
                inputs = ensemble_bc.value.input_matrix(block)
                base_value = block[BASE_VALUE].to_numpy()
                shap_by_input = np.zeros_like(inputs)
                shap_by_feature = list_array_to_matrix(block[CONTRIBUTIONS]).T.copy()
                for tree, leaf_counts in zip(ensemble_bc.value.trees, counts_bc.value):
                    base_value = base_value + _add_shapley_values(
                        tree, leaf_counts, inputs, shap_by_input
                    )
                np.add.at(shap_by_feature, feature_indices, shap_by_input)
                results = [
                    ensemble_bc.value.log_odds(block),
                    base_value,
                    matrix_to_list_array(shap_by_feature.T),
                ]
                yield pa.record_batch(
                    [*block.select(passthrough_cols).columns, *results], output_cols
                )

        input_df = select_inputs(acc_df, [part.inputs], output_cols)
        return map_batches(
            input_df, explain_batches, input_df.schema[: len(output_cols)].toNullable()
        )

    return accumulate_over_parts(
        df, broadcast_model_parts(model, part_bytes), initial_sums, add_part, keep_cols
    )


def _count_leaf_rows(
    background_df: DataFrame, part: BroadcastTreeEnsemble
) -> list[np.ndarray]:
    """Count background rows per leaf, as one node-indexed array per tree. Tasks emit only non-zero counts."""
    ensemble_bc = part.forest

    def count_partition(batches: Batches) -> Batches:
        counts = [
            np.zeros(len(tree.input_no), np.int64) for tree in ensemble_bc.value.trees
        ]
        for inputs in map(ensemble_bc.value.input_matrix, batches):
            for tree, tree_counts in zip(ensemble_bc.value.trees, counts):
                tree_counts += np.bincount(
                    tree.leaves_reached(inputs), minlength=len(tree_counts)
                )
        flat_counts = np.concatenate(counts)
        yield pa.record_batch(
            {
                "node": np.flatnonzero(flat_counts),
                "n_rows": flat_counts[flat_counts > 0],
            }
        )

    input_df = select_inputs(background_df, [part.inputs], background_df.columns[:1])
    totals = (
        map_batches(input_df, count_partition, "node bigint, n_rows bigint")
        .groupBy("node")
        .agg(F.sum("n_rows"))
        .toArrow()
    )
    flat_counts = np.zeros(sum(part.tree_sizes))
    flat_counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return np.split(flat_counts, np.cumsum(part.tree_sizes)[:-1])


class _PathElement(NamedTuple):
    """One feature's splits along a path: the background fraction that satisfies them, and whether each row does."""

    share: float = 1.0
    passes: np.ndarray | bool = True

    def chance(self, t: np.ndarray) -> np.ndarray:
        """Return the probability of satisfying the splits at each quadrature point ``t``.

        Zeros are replaced with 1 to avoid division by zero. This is safe because the subtree then has zero weight.
        """
        probability = self.share * (1 - t) + self.passes * t
        return np.where(probability > 0, probability, 1.0)


def _add_shapley_values(
    tree: Tree, leaf_counts: np.ndarray, inputs: np.ndarray, shap_values: np.ndarray
) -> float:
    """Add one tree's contributions in place to ``shap_values`` (shaped like ``inputs``) and return its base value."""
    cover_fractions, depth, base_value = _compute_tree_stats(tree, leaf_counts)
    points, weights = leggauss(min(depth, len(inputs)) // 2 + 1)
    t = (points[:, None] + 1) / 2
    n_rows = inputs.shape[1]

    def visit(
        node: int, path_prob: np.ndarray, path: Mapping[int, _PathElement]
    ) -> np.ndarray:
        """Return the probability-weighted sum of the subtree's leaf values, per quadrature point and row."""
        feature = tree.input_no[node]
        if feature < 0:
            return path_prob * tree.leaf_value[node]
        is_left = tree.goes_left(np.full(n_rows, node), inputs[feature])
        old, total = path.get(feature, _PathElement()), 0
        for child, takes_branch in zip(
            tree.children[2 * node : 2 * node + 2], (~is_left, is_left)
        ):
            new = _PathElement(
                old.share * cover_fractions[child], old.passes & takes_branch
            )
            old_prob, new_prob = old.chance(t), new.chance(t)
            subtree_sum = visit(
                child,
                path_prob * new_prob / old_prob * (new.passes | (new.share > 0)),
                {**path, feature: new},
            )
            delta = (new.passes - new.share) / new_prob - (
                old.passes - old.share
            ) / old_prob
            shap_values[feature] += weights @ (subtree_sum * delta) / 2
            total = total + subtree_sum
        return total

    visit(0, np.ones((len(t), n_rows)), {})
    return base_value


def _compute_tree_stats(
    tree: Tree, leaf_counts: np.ndarray
) -> tuple[np.ndarray, int, float]:
    """Return each node's fraction of its parent's rows (0.5 if there are none), the tree depth and the mean output."""
    cover_fractions = np.ones(len(leaf_counts))

    def visit(node: int) -> tuple[float, int, float]:
        if tree.input_no[node] < 0:
            return leaf_counts[node], 0, tree.leaf_value[node]
        children = tree.children[2 * node : 2 * node + 2]
        counts, depths, means = zip(*map(visit, children))
        cover_fractions[children] = (
            np.divide(counts, sum(counts)) if sum(counts) else 0.5
        )
        return sum(counts), max(depths) + 1, cover_fractions[children] @ means

    return cover_fractions, *visit(0)[1:]
