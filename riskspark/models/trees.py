"""Scoring, evaluation and feature importance for boosted trees stored as a DataFrame with one row per tree.

``nodes`` is a binary tree with its root at index 0. A leaf has only ``leaf_value``. At a split node, a row goes
left if its ``feature`` is missing and ``missing_left`` is true, is a number <= ``threshold``, or is a string in
``categories``. The model's log-odds are the sum of the leaf values across all trees.

Rows are scored with NumPy on Arrow batches, because nested CASE expressions for even a modest model generate
more code than the JVM will compile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from riskspark import files
from riskspark.batches import Batches, map_batches
from riskspark.functions.rates import sigmoid
from riskspark.functions.sql_text import quoted
from riskspark.models.inputs import (
    MISSING_CODE,
    UNKNOWN_CODE,
    CategoryLookups,
    ModelInputs,
    load_in_parts,
    select_inputs,
)
from riskspark.operators.column_auc import collect_column_aucs
from riskspark.schema import LABEL, SCORE
from riskspark.workspace import BROADCAST_MAX_BYTES, materialize

TREE_SCHEMA = """
    tree_no bigint,
    nodes array<struct<
        feature: string, threshold: double, categories: array<string>, missing_left: boolean,
        left_child: int, right_child: int, gain: double, leaf_value: double>>
"""
LOG_ODDS = "log_odds"
TOP_FEATURES = 30
CODE_SPACE = 1 << 32

Node = Mapping[str, Any]


class Tree(NamedTuple):
    """A decision tree stored as node-indexed arrays.

    ``input_no`` is -1 for leaves. ``children`` holds each node's right child, then its left child. ``left_codes``
    holds the sorted ``node_index * CODE_SPACE + code`` keys of the categories that go left at categorical splits.
    """

    input_no: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    children: np.ndarray
    left_codes: np.ndarray
    leaf_value: np.ndarray

    def goes_left(self, node: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return whether each value goes left at its corresponding node. Categorical splits have a NaN threshold."""
        threshold = self.threshold.take(node)
        is_left = (values <= threshold) | (
            np.isnan(values) & self.missing_left.take(node)
        )
        if len(self.left_codes):
            categorical_rows = np.flatnonzero(
                np.isnan(threshold) & (values > UNKNOWN_CODE)
            )
            keys = node[categorical_rows] * CODE_SPACE + values[
                categorical_rows
            ].astype(np.int64)
            is_left[categorical_rows] = (
                self.left_codes.take(self.left_codes.searchsorted(keys), mode="clip")
                == keys
            )
        return is_left

    def leaves_reached(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        n_rows = inputs.shape[1]
        return self.walk(
            n_rows, lambda rows, _, input_no: inputs.take(input_no * n_rows + rows)
        )

    def walk(
        self,
        n_rows: int,
        get_values: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    ) -> np.ndarray:
        """Traverse the tree one level at a time for all rows and return their leaf indices.

        The cost scales with tree depth rather than node count. ``get_values(rows, nodes, input_indices)`` returns
        the feature value to test for each row at its current node.
        """
        rows = np.arange(n_rows)
        node = np.zeros(n_rows, np.int64)
        leaves = np.zeros(n_rows, np.int64)
        for _ in self.input_no:
            input_no = self.input_no.take(node)
            if input_no.min(initial=0) < 0:
                leaves[rows] = node
                active = np.flatnonzero(input_no >= 0)
                rows = rows.take(active)
                node = node.take(active)
                input_no = input_no.take(active)
            if not len(rows):
                return leaves
            node = self.children.take(
                2 * node + self.goes_left(node, get_values(rows, node, input_no))
            )
        raise ValueError("the nodes do not form a tree")

    def values_reached(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.leaf_value.take(self.leaves_reached(inputs))


@dataclass(frozen=True)
class TreeEnsemble:
    """Consecutive trees in the array format used for scoring on executors."""

    inputs: ModelInputs
    trees: Sequence[Tree]

    @classmethod
    def of(cls, rows: Sequence[Mapping[str, Any]]) -> TreeEnsemble:
        """Build an ensemble from tree table rows, indexing the features and categories they use."""
        numeric_index, category_codes = {}, {}
        for split in (
            node for row in rows for node in row["nodes"] if node["feature"] is not None
        ):
            if split["categories"] is None:
                numeric_index.setdefault(split["feature"], len(numeric_index))
                continue
            vocabulary = category_codes.setdefault(split["feature"], {})
            for value in split["categories"]:
                vocabulary.setdefault(value, len(vocabulary) + 1)
        categorical_index = {
            feature: index
            for index, feature in enumerate(category_codes, len(numeric_index))
        }

        def build_tree(nodes: Sequence[Node]) -> Tree:
            left_codes = [
                node_index * CODE_SPACE + category_codes[node["feature"]][value]
                for node_index, node in enumerate(nodes)
                for value in node["categories"] or ()
            ]
            return Tree(
                np.array(
                    [
                        (
                            numeric_index
                            if n["categories"] is None
                            else categorical_index
                        ).get(n["feature"], -1)
                        for n in nodes
                    ]
                ),
                np.array(
                    [
                        node["threshold"] if node["categories"] is None else None
                        for node in nodes
                    ],
                    np.float64,
                ),
                np.array([node["missing_left"] for node in nodes], bool),
                np.array(
                    [
                        node[child] or 0
                        for node in nodes
                        for child in ("right_child", "left_child")
                    ]
                ),
                np.array(sorted(left_codes), np.int64),
                np.array([node["leaf_value"] for node in nodes], np.float64),
            )

        inputs = ModelInputs(
            list(numeric_index),
            [
                (feature, list(vocabulary))
                for feature, vocabulary in category_codes.items()
            ],
        )
        return cls(inputs, [build_tree(row["nodes"]) for row in rows])

    def input_matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return an (n_inputs, n_rows) matrix of numeric features, then category codes, with NaN for missing values."""
        codes = (
            np.where(column == MISSING_CODE, np.nan, column)
            for column in self.inputs.codes(batch, null_as_word=False)
        )
        columns = [*self.inputs.numbers(batch), *codes]
        return np.array(columns, np.float64).reshape(len(columns), batch.num_rows)

    def running_log_odds(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the batch's cumulative ``log_odds`` after each tree."""
        inputs = self.input_matrix(batch)
        total = batch[LOG_ODDS].to_numpy()
        for tree in self.trees:
            total = total + tree.values_reached(inputs)
            yield total

    def log_odds(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the batch's ``log_odds`` plus the output of every tree in the ensemble."""
        inputs = self.input_matrix(batch)
        return sum(
            (tree.values_reached(inputs) for tree in self.trees),
            batch[LOG_ODDS].to_numpy(),
        )


class BroadcastTreeEnsemble(NamedTuple):
    """One part of a model, broadcast to the executors."""

    inputs: ModelInputs
    tree_sizes: Sequence[int]
    forest: Broadcast[TreeEnsemble]

    def add_log_odds(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        look_ups: CategoryLookups | None = None,
    ) -> DataFrame:
        """Add the output of these trees to ``log_odds`` and return it with ``keep_cols``."""
        ensemble_bc, look_ups = self.forest, look_ups or {}

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                log_odds = ensemble_bc.value.log_odds(
                    ensemble_bc.value.inputs.looked_up(batch, look_ups)
                )
                yield batch.select(keep_cols).append_column(
                    LOG_ODDS, pa.array(log_odds)
                )

        input_df = select_inputs(
            df, [self.inputs.before(look_ups)], [*keep_cols, LOG_ODDS]
        )
        return map_batches(
            input_df, score_batches, input_df.schema[: len(keep_cols) + 1]
        )

    def auc_by_round(self, validation_df: DataFrame, n_rows: int) -> list[float | None]:
        """Return the ROC-AUC after each tree, starting from the ``log_odds`` column of ``validation_df``."""
        ensemble_bc = self.forest
        input_df = select_inputs(validation_df, [self.inputs], [LABEL, LOG_ODDS])
        return collect_column_aucs(
            input_df,
            n_rows,
            lambda batch: ensemble_bc.value.running_log_odds(batch),
            len(self.tree_sizes),
        )


def broadcast_model_parts(
    model: DataFrame, part_bytes: int = BROADCAST_MAX_BYTES
) -> Iterator[BroadcastTreeEnsemble]:
    """Load and broadcast a tree table in parts of about ``part_bytes``. Streams reuse them across micro-batches."""
    for ensemble in map(TreeEnsemble.of, load_in_parts(model, "tree_no", part_bytes)):
        tree_sizes = [len(tree.input_no) for tree in ensemble.trees]
        yield BroadcastTreeEnsemble(
            ensemble.inputs,
            tree_sizes,
            model.sparkSession.sparkContext.broadcast(ensemble),
        )


def accumulate_over_parts(
    df: DataFrame,
    parts: Iterable[BroadcastTreeEnsemble],
    initial_sums: Mapping[str, Column],
    add_part: Callable[[BroadcastTreeEnsemble, DataFrame, Sequence[str]], DataFrame],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Apply ``add_part(part, acc_df, passthrough_cols)`` for each part and return ``keep_cols`` and the final sums."""
    acc_df = df.withColumns(initial_sums)
    for part, next_part in pairwise(chain(parts, [None])):
        acc_df = (
            materialize(add_part(part, acc_df, df.columns))
            if next_part
            else add_part(part, acc_df, keep_cols)
        )
    return acc_df.selectExpr(*map(quoted, [*keep_cols, *initial_sums]))


def score_with_model_parts(
    df: DataFrame,
    parts: Iterable[BroadcastTreeEnsemble],
    keep_cols: Sequence[str],
    look_ups: CategoryLookups | None = None,
) -> DataFrame:
    """Score ``df`` in one pass per model part and return ``keep_cols``, ``log_odds`` and ``score``."""
    scored_df = accumulate_over_parts(
        df,
        parts,
        {LOG_ODDS: lit(0.0)},
        partial(BroadcastTreeEnsemble.add_log_odds, look_ups=look_ups),
        keep_cols,
    )
    return scored_df.withColumn(SCORE, sigmoid(col(LOG_ODDS)))


def score_with_trees(
    df: DataFrame,
    model: DataFrame,
    keep_cols: Sequence[str],
    part_bytes: int = BROADCAST_MAX_BYTES,
    look_ups: CategoryLookups | None = None,
) -> DataFrame:
    """Score ``df`` and return ``keep_cols``, ``log_odds`` and ``score``.

    A model larger than ``part_bytes`` takes multiple passes. ``look_ups`` encode string columns as the numeric
    values that the trees split on, within the same pass.
    """
    return score_with_model_parts(
        df, broadcast_model_parts(model, part_bytes), keep_cols, look_ups
    )


def auc_by_round(
    validation_df: DataFrame,
    n_rows: int,
    model: DataFrame,
    part_bytes: int = BROADCAST_MAX_BYTES,
) -> Iterator[float | None]:
    """Yield the exact ROC-AUC on the ``n_rows`` validation rows after each boosting round. Parts are scored lazily."""
    scored_df = validation_df.withColumn(LOG_ODDS, lit(0.0))
    previous_part = None
    for part in broadcast_model_parts(model, part_bytes):
        if previous_part:
            scored_df = materialize(
                previous_part.add_log_odds(scored_df, validation_df.columns)
            )
        yield from part.auc_by_round(scored_df, n_rows)
        previous_part = part


def compute_feature_gains(model: DataFrame) -> DataFrame:
    """Return ``total_gain``, ``n_splits`` and ``n_trees`` for each feature used in a split."""
    splits_df = model.select("tree_no", inline("nodes")).filter(
        col("feature").isNotNull()
    )
    return splits_df.groupBy("feature").agg(
        F.sum("gain").alias("total_gain"),
        count("*").alias("n_splits"),
        count_distinct("tree_no").alias("n_trees"),
    )


def get_top_features(model: DataFrame, limit: int = TOP_FEATURES) -> DataFrame:
    """Return the top ``limit`` features by gain, with their rank and share of the gain across all features."""
    gains_df = compute_feature_gains(model)
    entry = struct((-col("total_gain")).alias("regret"), *gains_df.columns)
    # collect_list is bounded: at most one entry per transaction column, regardless of the number of rows or trees.
    summary_df = gains_df.agg(
        sort_array(collect_list(entry)).alias("entries"),
        F.sum("total_gain").alias("all_gain"),
    )
    ranked_df = summary_df.select(
        "all_gain", posexplode(F.slice("entries", 1, limit)).alias("position", "entry")
    )
    return ranked_df.select(
        "entry.feature",
        (col("position") + 1).alias("importance_rank"),
        "entry.total_gain",
        try_divide("entry.total_gain", "all_gain").alias("gain_share"),
        "entry.n_splits",
        "entry.n_trees",
    )


def write_feature_importance(top_features_df: DataFrame, path: str) -> str:
    """Write the result of ``get_top_features`` as tab-separated lines of feature and gain."""
    ranked_rows = sorted(top_features_df.collect(), key=lambda row: row.importance_rank)
    return files.write_text(
        top_features_df.sparkSession,
        path,
        "".join(f"{row.feature}\t{row.total_gain:.1f}\n" for row in ranked_rows),
    )
