"""Brute-force reference implementations of the metrics and models in pure Python."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from itertools import combinations
from statistics import fmean
from typing import Any

Record = Mapping[str, Any]
LabelledScores = Sequence[tuple[int, float]]


def is_missing(value: Any) -> bool:
    return value is None or (isinstance(value, float) and math.isnan(value))


def group_by(rows: Iterable[Any], key: Callable[[Any], Any]) -> dict[Any, list[Any]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def labelled_scores(rows: Iterable[Record]) -> LabelledScores:
    return [
        (row["isfraud"], row["score"]) for row in rows if row["isfraud"] is not None
    ]


def roc_auc(pairs: LabelledScores) -> float | None:
    positives, negatives = (
        [score for label, score in pairs if label == target] for target in (1, 0)
    )
    if not positives or not negatives:
        return None
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


def confusion_counts_at(
    pairs: LabelledScores, threshold: float
) -> tuple[int, int, int]:
    """Return the true positive, false positive and false negative counts at ``threshold``."""
    flagged = [label for label, score in pairs if score >= threshold]
    return (
        sum(flagged),
        len(flagged) - sum(flagged),
        sum(label for label, _ in pairs) - sum(flagged),
    )


def average_precision(pairs: LabelledScores) -> float | None:
    counts = [confusion_counts_at(pairs, score) for label, score in pairs if label == 1]
    return sum(tp / (tp + fp) for tp, fp, _ in counts) / len(counts) if counts else None


def f1_at(pairs: LabelledScores, threshold: float) -> float:
    tp, fp, fn = confusion_counts_at(pairs, threshold)
    return 2 * tp / (2 * tp + fp + fn) if tp else 0.0


def best_threshold(pairs: LabelledScores) -> float:
    def smoothed_f1(threshold: float) -> float:
        tp, fp, fn = confusion_counts_at(pairs, threshold)
        precision = tp / (tp + fp)
        recall = tp / max(tp + fn, 1)
        return 2 * precision * recall / (precision + recall + 1e-9)

    return max(sorted({score for _, score in pairs}), key=smoothed_f1, default=0.5)


def isotonic_fit(pairs: LabelledScores) -> dict[float, float]:
    """Return the isotonic regression fit at each distinct score, computed with the max-min formula."""
    scores = sorted({score for _, score in pairs})
    cum_frauds, cum_rows = [0], [0]
    for score in scores:
        labels = [label for label, other_score in pairs if other_score == score]
        cum_frauds.append(cum_frauds[-1] + sum(labels))
        cum_rows.append(cum_rows[-1] + len(labels))

    def min_mean(start: int, index: int) -> float:
        return min(
            (cum_frauds[end] - cum_frauds[start]) / (cum_rows[end] - cum_rows[start])
            for end in range(index + 1, len(cum_rows))
        )

    return {
        score: max(min_mean(start, i) for start in range(i + 1))
        for i, score in enumerate(scores)
    }


def sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2


def select_child_node(node: Record, row: Record) -> int:
    value = row.get(node["feature"])
    if is_missing(value):
        goes_left = node["missing_left"]
    else:
        goes_left = (
            value in node["categories"]
            if isinstance(value, str)
            else value <= node["threshold"]
        )
    return node["left_child" if goes_left else "right_child"]


def tree_log_odds(trees: Iterable[Record], row: Record) -> float:
    total = 0.0
    for tree in sorted(trees, key=lambda tree: tree["tree_no"]):
        node = tree["nodes"][0]
        while node["feature"] is not None:
            node = tree["nodes"][select_child_node(node, row)]
        total += node["leaf_value"]
    return total


def network_score(network: Record, row: Record) -> float:
    return sigmoid(network_log_odds(network, row))


def network_log_odds(network: Record, row: Record) -> float:
    activations = []
    for spec in network["numeric_inputs"]:
        value = row.get(spec["feature"])
        activations.append(
            ((spec["fill"] if is_missing(value) else value) - spec["center"])
            / spec["spread"]
        )
    for spec in network["category_inputs"]:
        category = (
            "missing" if row.get(spec["feature"]) is None else row[spec["feature"]]
        )
        activations += spec["vectors"][
            (
                spec["categories"].index(category) + 1
                if category in spec["categories"]
                else 0
            )
        ]
    for layer in network["layers"]:
        units = zip(layer["weights"], layer["bias"])
        outputs = [
            sum(w * x for w, x in zip(weights, activations, strict=True)) + bias
            for weights, bias in units
        ]
        activations = [max(output, 0.0) for output in outputs]
    return outputs[0]


def newest(deliveries: Iterable[Record]) -> dict[int, Record]:
    """Return the latest delivery (highest delivery ID) for each transaction."""
    return {
        row["transactionid"]: row
        for row in sorted(deliveries, key=lambda row: row["delivery_id"])
    }


def shapley_values(
    tree: Record, background: Sequence[Record], row: Record
) -> tuple[float, dict[str, float]]:
    """Return one tree's base value and each feature's exact Shapley value, by enumerating all feature subsets."""
    nodes = tree["nodes"]

    @cache
    def rows_at_node(path: tuple[int, ...]) -> list[Record]:
        if len(path) == 1:
            return list(background)
        return [
            sample
            for sample in rows_at_node(path[:-1])
            if select_child_node(nodes[path[-2]], sample) == path[-1]
        ]

    @cache
    def expected_value(
        coalition: frozenset[str], path: tuple[int, ...] = (0,)
    ) -> float:
        node = nodes[path[-1]]
        if node["feature"] is None:
            return node["leaf_value"]
        if node["feature"] in coalition:
            return expected_value(coalition, (*path, select_child_node(node, row)))
        children = [(*path, node[side]) for side in ("left_child", "right_child")]
        counts = [len(rows_at_node(child)) for child in children]
        return fmean(
            [expected_value(coalition, child) for child in children],
            counts if any(counts) else None,
        )

    features = {node["feature"] for node in nodes} - {None}
    contributions = {
        name: fmean(
            fmean(
                expected_value(subset | {name}) - expected_value(subset)
                for subset in map(frozenset, combinations(features - {name}, size))
            )
            for size in range(len(features))
        )
        for name in features
    }
    return expected_value(frozenset()), contributions
