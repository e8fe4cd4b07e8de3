"""Ratios and link functions shared by the metrics and the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, exp, floor, least, lit, try_divide

from riskspark.schema import SCORE


def share(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def precision(tp: Column, fp: Column) -> Column:
    """Return the fraction of flagged transactions that are fraudulent."""
    return share(tp, tp + fp).alias("precision")


def recall(tp: Column, fn: Column) -> Column:
    """Return the fraction of fraudulent transactions that are flagged."""
    return share(tp, tp + fn).alias("recall")


def classification_metrics() -> list[Column]:
    """Return precision, recall and F1 computed from the ``tp``, ``fp`` and ``fn`` columns."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return [
        precision(tp, fp),
        recall(tp, fn),
        share(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def score_bin(n_bins: int) -> Column:
    """Return the zero-based bin index of ``score`` among ``n_bins`` equal-width probability bins."""
    return least(floor(n_bins * col(SCORE)), lit(n_bins - 1)).cast("int").alias("bin")


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))
