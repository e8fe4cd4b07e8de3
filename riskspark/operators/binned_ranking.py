"""Approximate ranking metrics from a single-pass histogram, with a guaranteed error bound.

Scores are binned on a fixed log-odds grid, which is finest near 0 and 1, where scores concentrate. The histogram
also bounds the error caused by the unknown ordering within each bin. Groups whose error bound exceeds the
tolerance fall back to exact computation, so the guarantee holds for any score distribution.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    log,
    max_by,
    struct,
    try_divide,
    when,
)

from riskspark.operators import ranking
from riskspark.operators.ranking import N_FRAUD, N_LEGIT, THRESHOLD
from riskspark.schema import SCORE
from riskspark.workspace import broadcast_if_small

BINS_PER_LOG_ODDS = 256
# Bounds the log-odds, which limits each group's histogram to about 14,000 bins.
SCORE_FLOOR = 1e-12


def estimate_ranking_metrics(
    outcomes_df: DataFrame,
    group_cols: Sequence[str],
    roc_tolerance: float = 0.002,
    pr_tolerance: float = 0.01,
) -> DataFrame:
    """Return each group's exact size, and its ROC-AUC and average precision within the given absolute tolerances."""
    n_fraud = col(N_FRAUD)
    n_legit = col(N_LEGIT)
    tp = col("tp")
    fp = col("fp")
    tp_at_first_fraud = tp - n_fraud + 1
    min_precision = _bound_if_mixed_bin(
        tp_at_first_fraud / (tp_at_first_fraud + fp), ranking.precision_expr()
    )
    max_precision = _bound_if_mixed_bin(
        try_divide(tp, tp + fp - n_legit), ranking.precision_expr()
    )

    def fraud_weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(n_fraud * value), F.sum(n_fraud))

    roc_error = ranking.pair_fraction_agg(
        _bound_if_mixed_bin(n_fraud / 2 * n_legit, lit(0.0))
    )
    pr_error = fraud_weighted_mean((max_precision - min_precision) / 2)

    def summarize(points_df: DataFrame) -> DataFrame:
        return points_df.groupBy(*group_cols).agg(
            *ranking.group_size_aggs(),
            ranking.roc_auc(),
            fraud_weighted_mean((max_precision + min_precision) / 2).alias("pr_auc"),
            ((roc_error > roc_tolerance) | (pr_error > pr_tolerance)).alias("is_loose"),
        )

    return _summarize_within_tolerance(outcomes_df, group_cols, summarize)


def estimate_best_threshold(
    outcomes_df: DataFrame, group_cols: Sequence[str], tolerance: float = 0.005
) -> DataFrame:
    """Return a threshold with F1 within ``tolerance`` of the optimum, and its counts, for each group with fraud."""
    tp = col("tp")
    fp = col("fp")
    total_fraud = col("all_fraud")
    f1 = 2 * tp / (tp + fp + total_fraud)
    f1_upper_bound = _bound_if_mixed_bin(
        2 * tp / (tp + fp - col(N_LEGIT) + total_fraud), f1
    )
    candidate = struct(
        col(SCORE).alias(THRESHOLD),
        "tp",
        "fp",
        (total_fraud - tp).alias("fn"),
        f1.alias("f1"),
    )

    def summarize(points_df: DataFrame) -> DataFrame:
        summary_df = (
            points_df.filter(total_fraud > 0)
            .groupBy(*group_cols)
            .agg(
                *ranking.group_size_aggs(),
                max_by(candidate, struct(f1, -col(SCORE))).alias("choice"),
                (F.max(f1_upper_bound) - F.max(f1) > tolerance).alias("is_loose"),
            )
        )
        return summary_df.select(*group_cols, "n_rows", "choice.*", "is_loose")

    return _summarize_within_tolerance(outcomes_df, group_cols, summarize)


def _bound_if_mixed_bin(bound: Column, exact: Column) -> Column:
    """Return ``bound`` for bins with more than one distinct score, otherwise ``exact``."""
    return when(col("is_mixed"), bound).otherwise(exact)


def _compute_binned_curve_points(
    outcomes_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact curve point at the minimum score of each bin."""
    odds = (col(SCORE) + SCORE_FLOOR) / (1 - col(SCORE) + SCORE_FLOOR)
    bins_df = outcomes_df.groupBy(
        *group_cols, floor(log(odds) * BINS_PER_LOG_ODDS).alias("bin_no")
    ).agg(
        F.sum(N_FRAUD).alias(N_FRAUD),
        F.sum(N_LEGIT).alias(N_LEGIT),
        F.min(SCORE).alias(SCORE),
        (F.min(SCORE) < F.max(SCORE)).alias("is_mixed"),
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_window = group_window.orderBy(desc("bin_no"))
    return bins_df.withColumns(
        {
            "tp": F.sum(N_FRAUD).over(cumulative_window),
            "fp": F.sum(N_LEGIT).over(cumulative_window),
            "all_fraud": F.sum(N_FRAUD).over(group_window),
        }
    )


def _summarize_within_tolerance(
    outcomes_df: DataFrame,
    group_cols: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Summarize the histograms, then recompute the groups flagged ``is_loose`` exactly from their unbinned scores."""
    estimates_df = broadcast_if_small(
        summarize(_compute_binned_curve_points(outcomes_df, group_cols)).fillna(
            False, ["is_loose"]
        )
    )
    result_df = estimates_df.filter(~col("is_loose"))
    fallback_groups_df = estimates_df.filter("is_loose").select(*group_cols)
    if not fallback_groups_df.isEmpty():
        points_df = ranking.compute_curve_points(
            outcomes_df.join(fallback_groups_df, list(group_cols), "semi"), group_cols
        )
        result_df = result_df.unionByName(
            summarize(points_df.withColumn("is_mixed", lit(False)))
        )
    return result_df.drop("is_loose")
