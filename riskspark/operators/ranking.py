"""Exact ranking metrics, curves and thresholds for any number of groups of any size.

The operators work on *outcomes*: rows with grouping columns, a ``score``, and the counts of fraudulent and
legitimate transactions at that score. Tied scores are pre-aggregated before any shuffle, and cumulative sums are
computed per range slice, so neither a skewed group nor a skewed score overloads a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from riskspark.functions.rates import classification_metrics, share
from riskspark.operators.sliced_order import SlicedOrder
from riskspark.schema import LABEL, SCORE

N_FRAUD = "n_fraud"
N_LEGIT = "n_legit"
THRESHOLD = "threshold"
# Avoids division by zero in 2PR / (P + R) when precision and recall are both 0.
F1_SMOOTHING = 1e-9
DOWNSAMPLE_RESOLUTION = 200


def probabilities(scores: DataFrame) -> DataFrame:
    """Keep rows with a score in [0, 1], which excludes null and NaN, and normalize -0.0 to 0.0."""
    return scores.filter(col(SCORE).between(-0.0, 1.0)).withColumn(
        SCORE, col(SCORE) + 0.0
    )


def scores_to_outcomes(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert the labelled rows of ``scores`` to outcomes. Scores must not be null or NaN."""
    label = col(LABEL).cast("bigint")
    return scores.filter(col(LABEL).isin(0, 1)).select(
        *by, SCORE, label.alias(N_FRAUD), (1 - label).alias(N_LEGIT)
    )


def aggregate_outcomes(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate outcomes to one row per group and score."""
    return outcomes.groupBy(*by, SCORE).agg(
        F.sum(N_FRAUD).alias(N_FRAUD), F.sum(N_LEGIT).alias(N_LEGIT)
    )


def compute_curve_points(
    outcomes: DataFrame, by: Sequence[str], order: SlicedOrder | None = None
) -> DataFrame:
    """Return one row per group and score, with the ``tp`` and ``fp`` counts when that score is the threshold.

    ``outcomes`` is read more than once, so materialize it first if it is expensive to compute.
    """
    order = order or SlicedOrder.sampled(outcomes, SCORE)
    cumulative = order.scan(
        aggregate_outcomes(outcomes, by), by, [N_FRAUD, N_LEGIT], descending=True
    )
    is_collinear = (col(N_FRAUD) == col(f"{N_FRAUD}_next")) & (
        col(N_LEGIT) == col(f"{N_LEGIT}_next")
    )
    return cumulative.select(
        *by,
        SCORE,
        N_FRAUD,
        N_LEGIT,
        col(f"{N_FRAUD}_so_far").alias("tp"),
        col(f"{N_LEGIT}_so_far").alias("fp"),
        col(f"{N_FRAUD}_total").alias("all_fraud"),
        col(f"{N_LEGIT}_total").alias("all_legit"),
        coalesce(is_collinear, lit(False)).alias("is_straight"),
    )


def compute_roc_curve(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ROC curve. Points whose step equals the next step are collinear and are dropped."""
    return points.filter(_is_highest_score() | ~col("is_straight")).select(
        *by,
        col(SCORE).alias(THRESHOLD),
        "tp",
        "fp",
        try_divide("tp", "all_fraud").alias("tpr"),
        try_divide("fp", "all_legit").alias("fpr"),
    )


def compute_precision_recall_curve(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the precision-recall curve, with one point per distinct score."""
    return points.select(
        *by,
        col(SCORE).alias(THRESHOLD),
        "tp",
        "fp",
        precision_expr().alias("precision"),
        try_divide("tp", "all_fraud").alias("recall"),
    )


def downsample_curve_points(
    points: DataFrame, by: Sequence[str], resolution: int = DOWNSAMPLE_RESOLUTION
) -> DataFrame:
    """Downsample the ROC and precision-recall curves to at most ``2 * resolution + 1`` points per group for plotting.

    Keeps the highest score and every point at which TPR or FPR reaches a new multiple of 1 / resolution.
    """

    def crosses_grid(cumulative: str, step: str, total: str) -> Column:
        def bucket_sql(count: str) -> str:
            return f"({count}) * {int(resolution)} div greatest({total}, 1)"

        return expr(
            f"{bucket_sql(cumulative)} > {bucket_sql(f'{cumulative} - {step}')}"
        )

    should_keep = (
        _is_highest_score()
        | crosses_grid("tp", N_FRAUD, "all_fraud")
        | crosses_grid("fp", N_LEGIT, "all_legit")
    )
    return points.filter(should_keep).select(
        *by,
        col(SCORE).alias(THRESHOLD),
        try_divide("fp", "all_legit").alias("fpr"),
        try_divide("tp", "all_fraud").alias("recall"),
        precision_expr().alias("precision"),
    )


def _is_highest_score() -> Column:
    return col("tp") + col("fp") == col(N_FRAUD) + col(N_LEGIT)


def precision_expr() -> Column:
    """Return the precision at a curve point."""
    return col("tp") / (col("tp") + col("fp"))


def group_size_aggs() -> list[Column]:
    """Return the ``n_rows`` and ``n_fraud`` aggregates for outcomes or curve points."""
    return [
        F.sum(col(N_FRAUD) + col(N_LEGIT)).alias("n_rows"),
        F.sum(N_FRAUD).alias(N_FRAUD),
    ]


def pair_fraction_agg(n_pairs: Column) -> Column:
    """Aggregate ``n_pairs`` as a fraction of all fraud-legitimate pairs, or null if there are none."""
    return try_divide(F.sum(n_pairs), F.sum(N_FRAUD).cast("double") * F.sum(N_LEGIT))


def roc_auc() -> Column:
    """Aggregate curve points to ROC-AUC: the fraction of pairs where the fraud scores higher, ties counting half."""
    return pair_fraction_agg(col(N_LEGIT) * (col("tp") - col(N_FRAUD) / 2)).alias(
        "roc_auc"
    )


def average_precision_agg() -> Column:
    """Aggregate curve points to average precision: the mean precision at fraud scores, without interpolation."""
    return try_divide(F.sum(col(N_FRAUD) * precision_expr()), F.sum(N_FRAUD)).alias(
        "pr_auc"
    )


def best_f1_point_agg() -> Column:
    """Aggregate curve points to ``threshold``, ``tp``, ``fp`` and ``fn`` at the best F1 (lowest threshold on ties)."""
    precision = precision_expr()
    recall = share(col("tp"), col("all_fraud"))
    f1 = 2 * precision * recall / (precision + recall + F1_SMOOTHING)
    fn = col("all_fraud") - col("tp")
    return F.min(
        struct(
            (-f1).alias("regret"),
            col(SCORE).alias(THRESHOLD),
            "tp",
            "fp",
            fn.alias("fn"),
        )
    )


def compute_ranking_metrics(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute row counts, ROC-AUC and average precision per group."""
    return points.groupBy(*by).agg(
        *group_size_aggs(), roc_auc(), average_precision_agg()
    )


def compute_auc_intervals(
    points: DataFrame, by: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Compute ROC-AUC per group with its standard error and confidence interval, following DeLong et al. (1988).

    A row's placement value is the fraction of the other class that it is ranked correctly against. The ROC-AUC
    variance is the sum of the variances of the two classes' mean placements, so it needs at least two rows per class.
    """

    def variance_of_mean(count: Column, placement: Column) -> Column:
        n = F.sum(count)
        variance = (
            try_divide(F.sum(count * placement**2), n)
            - try_divide(F.sum(count * placement), n) ** 2
        )
        return when(n > 1, greatest(variance, lit(0.0)) / (n - 1))

    n_fraud, n_legit = col(N_FRAUD), col(N_LEGIT)
    fraud_variance = variance_of_mean(
        n_fraud, 1 - try_divide(col("fp") - n_legit / 2, "all_legit")
    )
    legit_variance = variance_of_mean(
        n_legit, try_divide(col("tp") - n_fraud / 2, "all_fraud")
    )
    summary = points.groupBy(*by).agg(
        *group_size_aggs(),
        roc_auc(),
        sqrt(fraud_variance + legit_variance).alias("standard_error"),
    )
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * col("standard_error")
    low = col("roc_auc") - margin
    high = col("roc_auc") + margin
    return summary.withColumns(
        {
            "low": when(low < 0, 0.0).otherwise(low),
            "high": when(high > 1, 1.0).otherwise(high),
        }
    )


def compute_metrics_at_best_f1(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC-AUC and average precision per group, plus precision, recall and F1 at the best-F1 threshold."""
    summary = points.groupBy(*by).agg(
        roc_auc(), average_precision_agg(), best_f1_point_agg().alias("best")
    )
    return summary.select("*", "best.*").select(
        *by, "roc_auc", "pr_auc", THRESHOLD, *classification_metrics()
    )
