"""Select decision thresholds on the validation split and evaluate the resulting predictions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from riskspark.functions.rates import classification_metrics
from riskspark.operators import ranking
from riskspark.operators.joins import left_join
from riskspark.operators.ranking import N_FRAUD, N_LEGIT, THRESHOLD
from riskspark.schema import ID, LABEL, MODEL, SCORE, SPLIT
from riskspark.workspace import broadcast_if_small, run_concurrently, materialize

DEFAULT_THRESHOLD = 0.5
METRIC_NAMES = (THRESHOLD, "roc_auc", "pr_auc", "precision", "recall", "f1")
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

# A DataFrame of ``model_name`` and ``threshold``, or a single threshold for all models.
Thresholds = DataFrame | float


def get_split_outcomes(scores: DataFrame, split_name: str) -> DataFrame:
    """Return each model's outcomes for the given split."""
    return ranking.scores_to_outcomes(scores.filter(col(SPLIT) == split_name), [MODEL])


def compute_split_curve_points(scores: DataFrame, split_name: str) -> DataFrame:
    """Compute each model's curve points for the given split."""
    return ranking.compute_curve_points(get_split_outcomes(scores, split_name), [MODEL])


def select_validation_thresholds(scores: DataFrame) -> DataFrame:
    """Select the threshold that maximizes validation F1 for each model with labelled validation rows."""
    return (
        compute_split_curve_points(scores, "valid")
        .groupBy(MODEL)
        .agg(ranking.best_f1_point_agg()[THRESHOLD].alias(THRESHOLD))
    )


def with_predictions(scores: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the model's ``threshold`` (0.5 by default) and ``predicted``, which is 1 if score >= threshold."""
    if isinstance(thresholds, DataFrame):
        with_threshold = left_join(scores, thresholds, [MODEL]).fillna(
            DEFAULT_THRESHOLD, [THRESHOLD]
        )
    else:
        with_threshold = scores.withColumn(THRESHOLD, lit(float(thresholds)))
    return with_threshold.withColumn(
        "predicted", (col(SCORE) >= col(THRESHOLD)).cast("int")
    )


def compute_confusion_counts(
    outcomes: DataFrame, thresholds: Thresholds, *extra_aggs: Column
) -> DataFrame:
    """Return each model's ``threshold`` and its ``tn``, ``fp``, ``fn`` and ``tp`` counts at that threshold."""
    count_aggs = (
        F.sum(
            when(
                col("predicted") == predicted, col(N_FRAUD if actual else N_LEGIT)
            ).otherwise(0)
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return (
        with_predictions(outcomes, thresholds)
        .groupBy(MODEL, THRESHOLD)
        .agg(*count_aggs, *extra_aggs)
    )


def compute_metrics_at_thresholds(
    points: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Compute each model's confusion counts, classification metrics, row counts, ROC-AUC and average precision."""
    metric_aggs = (
        *ranking.group_size_aggs(),
        ranking.roc_auc(),
        ranking.average_precision_agg(),
    )
    return compute_confusion_counts(points, thresholds, *metric_aggs).select(
        "*", *classification_metrics()
    )


def backtest_models(scores: DataFrame) -> DataFrame:
    """Compute each model's test metrics at its validation threshold. Materializes the scores, which may be costly."""
    scores = materialize(scores.select(MODEL, SPLIT, LABEL, SCORE))
    jobs = [
        lambda: compute_split_curve_points(scores, "test"),
        lambda: broadcast_if_small(select_validation_thresholds(scores)),
    ]
    return compute_metrics_at_thresholds(
        *run_concurrently(scores.sparkSession, jobs)
    ).select(MODEL, *METRIC_NAMES)


def backtest_single_model(scores: DataFrame) -> DataFrame:
    """Run ``backtest_models`` on a single model's scores. Returns exactly one row, even without test rows."""
    metrics = backtest_models(scores.withColumn(MODEL, lit(""))).agg(
        *(F.max(name).alias(name) for name in METRIC_NAMES)
    )
    return metrics.fillna(
        {THRESHOLD: DEFAULT_THRESHOLD, "precision": 0.0, "recall": 0.0, "f1": 0.0}
    )


def unpivot_confusion_counts(counts: DataFrame) -> DataFrame:
    """Unpivot the output of ``compute_confusion_counts`` into four rows per model, including zero counts."""
    stack_args = ", ".join(
        f"{actual}, {predicted}, {name}"
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return counts.selectExpr(
        MODEL, f"stack(4, {stack_args}) AS (actual, predicted, n_rows)", THRESHOLD
    )


def sweep_thresholds(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts and classification metrics per group at each threshold from 0% to 100%.

    Each row is counted once, at the highest threshold it meets; cumulative sums then give all 101 results.
    """
    nearest_pct = floor(col(SCORE) * 100 + 0.5)
    bucket_pct = (
        when(col(SCORE) >= nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .cast("int")
    )
    bucket_counts = outcomes.groupBy(*by, bucket_pct.alias("pct")).agg(
        struct(F.sum(N_FRAUD).alias(N_FRAUD), F.sum(N_LEGIT).alias(N_LEGIT)).alias(
            "counts"
        )
    )
    grid = (
        bucket_counts.groupBy(*by)
        .agg(map_from_entries(collect_list(struct("pct", "counts"))).alias("counts"))
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .withColumn("counts", col("counts")[col("threshold_pct")])
        .select(*by, "threshold_pct", "counts.*")
        .fillna(0, [N_FRAUD, N_LEGIT])
    )
    window = Window.partitionBy(*by)
    tp, fp = (
        F.sum(name).over(window.orderBy(desc("threshold_pct")))
        for name in (N_FRAUD, N_LEGIT)
    )
    fn = F.sum(N_FRAUD).over(window) - tp
    tn = F.sum(N_LEGIT).over(window) - fp
    confusion_counts = grid.select(
        *by,
        "threshold_pct",
        tp.alias("tp"),
        fp.alias("fp"),
        fn.alias("fn"),
        tn.alias("tn"),
    )
    return confusion_counts.select("*", *classification_metrics())


def pivot_model_pair(
    scores: DataFrame, model_a: str, model_b: str, value_column: str
) -> DataFrame:
    """Pivot ``value_column`` into one column per model, for transactions both models scored in the same split.

    The label comes from ``model_a``. Aggregating instead of joining deduplicates repeated rows.
    """

    def max_for_model(model: str, column: str) -> Column:
        return F.max(when(col(MODEL) == model, col(column)))

    return (
        scores.filter(col(MODEL).isin(model_a, model_b))
        .groupBy(ID, SPLIT)
        .agg(
            max_for_model(model_a, LABEL).alias(LABEL),
            max_for_model(model_a, value_column).alias(model_a),
            max_for_model(model_b, value_column).alias(model_b),
        )
        .dropna(subset=[model_a, model_b])
    )


def blend(scores: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """Average two models' scores and add predictions at a threshold selected for the blended score."""
    pairs = pivot_model_pair(scores, model_a, model_b, SCORE)
    mean_score = (col(model_a) + col(model_b)) / 2
    blended = materialize(
        pairs.select(
            lit("blend").alias(MODEL), ID, SPLIT, LABEL, mean_score.alias(SCORE)
        )
    )
    return with_predictions(
        blended, broadcast_if_small(select_validation_thresholds(blended))
    ).drop(MODEL)


def compute_model_agreement(scores: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """Count test transactions by label and both models' predictions. Returns eight rows, including zero counts."""
    labelled = scores.filter(col(MODEL).isin(model_a, model_b) & col(LABEL).isin(0, 1))
    validation_scores = materialize(labelled.filter(col(SPLIT) == "valid").distinct())
    predictions = with_predictions(
        labelled.filter(col(SPLIT) == "test"),
        broadcast_if_small(select_validation_thresholds(validation_scores)),
    )
    combinations = [
        struct(
            lit(label).alias(LABEL),
            lit(flag_a).alias(f"{model_a}_flag"),
            lit(flag_b).alias(f"{model_b}_flag"),
            count_if(
                (col(LABEL) == label)
                & (col(model_a) == flag_a)
                & (col(model_b) == flag_b)
            ).alias("n_rows"),
        )
        for label, flag_a, flag_b in product((0, 1), repeat=3)
    ]
    counts = pivot_model_pair(predictions, model_a, model_b, "predicted").agg(
        array(*combinations).alias("combinations")
    )
    return counts.select(inline("combinations"))
