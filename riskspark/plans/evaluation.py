"""Evaluation metrics, curves and model comparisons computed from stored holdout scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskspark.jobs.evaluation import evaluate
from riskspark.operators import binned_ranking, decisions, ranking, segments
from riskspark.plans import sql_parts as sql
from riskspark.schema import MODEL, SPLIT
from riskspark.sinks.run_log import Run
from riskspark.sources.data_folder import DataFolder
from riskspark.workspace import broadcast_if_small, new_shared_path

MODEL_SPLIT_KEYS = (MODEL, SPLIT)


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.scores_to_outcomes(
        DataFolder(spark, data_dir).scores(), MODEL_SPLIT_KEYS
    )


def _load_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.compute_curve_points(
        _load_outcomes(spark, data_dir), MODEL_SPLIT_KEYS
    )


def evaluate_scored_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each model's test metrics at its validation threshold and write curves, confusion matrices and metrics."""
    run = Run(spark, output_dir or new_shared_path(spark, "evaluation"), "evaluation")
    metrics_df = evaluate(
        DataFolder(spark, data_dir).scores(), run, run_per_model=True
    ).metrics
    return metrics_df.select(
        MODEL, col("n_rows").alias("n_test"), *decisions.METRIC_NAMES
    )


TEST_METRICS_SQL = f"""
WITH {sql.HOLDOUT_CTE}, {sql.threshold_metrics_ctes("labelled")}
SELECT model_name, n_rows AS n_test, threshold, roc_auc, pr_auc, "precision", recall, f1 FROM verdicts"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve per model and split, dropping redundant intermediate points."""
    return ranking.compute_roc_curve(
        _load_curve_points(spark, data_dir), MODEL_SPLIT_KEYS
    )


ROC_CURVE_SQL = f"""
WITH {sql.HOLDOUT_CTE}, {sql.curve_ctes("labelled")}
SELECT model_name, split_name, score AS threshold, tp, fp,
       tp / nullif(all_fraud, 0) AS tpr, fp / nullif(all_legit, 0) AS fpr
FROM points WINDOW downwards AS (PARTITION BY model_name, split_name ORDER BY score DESC)
QUALIFY row_number() OVER downwards = 1 OR lead([frauds, legits]) OVER downwards IS DISTINCT FROM [frauds, legits]"""


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve per model and split, with one point per distinct score."""
    return ranking.compute_precision_recall_curve(
        _load_curve_points(spark, data_dir), MODEL_SPLIT_KEYS
    )


PRECISION_RECALL_CURVE_SQL = f"""
WITH {sql.HOLDOUT_CTE}, {sql.curve_ctes("labelled")}
SELECT model_name, split_name, score AS threshold, tp, fp,
       tp / (tp + fp) AS "precision", tp / nullif(all_fraud, 0) AS recall
FROM points"""


def curve_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the ROC and precision-recall curves of each model and split to a few hundred points for plotting."""
    return ranking.downsample_curve_points(
        _load_curve_points(spark, data_dir), MODEL_SPLIT_KEYS
    )


DOWNSAMPLED_CURVES_SQL = f"""
WITH {sql.HOLDOUT_CTE}, {sql.curve_ctes("labelled")}
SELECT model_name, split_name, score AS threshold, fp / nullif(all_legit, 0) AS fpr,
       tp / nullif(all_fraud, 0) AS recall, tp / (tp + fp) AS "precision"
FROM points
QUALIFY row_number() OVER (
    PARTITION BY model_name, split_name, 200 * tp // nullif(all_fraud, 0), 200 * fp // nullif(all_legit, 0)
    ORDER BY score DESC) = 1"""


def roc_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC-AUC per model and split with a 95% confidence interval, which is wide when fraud cases are few."""
    return ranking.compute_auc_intervals(
        _load_curve_points(spark, data_dir), MODEL_SPLIT_KEYS
    )


AUC_INTERVALS_SQL = f"""
WITH {sql.HOLDOUT_CTE}, {sql.curve_ctes("labelled")},
placed AS (
    SELECT model_name, split_name, isfraud,
           if(isfraud = 1, (all_legit - fp + legits / 2) / nullif(all_legit, 0),
                           (tp - frauds / 2) / nullif(all_fraud, 0)) AS placement
    FROM labelled JOIN points USING (model_name, split_name, score))
SELECT model_name, split_name, count(*) AS n_rows, sum(isfraud)::BIGINT AS n_fraud, avg(placement) AS roc_auc,
       sqrt(var_samp(placement) FILTER (isfraud = 1) / n_fraud
            + var_samp(placement) FILTER (isfraud = 0) / (n_rows - n_fraud)) AS standard_error,
       if(standard_error IS NULL, NULL, greatest(roc_auc - 1.95996398454 * standard_error, 0)) AS low,
       if(standard_error IS NULL, NULL, least(roc_auc + 1.95996398454 * standard_error, 1)) AS high
FROM placed GROUP BY model_name, split_name"""


def metrics_at_given_threshold(
    spark: SparkSession, data_dir: str, threshold: float = decisions.DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute each model's test metrics at a fixed threshold, such as the one used in production."""
    points_df = decisions.compute_split_curve_points(
        DataFolder(spark, data_dir).scores(), "test"
    )
    return decisions.compute_metrics_at_thresholds(points_df, threshold).select(
        MODEL, *decisions.METRIC_NAMES
    )


GIVEN_THRESHOLD_METRICS_SQL = f"""
WITH {sql.HOLDOUT_CTE}, tested AS (FROM labelled WHERE split_name = 'test'), {sql.threshold_metrics_ctes("tested")}
SELECT model_name, threshold, roc_auc, pr_auc, "precision", recall, f1 FROM verdicts"""


def metrics_at_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC-AUC, average precision and maximum F1 per model and split."""
    return ranking.compute_metrics_at_best_f1(
        _load_curve_points(spark, data_dir), MODEL_SPLIT_KEYS
    )


BEST_THRESHOLD_METRICS_SQL = f"""
WITH {sql.HOLDOUT_CTE}, {sql.curve_ctes("labelled")}
SELECT model_name, split_name, roc_auc, pr_auc, threshold, {sql.RATE_EXPRS}
FROM (SELECT model_name, split_name, roc_auc, pr_auc, threshold, {sql.CONFUSION_COUNT_AGGS}
      FROM labelled JOIN (SELECT *, best_score AS threshold FROM quality) USING (model_name, split_name)
      GROUP BY ALL)"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test confusion matrix at the threshold selected on its validation scores."""
    scores_df = DataFolder(spark, data_dir).scores()
    thresholds_df = broadcast_if_small(
        decisions.select_validation_thresholds(scores_df)
    )
    return decisions.unpivot_confusion_counts(
        decisions.compute_confusion_counts(
            decisions.get_split_outcomes(scores_df, "test"), thresholds_df
        )
    )


CONFUSION_MATRIX_SQL = f"""
WITH {sql.HOLDOUT_CTE}, {sql.threshold_metrics_ctes("labelled")}
SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([tn, fp, fn, tp]) AS n_rows, threshold
FROM verdicts"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert counts, precision, recall and F1 in 1% threshold steps for choosing an operating point manually."""
    return decisions.sweep_thresholds(_load_outcomes(spark, data_dir), MODEL_SPLIT_KEYS)


THRESHOLD_SWEEP_SQL = f"""
WITH {sql.HOLDOUT_CTE}
SELECT *, {sql.RATE_EXPRS}
FROM (SELECT model_name, split_name, threshold_pct, {sql.CONFUSION_COUNT_AGGS}
      FROM (SELECT *, unnest(range(101))::INT AS threshold_pct, threshold_pct / 100 AS threshold FROM labelled)
      GROUP BY ALL)"""


def metrics_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test ROC-AUC and average precision by week, product and card code to find underperforming segments."""
    data = DataFolder(spark, data_dir)
    return segments.compute_segment_metrics(
        data.scores().filter(col(SPLIT) == "test"), data.transactions
    )


SEGMENT_METRICS_SQL = f"""
WITH {sql.HOLDOUT_CTE},
segmented AS (
    SELECT s.*, unnest(['week', 'productcd', 'card1']) AS segment_kind,
           unnest([floor(transactiondt / 604800)::BIGINT::VARCHAR, {sql.as_word("productcd")},
                   {sql.as_word("card1")}]) AS segment
    FROM labelled s JOIN train_transaction USING (transactionid) WHERE split_name = 'test'),
{sql.curve_ctes("segmented", "model_name, segment_kind, segment")}
SELECT * EXCLUDE (best_score) FROM quality"""


def tree_versus_neural(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the tree and neural models' test predictions by true label."""
    return decisions.compute_model_agreement(
        DataFolder(spark, data_dir).scores(), "tree", "neural"
    )


MODEL_AGREEMENT_SQL = f"""
WITH {sql.HOLDOUT_CTE}, once AS (SELECT DISTINCT * FROM labelled), {sql.threshold_metrics_ctes("once")},
pairs AS (
    SELECT 4 * t.isfraud + 2 * (t.score >= t.threshold)::INT + (n.score >= n.threshold)::INT AS cell, transactionid
    FROM decided t JOIN decided n USING (transactionid) WHERE t.model_name = 'tree' AND n.model_name = 'neural')
SELECT (cell // 4)::INT AS isfraud, (cell // 2 % 2)::INT AS tree_flag, (cell % 2)::INT AS neural_flag,
       count(transactionid) AS n_rows
FROM range(8) cells(cell) LEFT JOIN pairs USING (cell) GROUP BY cell"""


def ensemble_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the tree and neural model scores and select a separate threshold for the ensemble."""
    return decisions.blend(DataFolder(spark, data_dir).scores(), "tree", "neural")


BLENDED_SCORES_SQL = f"""
WITH {sql.HOLDOUT_CTE},
blended AS (
    SELECT DISTINCT transactionid, split_name, t.isfraud, (t.score + n.score) / 2 AS score
    FROM probabilities t JOIN probabilities n USING (transactionid, split_name)
    WHERE t.model_name = 'tree' AND n.model_name = 'neural'),
known AS (FROM blended WHERE isfraud IN (0, 1)), {sql.curve_ctes("known", "split_name")}
SELECT *, (score >= threshold)::INT AS predicted
FROM (SELECT *, coalesce((SELECT best_score FROM quality WHERE split_name = 'valid'), 0.5) AS threshold
      FROM blended)"""


def weekly_review_queue(
    spark: SparkSession, data_dir: str, length: int = segments.REVIEW_QUEUE_SIZE
) -> DataFrame:
    """Return the highest-scoring test transactions per model and week, with the precision@k at each rank."""
    data = DataFolder(spark, data_dir)
    return segments.build_review_queue(
        data.scores().filter(col(SPLIT) == "test"), data.transactions, length
    )


WEEKLY_QUEUE_SQL = f"""
WITH {sql.HOLDOUT_CTE}
SELECT model_name, week, (row_number() OVER queue)::INT AS queue_rank, transactionid, score, isfraud,
       avg(coalesce(isfraud = 1, false)::INT) OVER queue AS precision_so_far
FROM (SELECT DISTINCT s.*, floor(transactiondt / 604800)::BIGINT AS week
      FROM probabilities s JOIN train_transaction USING (transactionid) WHERE split_name = 'test')
WINDOW queue AS (PARTITION BY model_name, week ORDER BY score DESC, transactionid)
QUALIFY queue_rank <= 20"""


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC-AUC within 0.002 and average precision within 0.01 from a histogram, usually in a single pass."""
    return binned_ranking.estimate_ranking_metrics(
        _load_outcomes(spark, data_dir), MODEL_SPLIT_KEYS
    )


def approx_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a threshold per model whose validation F1 is within 0.005 of the maximum, with its exact counts."""
    valid_df = decisions.get_split_outcomes(
        DataFolder(spark, data_dir).scores(), "valid"
    )
    return binned_ranking.estimate_best_threshold(valid_df, [MODEL])
