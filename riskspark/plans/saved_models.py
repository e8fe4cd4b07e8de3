"""Batch scoring, backtesting and explainability for the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.jobs.scoring import score_with_ensemble
from riskspark.models import trees
from riskspark.models.boosting import TREE_BUDGET
from riskspark.models.networks import NET_NAME, score_with_networks
from riskspark.models.scrambling import permutation_importances
from riskspark.models.shapley import explain_scores
from riskspark.models.stopping import EarlyStopping, refit_rounds
from riskspark.operators import decisions
from riskspark.operators.drift import compute_score_drift
from riskspark.operators.splits import ClassCounts
from riskspark.plans import sql_parts as sql
from riskspark.schema import DELIVERY_ID, ID, LABEL, MODEL, SPLIT
from riskspark.sinks.run_log import Run
from riskspark.sinks.stored_table import overwrite_table
from riskspark.sources.data_folder import DataFolder
from riskspark.workspace import (
    broadcast_if_small,
    new_shared_path,
    create_local_dataframe,
)


def score_feed_with_saved_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each feed transaction with the saved tree model and write the scores."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_shared_path(spark, "scores")
    scores = trees.score_with_trees(
        data.feed(), data.table("saved_tree"), [ID, DELIVERY_ID]
    )
    return overwrite_table(scores, f"{output_dir}/tree_scores")


FEED_TREE_SCORES_SQL = f"""
WITH RECURSIVE {sql.FEED_CTE}, {sql.tree_scoring_ctes("feed", DELIVERY_ID)}
SELECT transactionid, delivery_id, log_odds, score FROM feed JOIN tree_scores USING (delivery_id)"""


def score_feed_with_saved_nets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each feed transaction with every saved network and write the scores."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_shared_path(spark, "scores")
    return overwrite_table(
        score_with_networks(data.feed(), data.table("saved_net"), [ID]),
        f"{output_dir}/network_scores",
    )


def score_feed_with_ensemble(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each feed transaction with a 50/50 blend of the tree model and the networks, and write the scores."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_shared_path(spark, "scores")
    scores = score_with_ensemble(
        data.feed(), data.table("saved_tree"), data.table("saved_net")
    )
    return overwrite_table(scores, f"{output_dir}/ensemble_scores")


def evaluate_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the tree model: select a threshold on the validation split and return one row of test metrics."""
    data = DataFolder(spark, data_dir)
    scores = trees.score_with_trees(
        data.held_out_history(), data.table("saved_tree"), [LABEL, SPLIT]
    )
    return decisions.backtest_single_model(scores)


TREE_BACKTEST_SQL = f"""
WITH RECURSIVE {sql.HISTORY_CTE}, held_out AS (FROM history WHERE split_name <> 'train'),
{sql.tree_scoring_ctes("held_out", ID)},
scored AS (SELECT 'tree' AS model_name, split_name, isfraud, score FROM held_out JOIN tree_scores USING ({ID})),
{sql.threshold_metrics_ctes("scored")}
SELECT coalesce(max(threshold), 0.5) AS threshold, max(roc_auc) AS roc_auc, max(pr_auc) AS pr_auc,
       coalesce(max("precision"), 0) AS "precision", coalesce(max(recall), 0) AS recall, coalesce(max(f1), 0) AS f1
FROM verdicts"""


def evaluate_saved_nets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each saved network on the same splits as the tree model, so that results are comparable."""
    data = DataFolder(spark, data_dir)
    scores = score_with_networks(
        data.held_out_history(), data.table("saved_net"), [LABEL, SPLIT]
    )
    return decisions.backtest_models(
        scores.withColumnRenamed(NET_NAME, MODEL)
    ).withColumnRenamed(MODEL, NET_NAME)


def score_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift (PSI) in the tree model's scores between the test split and the feed, without needing labels."""
    data = DataFolder(spark, data_dir)
    model = data.table("saved_tree")
    test_and_feed_dfs = (data.history().filter(data.time_split.is_test), data.feed())
    return compute_score_drift(
        *(trees.score_with_trees(df, model, [ID]) for df in test_and_feed_dfs)
    )


SCORE_DRIFT_SQL = f"""
WITH RECURSIVE {sql.HISTORY_CTE}, {sql.FEED_CTE},
compared AS (
    SELECT *, 'history ' || transactionid AS row_name FROM history WHERE split_name = 'test'
    UNION ALL BY NAME SELECT *, 'feed ' || transactionid AS row_name FROM feed),
{sql.tree_scoring_ctes("compared", "row_name")}
SELECT bin::INT AS bin, count(*) FILTER (row_name LIKE 'history%') AS n_history,
       count(*) FILTER (row_name LIKE 'feed%') AS n_feed,
       (n_history + 0.5) / (sum(n_history) OVER () + 5) AS history_share,
       (n_feed + 0.5) / (sum(n_feed) OVER () + 5) AS feed_share,
       (feed_share - history_share) * ln(feed_share / history_share) AS psi
FROM range(10) bins(bin) LEFT JOIN tree_scores ON bin = least(floor(10 * score), 9) GROUP BY bin"""


def early_stopping_round(
    spark: SparkSession, data_dir: str, patience: int = TREE_BUDGET.patience
) -> DataFrame:
    """Replay early stopping on the validation split. The last row holds the best round and the refit round count."""
    data = DataFolder(spark, data_dir)
    is_valid = data.time_split.is_valid
    class_counts = ClassCounts.of(data.transactions.filter(is_valid))
    early_stopping = EarlyStopping(patience)
    if class_counts.n_fraud and class_counts.n_legit:
        early_stopping.replay(
            trees.auc_by_round(
                data.history().filter(is_valid),
                class_counts.n_rows,
                data.table("saved_tree"),
            )
        )
    rows = [(*step, refit_rounds(step.best_number)) for step in early_stopping.steps]
    return create_local_dataframe(
        spark, rows, "round_no int, valid_auc double, best_round int, refit_rounds int"
    )


EARLY_STOPPING_SQL = f"""
WITH RECURSIVE {sql.HISTORY_CTE}, valid_rows AS (FROM history WHERE split_name = 'valid'),
{sql.tree_scoring_ctes("valid_rows", ID)},
staged AS (
    SELECT isfraud, (row_number() OVER boosting)::INT AS round_no, sum(leaf_value) OVER boosting AS score
    FROM leaves JOIN valid_rows USING (transactionid)
    WINDOW boosting AS (PARTITION BY transactionid ORDER BY tree_no)),
{sql.curve_ctes("staged", "round_no")},
followed AS (
    SELECT round_no, roc_auc AS valid_auc, -(max((roc_auc, -round_no)) OVER (ORDER BY round_no))[2] AS best_round
    FROM quality WHERE roc_auc IS NOT NULL)
SELECT *, (floor(1.1 * best_round) + 50)::INT AS refit_rounds FROM followed
WHERE round_no <= ALL (SELECT round_no FROM followed WHERE round_no - best_round >= 80)"""


def explain_feed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP values for the tree model's log-odds of each feed transaction, relative to the history mean."""
    data = DataFolder(spark, data_dir)
    history = data.history()
    return explain_scores(
        data.feed(),
        history,
        data.table("saved_tree"),
        history.drop(ID, LABEL).columns,
        [ID],
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's drop in validation ROC-AUC when one feature at a time is permuted."""
    data = DataFolder(spark, data_dir)
    validation_df = data.history().filter(data.time_split.is_valid)
    models = map(data.table, ("saved_tree", "saved_net"))
    return permutation_importances(
        validation_df, *models, validation_df.drop(ID, LABEL).columns
    )


def gain_importance_top30(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top 30 features by total split gain, and also write them as TSV."""
    top_features = broadcast_if_small(
        trees.get_top_features(DataFolder(spark, data_dir).table("saved_tree"))
    )
    run = Run(spark, output_dir or new_shared_path(spark, "importance"), "importance")
    trees.write_feature_importance(top_features, run.path("feature_importance.tsv"))
    return top_features


TOP_GAINS_SQL = """
SELECT feature, (row_number() OVER (ORDER BY sum(gain) DESC, feature))::INT AS importance_rank,
       sum(gain) AS total_gain, total_gain / nullif(sum(total_gain) OVER (), 0) AS gain_share,
       count(*) AS n_splits, count(DISTINCT tree_no) AS n_trees
FROM (SELECT tree_no, unnest(nodes, max_depth := 2) FROM saved_tree) WHERE feature IS NOT NULL
GROUP BY feature QUALIFY importance_rank <= 30"""
