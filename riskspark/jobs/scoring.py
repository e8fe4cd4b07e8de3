"""Jobs for scoring new transactions with saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from riskspark.jobs.evaluation import read_metrics
from riskspark.jobs.training_tables import FeatureRecipe
from riskspark.models.boosting import BoostedTrees
from riskspark.models.networks import NET_NAME, mean_network_score, score_with_networks
from riskspark.models.trees import score_with_trees
from riskspark.operators.decisions import DEFAULT_THRESHOLD, with_predictions
from riskspark.operators.joins import join_identities
from riskspark.schema import ID, SCORE
from riskspark.sinks.stored_table import StoredTable


def score_transactions(
    transactions: DataFrame, identities: DataFrame | None, run_dir: str
) -> DataFrame:
    """Return ``score``, ``threshold`` and ``predicted`` per transaction, using a run's tree or network model.

    Features are computed the same way as in training, using the run's frequency table if it has one. The
    label column is not required.
    """
    spark = transactions.sparkSession
    model = StoredTable(spark, f"{run_dir}/model").read()
    features = FeatureRecipe.load(spark, run_dir).apply(
        join_identities(transactions, identities)
    )
    if NET_NAME in model.columns:
        scored = score_with_networks(features, model, [ID])
    else:
        scored = BoostedTrees.load(spark, f"{run_dir}/model").score(features, [ID])
    metrics = read_metrics(spark, run_dir).first()
    threshold = metrics.threshold if metrics else DEFAULT_THRESHOLD
    return with_predictions(scored.select(ID, SCORE), threshold)


def score_with_ensemble(
    df: DataFrame, trees: DataFrame, networks: DataFrame
) -> DataFrame:
    """Return ``tree_score``, the mean ``network_score`` and their average as ``score`` for each transaction.

    Both model types score each row in the task that reads it. With no networks, ``score`` falls back to the tree score.
    """
    network_scored = df.withColumn("network_score", mean_network_score(df, networks))
    scored = score_with_trees(network_scored, trees, [ID, "network_score"])
    ensemble_score = (col(SCORE) + coalesce("network_score", SCORE)) / 2
    return scored.select(
        ID, col(SCORE).alias("tree_score"), "network_score", ensemble_score.alias(SCORE)
    )
