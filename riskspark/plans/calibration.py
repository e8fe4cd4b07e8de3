"""Score calibration, fitted on each model's validation set and applied to its test set or the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskspark.models.trees import score_with_trees
from riskspark.operators.calibration import (
    IsotonicCalibration,
    SigmoidCalibration,
    build_reliability_table,
)
from riskspark.operators.decisions import get_split_outcomes
from riskspark.operators.ranking import scores_to_outcomes
from riskspark.plans import sql_parts as sql
from riskspark.schema import ID, LABEL, MODEL, SCORE, SPLIT
from riskspark.sources.data_folder import DataFolder


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's test scores with the observed fraud rate in ten equal-width score bins."""
    return build_reliability_table(
        get_split_outcomes(DataFolder(spark, data_dir).scores(), "test")
    )


RELIABILITY_SQL = f"""
WITH {sql.HOLDOUT_CTE}
SELECT model_name, least(floor(10 * score), 9)::INT AS bin, count(*) AS n_rows, sum(isfraud)::BIGINT AS n_fraud,
       avg(score) AS mean_score, avg(isfraud) AS fraud_rate, avg((score - isfraud) ** 2) AS brier
FROM labelled WHERE split_name = 'test' GROUP BY ALL"""


def _load_valid_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    scores_df = DataFolder(spark, data_dir).scores().distinct()
    return get_split_outcomes(scores_df, "valid"), scores_df.filter(
        col(SPLIT) == "test"
    ).select(MODEL, ID, SCORE)


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's test scores with Platt scaling."""
    valid_df, test_df = _load_valid_and_test(spark, data_dir)
    return SigmoidCalibration.fit(valid_df).apply(test_df)


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's test scores with isotonic regression."""
    valid_df, test_df = _load_valid_and_test(spark, data_dir)
    return IsotonicCalibration.fit(valid_df).apply(test_df)


def calibrated_feed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming transactions with the saved tree model, calibrated on the validation period."""
    data = DataFolder(spark, data_dir)
    model = data.table("saved_tree")

    def score_rows(df: DataFrame, passthrough_col: str) -> DataFrame:
        return score_with_trees(df, model, [passthrough_col]).withColumn(
            MODEL, lit("tree")
        )

    valid_df = scores_to_outcomes(
        score_rows(data.history().filter(data.time_split.is_valid), LABEL), [MODEL]
    )
    return (
        IsotonicCalibration.fit(valid_df)
        .apply(score_rows(data.feed(), ID))
        .select(ID, SCORE, "calibrated")
    )
