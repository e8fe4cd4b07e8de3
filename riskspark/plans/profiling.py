"""Profiling reports for the history and drift reports for the incoming feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.operators import drift, profiling, segments, sketches
from riskspark.operators.cells import union_part_reports
from riskspark.operators.joins import get_latest_deliveries
from riskspark.operators.scaling import Scaler
from riskspark.operators.vocabulary import word_counts
from riskspark.plans import sql_parts as sql
from riskspark.schema import (
    AMOUNT,
    LABEL,
    NUMERIC_CODE_COLUMNS,
    get_categorical_features,
    get_numeric_features,
)
from riskspark.sources.data_folder import DataFolder


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's role (numeric or categorical), missing rate per class and distinct count."""
    return union_part_reports(
        DataFolder(spark, data_dir).history_parts(), profiling.feature_profile
    )


COLUMN_PROFILE_SQL = f"WITH {sql.HISTORY_CTE}" + " UNION ALL ".join(
    f"""
SELECT column_name, '{role}' AS role, count(isfraud) - count(value) AS n_missing,
       avg((value IS NULL)::INT) FILTER (isfraud = 1) AS missing_share_fraud,
       avg((value IS NULL)::INT) FILTER (isfraud = 0) AS missing_share_legit, count(DISTINCT value) AS n_distinct
FROM {sql.padded_unpivot_subquery("history", columns, to_expr, LABEL)} GROUP BY column_name"""
    for role, columns, to_expr in (
        ("categorical", sql.STRING_COLUMNS, sql.as_text),
        (
            "numeric",
            [
                name
                for name in sql.NUMERIC_COLUMNS
                if sql.MERGED_TYPES[name] == "double"
            ],
            sql.known,
        ),
        (
            "numeric",
            [
                name
                for name in sql.NUMERIC_COLUMNS
                if sql.MERGED_TYPES[name] == "bigint"
            ],
            sql.as_text,
        ),
    )
)


def fraud_rate_by_hour_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rate, identity coverage and mean log amount by hour and day of week."""
    data = DataFolder(spark, data_dir)
    return segments.compute_fraud_rate_by_time(data.transactions, data.identities)


FRAUD_RATE_BY_TIME_SQL = f"""
SELECT dayofweek, hour, count(*) AS n_rows, sum(isfraud)::BIGINT AS n_fraud, n_fraud / n_rows AS fraud_rate,
       avg((transactionid IN (SELECT transactionid FROM train_identity))::INT) AS identity_share,
       avg(CASE WHEN amount > -1 THEN ln(1 + amount) END) AS mean_log_amount
FROM (SELECT *, {sql.known(AMOUNT)} AS amount, {sql.feature_select_list({})} FROM train_transaction)
GROUP BY dayofweek, hour"""


def fraud_rate_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate and its lift over the overall rate for each payer/recipient email provider pair."""
    return segments.compute_fraud_rate_by_provider(
        DataFolder(spark, data_dir).transactions
    )


FRAUD_RATE_BY_PROVIDER_SQL = f"""
SELECT p_emaildomain_bin AS p_provider, r_emaildomain_bin AS r_provider, count(*) AS n_rows,
       sum(isfraud)::BIGINT AS n_fraud, n_fraud / n_rows AS fraud_rate,
       fraud_rate / (SELECT nullif(avg(isfraud), 0) FROM train_transaction) AS lift
FROM (SELECT isfraud, {sql.feature_select_list({})} FROM train_transaction) GROUP BY 1, 2"""


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's univariate ROC-AUC on the train split; near 0 or 1 suggests target leakage."""
    data = DataFolder(spark, data_dir)
    train_dfs = data.train_parts()
    n_rows = data.transactions.filter(data.time_split.is_train).count()
    return union_part_reports(
        train_dfs,
        lambda df: profiling.lone_feature_auc(df, get_numeric_features(df), n_rows),
    )


FEATURE_AUC_SQL = f"""
WITH {sql.HISTORY_CTE},
scores AS (SELECT *, value AS score FROM {sql.unpivot_subquery("train", sql.NUMERIC_COLUMNS, sql.known, LABEL)} WHERE value NOTNULL),
{sql.curve_ctes("scores", "column_name")}
SELECT column_name, coalesce(n_rows, 0) AS n_values, coalesce(n_fraud, 0) AS n_fraud, roc_auc
FROM (SELECT unnest({sql.NUMERIC_COLUMNS}) AS column_name) LEFT JOIN quality USING (column_name)"""


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known, rare and unseen categories in the feed, to show when the training vocabularies need refitting."""
    data = DataFolder(spark, data_dir)
    return drift.compute_category_drift(
        union_part_reports(data.train_parts(), word_counts), data.feed()
    )


UNSEEN_CATEGORIES_SQL = f"""
WITH {sql.HISTORY_CTE}, {sql.FEED_CTE}, {sql.vocabulary_cte("train", sql.STRING_COLUMNS)}
SELECT column_name, count(*) FILTER (vocab_index <= 199) AS n_known, count(*) FILTER (vocab_index > 199) AS n_rare,
       count(value) FILTER (vocab_index IS NULL) AS n_unseen,
       count(DISTINCT value) FILTER (vocab_index IS NULL) AS n_new_values
FROM (SELECT unnest({sql.STRING_COLUMNS}) AS column_name)
LEFT JOIN {sql.unpivot_subquery("feed", sql.STRING_COLUMNS, sql.as_word)} USING (column_name)
LEFT JOIN words USING (column_name, value) GROUP BY column_name"""


def numeric_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether numeric feed features, imputed and scaled as in training, still have mean 0 and stddev 1."""
    data = DataFolder(spark, data_dir)
    return drift.compute_numeric_drift(
        Scaler.fit(data.train_transactions()),
        get_latest_deliveries(data.table("feed_transaction")),
    )


NUMERIC_DRIFT_SQL = f"""
WITH {sql.HISTORY_CTE}, {sql.FEED_CTE}, {sql.scales("train", sql.TRANSACTION_NUMERIC_COLUMNS)},
scaled AS (
    SELECT column_name, avg((value IS NULL)::INT) AS feed_missing,
           avg((coalesce(value, median) - mean) / deviation) AS feed_mean,
           stddev_samp((coalesce(value, median) - mean) / deviation) AS feed_deviation
    FROM {sql.unpivot_subquery("feed", sql.TRANSACTION_NUMERIC_COLUMNS, sql.known)} JOIN scales USING (column_name) GROUP BY ALL)
SELECT column_name, missing AS train_missing, feed_missing, feed_mean, feed_deviation
FROM scales LEFT JOIN scaled USING (column_name)"""


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's median for imputation, in a single pass over the full history."""
    history_dfs = DataFolder(spark, data_dir).history_parts()
    return union_part_reports(
        history_dfs, lambda df: sketches.estimate_medians(df, get_numeric_features(df))
    )


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each string and numeric code column, for choosing encoders and vocabulary caps."""

    def estimate_cardinalities(df: DataFrame) -> DataFrame:
        return sketches.estimate_cardinalities(
            df, get_categorical_features(df, NUMERIC_CODE_COLUMNS)
        )

    return union_part_reports(
        DataFolder(spark, data_dir).history_parts(), estimate_cardinalities
    )


def approx_frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that occur in at least 0.5% of rows, to identify vocabulary candidates and hot keys."""
    data = DataFolder(spark, data_dir)
    n_rows = data.transactions.count()

    def find_frequent_values(df: DataFrame) -> DataFrame:
        return sketches.find_heavy_hitters(
            df, get_categorical_features(df, ["card1"]), n_rows
        )

    return union_part_reports(data.history_parts(), find_frequent_values)
