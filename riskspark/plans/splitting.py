"""Strategies for splitting transactions into train, validation and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskspark.operators.splits import (
    compute_class_balance,
    split_stratified,
    split_by_hash,
    split_by_time,
)
from riskspark.plans import sql_parts as sql
from riskspark.schema import ID, LABEL, TIME
from riskspark.sources.data_folder import DataFolder


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split exactly 60/20/20 by time, so that the model is tested on the latest transactions."""
    df = DataFolder(spark, data_dir).transactions.select(ID, TIME, LABEL)
    return split_by_time(df).assign(df)


TIME_SPLIT_SQL = f"WITH {sql.HISTORY_CTE} SELECT transactionid, transactiondt, isfraud, split_name FROM history"


def approx_time_split(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Split by time in fewer passes. Sizes may be off by a ``tolerance`` fraction of rows, but splits never overlap."""
    df = DataFolder(spark, data_dir).transactions.select(ID, TIME)
    return split_by_time(df, tolerance=tolerance).assign(df)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split exactly 64/16/20 at random, stratified by class."""
    df = DataFolder(spark, data_dir).transactions.select(ID, LABEL)
    return split_stratified(df).assign(df)


def stable_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history and feed roughly 64/16/20 by ID hash, so that a transaction's split never changes."""
    data = DataFolder(spark, data_dir)
    history_ids = data.transactions.select(ID, lit(True).alias("in_history"))
    feed_ids = data.table("feed_transaction").select(ID, lit(False))
    return split_by_hash().assign(
        history_ids.union(feed_ids)
        .groupBy(ID)
        .agg(F.max("in_history").alias("in_history"))
    )


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, time range, fraud rate and class weight of each time-based split."""
    return compute_class_balance(time_split(spark, data_dir))


CLASS_BALANCE_SQL = f"""
WITH {sql.HISTORY_CTE}
SELECT split_name, count(*) AS n_rows, sum(isfraud)::BIGINT AS n_fraud, n_rows - n_fraud AS n_legit,
       n_fraud / n_rows AS fraud_rate, n_legit / greatest(n_fraud, 1) AS class_weight,
       min(transactiondt) AS first_dt, max(transactiondt) AS last_dt
FROM history GROUP BY split_name"""
