"""Streaming jobs that process all available data and stop. Rerunning with the same ``output_dir`` resumes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.operators.decisions import DEFAULT_THRESHOLD
from riskspark.plans import sql_parts as sql
from riskspark.plans.exports import EXPORT_FIELDS_SQL
from riskspark.schema import AMOUNT, DELIVERY_ID, TRANSACTION_TYPES
from riskspark.sources.data_folder import DataFolder
from riskspark.streaming import enrichment, ingest, monitors
from riskspark.streaming.plumbing import (
    read_identity_stream,
    read_export_line_stream,
    read_transaction_stream,
)
from riskspark.workspace import new_shared_path

COUNTED_COLUMNS = ("card1", "productcd", "p_emaildomain", "r_emaildomain")


def _read_delivery_stream(data: DataFolder) -> DataFrame:
    return read_transaction_stream(data.spark, data.path("feed_transaction"))


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV exports as they arrive and return per-file record counts."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_shared_path(spark, "stream")
    ingest.start_ingest(
        read_export_line_stream(spark, data.path("export_line")), output_dir
    ).awaitTermination()
    return ingest.open_file_counts_table(spark, output_dir).read()


FILE_COUNTS_SQL = f"""
WITH {EXPORT_FIELDS_SQL}
SELECT file_name, count(*) - count(reason) AS n_accepted, count(reason) AS n_rejected,
       count(DISTINCT try_cast(cells['transactionid'] AS BIGINT)) FILTER (reason IS NULL) AS n_ids,
       count(*) FILTER (reason IS NULL AND try_cast(cells['isfraud'] AS BIGINT) = 1) AS n_fraud
FROM checked GROUP BY file_name"""


def stream_basic_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute row-level features for each delivery as it arrives."""
    output_dir = output_dir or new_shared_path(spark, "stream")
    enrichment.start_feature_stream(
        _read_delivery_stream(DataFolder(spark, data_dir)), output_dir
    ).awaitTermination()
    return enrichment.read_features(spark, output_dir)


DELIVERY_FEATURES_SQL = f"""
SELECT DISTINCT delivery_id, transactionid, {sql.feature_select_list(TRANSACTION_TYPES)} FROM feed_transaction"""


def stream_identity_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Left join each transaction delivery to the device attributes of identity records received within an hour of it."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_shared_path(spark, "stream")
    identities = read_identity_stream(spark, data.path("feed_identity"))
    enrichment.start_identity_join(
        _read_delivery_stream(data), identities, output_dir
    ).awaitTermination()
    return enrichment.read_identity_join(spark, output_dir)


IDENTITY_INTERVAL_JOIN_SQL = """
SELECT DISTINCT t.delivery_id, t.transactionid, i.delivery_id AS identity_delivery_id,
       i.received_dt - t.received_dt AS lag_seconds, i.devicetype, i.deviceinfo
FROM feed_transaction t
LEFT JOIN feed_identity i ON i.transactionid = t.transactionid AND abs(i.received_dt - t.received_dt) <= 3600"""


def stream_score_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Emit one alert per transaction that the saved tree model flags in any of its deliveries."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_shared_path(spark, "stream")
    identities = data.feed_identities()
    model = data.table("saved_tree")
    enrichment.start_alert_stream(
        _read_delivery_stream(data), identities, model, output_dir, threshold
    ).awaitTermination()
    return enrichment.open_alert_table(spark, output_dir).read()


ALERTS_SQL = f"""
WITH RECURSIVE {sql.FEED_CTE}, {sql.tree_scoring_ctes("deliveries", DELIVERY_ID)}
SELECT transactionid, delivery_id, received_dt, score FROM deliveries JOIN tree_scores USING (delivery_id)
WHERE score >= 0.5 QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY delivery_id) = 1"""


def stream_hourly_fraud_rate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track hourly volume and fraud rate, updating earlier hours as corrections and late labels arrive."""
    output_dir = output_dir or new_shared_path(spark, "stream")
    monitors.start_hourly_fraud_rate(
        _read_delivery_stream(DataFolder(spark, data_dir)), output_dir
    ).awaitTermination()
    return monitors.read_hourly_fraud_rate(spark, output_dir)


HOURLY_FRAUD_RATE_SQL = f"""
WITH {sql.FEED_CTE}
SELECT 3600 * floor(transactiondt / 3600)::BIGINT AS hour_start, count(*) AS n_rows, count(isfraud) AS n_labelled,
       count(*) FILTER (isfraud = 1) AS n_fraud, avg(isfraud) AS fraud_rate,
       coalesce(fsum({sql.known(AMOUNT)}), 0) AS total_amount
FROM feed WHERE transactiondt IS NOT NULL GROUP BY 1"""


def stream_frequency_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the history's frequency encoding counts as new transactions arrive."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_shared_path(spark, "stream")
    query = monitors.start_frequency_counts(
        _read_delivery_stream(data), data.transactions, COUNTED_COLUMNS, output_dir
    )
    query.awaitTermination()
    return monitors.read_frequency_counts(spark, output_dir)


LIVE_FREQUENCIES_SQL = f"""
WITH everything AS (
    FROM train_transaction UNION ALL BY NAME
    (FROM feed_transaction ANTI JOIN train_transaction USING (transactionid)
     QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY delivery_id) = 1))
SELECT column_name, value, count(*) AS n_rows, count(delivery_id) AS n_from_feed,
       n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS frequency
FROM {sql.unpivot_subquery("everything", COUNTED_COLUMNS, sql.as_text, DELIVERY_ID)}
WHERE value IS NOT NULL GROUP BY column_name, value"""


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track daily precision and recall of the saved tree model's first prediction per transaction as labels arrive."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_shared_path(spark, "stream")
    identities = data.feed_identities()
    model = data.table("saved_tree")
    monitors.start_daily_outcomes(
        _read_delivery_stream(data), identities, model, output_dir
    ).awaitTermination()
    return monitors.read_daily_outcomes(spark, output_dir)


DAILY_OUTCOMES_SQL = f"""
WITH RECURSIVE {sql.FEED_CTE}, {sql.tree_scoring_ctes("deliveries", DELIVERY_ID)},
decided AS (
    SELECT floor(arg_min(received_dt, delivery_id) / 86400)::BIGINT AS day, arg_min(score, delivery_id) AS score,
           arg_max(isfraud, delivery_id) FILTER (isfraud IS NOT NULL) AS isfraud, 0.5 AS threshold
    FROM deliveries JOIN tree_scores USING (delivery_id) GROUP BY transactionid)
SELECT * EXCLUDE (f1) FROM (
    SELECT *, {sql.RATE_EXPRS}
    FROM (SELECT day, {sql.CONFUSION_COUNT_AGGS}, count(*) - count(isfraud) AS n_pending FROM decided GROUP BY day))"""
