"""Check that each deterministic query matches its reference SQL in DuckDB and has a scalable plan."""

import pytest

from riskspark.plans import (
    calibration,
    encoding,
    evaluation,
    exports,
    loading,
    profiling,
    saved_models,
    splitting,
    streams,
    tracking,
)
from tests.comparing import assert_matches_sql, assert_scalable_plan

QUERY_SQL_CASES = [
    (loading.load_merged_table, loading.MERGED_TABLE_SQL),
    (loading.load_first_rows, loading.FIRST_ROWS_SQL),
    (loading.join_feed_identity, loading.JOINED_DELIVERIES_SQL),
    (loading.load_report, loading.LOAD_REPORT_SQL),
    (loading.narrow_type_plan, loading.TYPE_PLAN_SQL),
    (loading.upsert_feed_into_history, loading.CURRENT_HISTORY_SQL),
    (exports.ingest_csv_exports, exports.INGESTED_EXPORTS_SQL),
    (exports.csv_rejected_lines, exports.REJECTED_LINES_SQL),
    (exports.csv_infer_schema, exports.INFERRED_TYPES_SQL),
    (exports.csv_round_trip, exports.ROUND_TRIP_SQL),
    (splitting.time_split, splitting.TIME_SPLIT_SQL),
    (splitting.split_class_balance, splitting.CLASS_BALANCE_SQL),
    (encoding.basic_features, encoding.BASIC_FEATURES_SQL),
    (encoding.category_codes, encoding.CATEGORY_CODES_SQL),
    (encoding.frequency_fit, encoding.FREQUENCIES_SQL),
    (encoding.frequency_encode, encoding.FREQUENCY_FEATURES_SQL),
    (encoding.numeric_state_fit, encoding.NUMERIC_STATE_SQL),
    (encoding.impute_and_scale_feed, encoding.SCALED_FEED_SQL),
    (encoding.vocabulary_fit, encoding.VOCABULARY_SQL),
    (encoding.vocabulary_encode_feed, encoding.INDEXED_FEED_SQL),
    (encoding.embedding_sizes, encoding.EMBEDDING_SIZES_SQL),
    (encoding.build_tree_training_table, encoding.TREE_TABLE_SQL),
    (encoding.build_neural_training_table, encoding.NETWORK_TABLE_SQL),
    (profiling.column_profile, profiling.COLUMN_PROFILE_SQL),
    (profiling.fraud_rate_by_hour_and_day, profiling.FRAUD_RATE_BY_TIME_SQL),
    (profiling.fraud_rate_by_provider, profiling.FRAUD_RATE_BY_PROVIDER_SQL),
    (profiling.single_feature_auc, profiling.FEATURE_AUC_SQL),
    (profiling.unseen_category_report, profiling.UNSEEN_CATEGORIES_SQL),
    (profiling.numeric_drift_report, profiling.NUMERIC_DRIFT_SQL),
    (evaluation.evaluate_scored_models, evaluation.TEST_METRICS_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.precision_recall_curve, evaluation.PRECISION_RECALL_CURVE_SQL),
    (evaluation.curve_outlines, evaluation.DOWNSAMPLED_CURVES_SQL),
    (evaluation.roc_auc_intervals, evaluation.AUC_INTERVALS_SQL),
    (evaluation.metrics_at_given_threshold, evaluation.GIVEN_THRESHOLD_METRICS_SQL),
    (evaluation.metrics_at_best_threshold, evaluation.BEST_THRESHOLD_METRICS_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    (evaluation.metrics_by_segment, evaluation.SEGMENT_METRICS_SQL),
    (evaluation.tree_versus_neural, evaluation.MODEL_AGREEMENT_SQL),
    (evaluation.ensemble_average, evaluation.BLENDED_SCORES_SQL),
    (evaluation.weekly_review_queue, evaluation.WEEKLY_QUEUE_SQL),
    (calibration.calibration_table, calibration.RELIABILITY_SQL),
    (saved_models.score_feed_with_saved_trees, saved_models.FEED_TREE_SCORES_SQL),
    (saved_models.evaluate_saved_trees, saved_models.TREE_BACKTEST_SQL),
    (saved_models.score_drift_report, saved_models.SCORE_DRIFT_SQL),
    (saved_models.early_stopping_round, saved_models.EARLY_STOPPING_SQL),
    (saved_models.gain_importance_top30, saved_models.TOP_GAINS_SQL),
    (tracking.run_comparison, tracking.RUN_COMPARISON_SQL),
    (tracking.best_run_per_experiment, tracking.BEST_RUNS_SQL),
    (tracking.best_trial_per_study, tracking.BEST_TRIALS_SQL),
    (streams.stream_csv_ingest, streams.FILE_COUNTS_SQL),
    (streams.stream_basic_features, streams.DELIVERY_FEATURES_SQL),
    (streams.stream_identity_join, streams.IDENTITY_INTERVAL_JOIN_SQL),
    (streams.stream_score_alerts, streams.ALERTS_SQL),
    (streams.stream_hourly_fraud_rate, streams.HOURLY_FRAUD_RATE_SQL),
    (streams.stream_frequency_state, streams.LIVE_FREQUENCIES_SQL),
    (streams.stream_confusion_counts, streams.DAILY_OUTCOMES_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_CASES,
    ids=[query.__name__ for query, _ in QUERY_SQL_CASES],
)
def test_query_matches_reference_sql(
    spark, request, written_plans, query, statement, folder
):
    data_dir = request.getfixturevalue(folder)
    result = query(spark, data_dir)
    assert_scalable_plan(result, written_plans)
    assert_matches_sql(result, statement, data_dir)
