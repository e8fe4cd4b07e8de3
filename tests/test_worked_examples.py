"""Test batch reports and streaming queries on a small synthetic dataset against hand-computed results."""

from datetime import datetime
from math import e, log, nan, sqrt

import pytest

from riskspark.operators import ranking
from riskspark.plans import (
    calibration,
    evaluation,
    exports,
    loading,
    profiling,
    saved_models,
    streams,
    tracking,
)
from tests.comparing import assert_same_rows
from tests.odd_tables import write_table_file

DAY, WEEK = 86_400, 604_800


def make_records(column_names, *rows):
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def make_log_entry(run_id, hour, kind, key, value):
    entry = {"entry_kind": kind, "entry_key": key, "entry_value": value}
    return {
        "run_id": run_id,
        "experiment": "x",
        "logged_at": datetime(2020, 1, 1, hour),
        **entry,
    }


TABLES = {
    # The time-based split assigns the first three rows to train, the fourth to validation and the fifth to test.
    "train_transaction": make_records(
        "transactionid isfraud transactiondt transactionamt productcd p_emaildomain c1",
        (1, 1, -1, e - 1, "W", "a.example", 1.0),
        (2, 0, 10, e**3 - 1, "W", "a", nan),
        (3, 1, 20, -1.0, "C", None, 5.0),
        (4, 0, WEEK + 30, e - 1, None, "missing.example", -0.0),
        (5, 0, WEEK + DAY + 3600, None, "W", ".b", 0.0),
    ),
    "train_identity": make_records(
        "transactionid deviceinfo", (2, "phone"), (9, "orphan")
    ),
    "feed_transaction": make_records(
        "delivery_id received_dt transactionid isfraud transactiondt transactionamt productcd c1",
        *[(1, 100, 10, None, 0, 5.0, "W", 9.0)] * 2,
        (2, 200, 11, None, 3599, 7.0, "N", None),
        (3, DAY, 10, 1, 3600, 6.0, "N", 7.0),
        (4, DAY, 5, 0, 3601, nan, "C", 5.0),
    ),
    "feed_identity": make_records(
        "delivery_id received_dt transactionid deviceinfo",
        (1, 3700, 10, "old"),
        (2, 3701, 10, "new"),
        (3, 0, 99, "x"),
    ),
    "saved_tree": [
        {
            "tree_no": 1,
            "nodes": [
                {
                    "feature": "c1",
                    "threshold": 4.0,
                    "missing_left": True,
                    "left_child": 1,
                    "right_child": 2,
                },
                {"leaf_value": -log(3)},
                {"leaf_value": log(3)},
            ],
        }
    ],
    "holdout_score": make_records(
        "model_name split_name transactionid isfraud score",
        *(
            ("tree", "test", *row)
            for row in [
                (1, 1, 0.875),
                (2, 0, 0.5),
                (3, 1, 0.5),
                (4, 0, 0.25),
                (5, 0, 0.125),
            ]
        ),
        ("tree", "test", 6, 0, 0.0),
        *(("tree", "valid", *row) for row in [(7, 1, 0.5), (8, 0, 0.25)]),
        *(
            ("neural", "test", *row)
            for row in [(1, 1, 0.125), (2, 0, 0.25), (3, 1, 1.0), (4, 0, nan)]
        ),
        *(("neural", "valid", *row) for row in [(7, 1, 0.75), (8, 0, 0.5)]),
    ),
    "export_line": make_records(
        "file_name line_no line_text",
        *(
            ("a/identity.csv", *row)
            for row in enumerate(
                ["TransactionID,id-01,id_12", "1,2,x", "2,NA,3", "3,4"], 1
            )
        ),
        ("a/identity.csv", 5, "too,many,fields,here"),
    ),
    "run_log": [
        make_log_entry("a", 1, "metric", "valid_auc_best", "0.99"),
        make_log_entry("a", 2, "metric", "valid_auc_best", "0.7"),
        *(
            make_log_entry(run_id, 1, "metric", "valid_auc_best", "0.8")
            for run_id in "cb"
        ),
        make_log_entry("d", 1, "metric", "valid_auc_best", "nan"),
        make_log_entry("b", 1, "metric", "test_roc_auc", "0.6"),
        *(
            make_log_entry("b", 1, "param", *pair)
            for pair in [("best__lr", "0.1"), ("best__depth", "4"), ("model", "tree")]
        ),
    ],
    "tuning_trial": make_records(
        "study_id trial_no model_name trial_state valid_auc best_iteration params",
        (1, 0, "tree", "failed", 0.99, 5, {}),
        *[(1, 1, "tree", "complete", 0.9, 25, {"learning_rate": 0.05, "max_depth": 6})]
        * 2,
        (1, 2, "tree", "complete", 0.9, 40, {}),
        (2, 0, "neural", "complete", nan, None, {}),
    ),
}

TREE_TEST_SPLIT_FILTER = "model_name = 'tree' AND split_name = 'test'"
# The DeLong placement values are 1 and 7/8 for the fraud rows, and 3/4, 1, 1 and 1 for the legitimate rows.
TREE_AUC = 15 / 16
TREE_AUC_ERROR = sqrt(1 / 128 / 2 + 1 / 64 / 4)

# Each case is (query, SQL filter applied to its result, expected rows).
CASES = [
    (
        loading.load_report,
        "true",
        [("train", 5, 2, 5, 0, 0, 4, 1), ("feed", 5, 3, 8, 1, 1, 2, 1)],
    ),
    (
        exports.csv_infer_schema,
        "true",
        [
            ("identity", "transactionid", 3, 0, 0, "bigint"),
            ("identity", "id_01", 2, 1, 0, "double"),
            ("identity", "id_12", 2, 1, 1, "string"),
        ],
    ),
    (
        profiling.column_profile,
        "column_name IN ('c1', 'deviceinfo')",
        [
            ("c1", "numeric", 1, 0.0, 1 / 3, 3),
            ("deviceinfo", "categorical", 4, 1.0, 2 / 3, 1),
        ],
    ),
    (
        profiling.fraud_rate_by_hour_and_day,
        "true",
        [
            (6, 23, 1, 1, 1.0, 0.0, 1.0),
            (0, 0, 3, 1, 1 / 3, 1 / 3, 2.0),
            (1, 1, 1, 0, 0.0, 0.0, None),
        ],
    ),
    (
        profiling.fraud_rate_by_provider,
        "true",
        [
            ("a", "missing", 2, 1, 0.5, 1.25),
            ("missing", "missing", 2, 1, 0.5, 1.25),
            ("", "missing", 1, 0, 0.0, 0.0),
        ],
    ),
    (
        profiling.unseen_category_report,
        "column_name IN ('productcd', 'deviceinfo')",
        [("productcd", 1, 0, 2, 1), ("deviceinfo", 2, 0, 1, 1)],
    ),
    # After imputation, the train values are 1, 3, 5 and the feed values are 7, 3, 5 (standardised: 2, 0, 1).
    (
        profiling.numeric_drift_report,
        "column_name = 'c1'",
        [("c1", 1 / 3, 1 / 3, 1.0, 1.0)],
    ),
    (
        saved_models.score_drift_report,
        "bin IN (2, 7)",
        [
            (2, 1, 1, 1 / 4, 3 / 16, -log(3 / 4) / 16),
            (7, 0, 2, 1 / 12, 5 / 16, 11 / 48 * log(15 / 4)),
        ],
    ),
    # The points at thresholds 0.25 and 0.125 are dropped because they are collinear with those at 0.5 and 0.
    (
        evaluation.roc_curve,
        TREE_TEST_SPLIT_FILTER,
        [
            ("tree", "test", *row)
            for row in [
                (0.875, 1, 0, 0.5, 0.0),
                (0.5, 2, 1, 1.0, 0.25),
                (0.0, 2, 4, 1.0, 1.0),
            ]
        ],
    ),
    (
        evaluation.curve_outlines,
        "model_name = 'neural' AND split_name = 'test'",
        [
            ("neural", "test", *row)
            for row in [
                (1.0, 0.0, 0.5, 1.0),
                (0.25, 1.0, 0.5, 0.5),
                (0.125, 1.0, 1.0, 2 / 3),
            ]
        ],
    ),
    (
        evaluation.roc_auc_intervals,
        TREE_TEST_SPLIT_FILTER,
        [
            (
                "tree",
                "test",
                6,
                2,
                TREE_AUC,
                TREE_AUC_ERROR,
                TREE_AUC - 1.959963984540 * TREE_AUC_ERROR,
                1.0,
            )
        ],
    ),
    (
        evaluation.threshold_sweep,
        f"{TREE_TEST_SPLIT_FILTER} AND threshold_pct IN (0, 50, 51, 100)",
        [
            ("tree", "test", 0, 2, 4, 0, 0, 1 / 3, 1.0, 0.5),
            ("tree", "test", 50, 2, 1, 0, 3, 2 / 3, 1.0, 0.8),
            ("tree", "test", 51, 1, 0, 1, 4, 1.0, 0.5, 2 / 3),
            ("tree", "test", 100, 0, 0, 2, 4, 0.0, 0.0, 0.0),
        ],
    ),
    (
        evaluation.metrics_by_segment,
        "model_name = 'tree' AND segment_kind != 'productcd'",
        [
            ("tree", "week", "-1", 1, 1, None, 1.0),
            ("tree", "week", "0", 2, 1, 0.5, 0.5),
            ("tree", "week", "1", 2, 0, None, None),
            ("tree", "card1", "missing", 5, 2, 11 / 12, 5 / 6),
        ],
    ),
    # Thresholds tuned on the validation split: 0.5 for the tree, 0.75 for the neural model and 0.625 for the ensemble.
    (
        evaluation.tree_versus_neural,
        "n_rows > 0",
        [(0, 1, 0, 1), (1, 1, 0, 1), (1, 1, 1, 1)],
    ),
    (
        evaluation.ensemble_average,
        "split_name = 'test'",
        [
            (1, "test", 1, 0.5, 0.625, 0),
            (2, "test", 0, 0.375, 0.625, 0),
            (3, "test", 1, 0.75, 0.625, 1),
        ],
    ),
    (
        evaluation.weekly_review_queue,
        "week = 0",
        [
            ("tree", 0, 1, 2, 0.5, 0, 0.0),
            ("tree", 0, 2, 3, 0.5, 1, 0.5),
            ("neural", 0, 1, 3, 1.0, 1, 1.0),
            ("neural", 0, 2, 2, 0.25, 0, 0.5),
        ],
    ),
    (
        calibration.calibration_table,
        "bin >= 5",
        [
            ("tree", 5, 2, 1, 0.5, 0.5, 0.25),
            ("tree", 8, 1, 1, 0.875, 1.0, 1 / 64),
            ("neural", 9, 1, 1, 1.0, 1.0, 0.0),
        ],
    ),
    (
        tracking.best_run_per_experiment,
        "true",
        [("x", "b", 3, 0.8, 0.6, ["depth=4", "lr=0.1"])],
    ),
    (
        tracking.best_trial_per_study,
        "true",
        [(1, 1, "tree", 0.9, 3, 2, 0.05, 6, None, None, 77)],
    ),
    (streams.stream_csv_ingest, "true", [("a/identity.csv", 3, 1, 3, 0)]),
    # Delivery 3 populates five of the 101 non-label columns.
    (
        streams.stream_basic_features,
        "delivery_id = 3",
        [(3, 10, log(7), 0.0, 1, 0, 96, "missing", "missing")],
    ),
    (
        streams.stream_identity_join,
        "true",
        [
            (1, 10, 1, 3600, None, "old"),
            *((*ids, None, None, None, None) for ids in [(2, 11), (3, 10), (4, 5)]),
        ],
    ),
    (streams.stream_score_alerts, "true", [(10, 1, 100, 0.75), (5, 4, DAY, 0.75)]),
    (
        streams.stream_hourly_fraud_rate,
        "true",
        [(0, 1, 0, 0, None, 7.0), (3600, 2, 2, 1, 0.5, 6.0)],
    ),
    (
        streams.stream_frequency_state,
        "column_name = 'productcd'",
        [
            ("productcd", "W", 4, 1, 4 / 6),
            ("productcd", "C", 1, 0, 1 / 6),
            ("productcd", "N", 1, 1, 1 / 6),
        ],
    ),
    (
        streams.stream_confusion_counts,
        "true",
        [(0, 1, 0, 0, 0, 1, 1.0, 1.0), (1, 0, 1, 0, 0, 0, 0.0, 0.0)],
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in TABLES.items():
        write_table_file(tmp_dir, table_name, rows, 0)
    return str(tmp_dir)


@pytest.mark.parametrize(
    ("query", "selection", "expected"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_query_matches_hand_computed_result(
    spark, data_dir, query, selection, expected
):
    assert_same_rows(
        query(spark, data_dir).filter(selection).collect(),
        expected,
        [1e-7] * len(expected[0]),
    )


def test_downsampling_keeps_points_where_tpr_or_fpr_crosses_grid_line(spark):
    scores = spark.range(8).selectExpr(
        "'m' AS model_name", "tinyint(id IN (6, 1)) AS isfraud", "id / 8 AS score"
    )
    points = ranking.compute_curve_points(
        ranking.scores_to_outcomes(scores, ["model_name"]), ["model_name"]
    )
    downsampled = ranking.downsample_curve_points(
        points, ["model_name"], resolution=2
    ).drop("model_name", "precision")
    expected = [
        (7 / 8, 1 / 6, 0.0),
        (6 / 8, 1 / 6, 0.5),
        (4 / 8, 0.5, 0.5),
        (1 / 8, 5 / 6, 1.0),
        (0.0, 1.0, 1.0),
    ]
    assert_same_rows(downsampled.collect(), expected)
