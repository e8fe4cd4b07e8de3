"""Test exact and approximate ranking metrics, thresholds and calibration against brute-force implementations."""

import random
from math import nan

import numpy as np
import pytest

from riskspark.batches import as_numbers
from riskspark.operators import binned_ranking, decisions, ranking
from riskspark.operators.calibration import IsotonicCalibration, SigmoidCalibration
from riskspark.operators.column_auc import compute_auc_per_column
from riskspark.operators.sliced_order import SLICE, SlicedOrder
from riskspark.plans import calibration, evaluation
from tests import brute_force
from tests.brute_force import group_by, labelled_scores
from tests.comparing import assert_same_rows
from tests.odd_tables import read_records

GROUP_COLUMNS = ["model_name"]


def compute_outcomes(spark, pairs):
    df = spark.createDataFrame(
        [("m", *pair) for pair in pairs], "model_name string, isfraud int, score double"
    )
    return ranking.scores_to_outcomes(df, GROUP_COLUMNS)


def make_noisy_pairs(n_rows, score_fn=lambda x: x):
    """Generate random (label, score) pairs, with about a third of them tied on the same score."""
    rng = random.Random(5)
    samples = [rng.choice((0.5, rng.random(), rng.random())) for _ in range(n_rows)]
    return [(int(rng.random() < x**3), score_fn(x)) for x in samples]


def read_valid_probability_rows(data_dir):
    rows = read_records(data_dir, "holdout_score")
    return [row for row in rows if row["score"] is not None and 0 <= row["score"] <= 1]


def group_by_model_and_split(rows):
    return group_by(rows, lambda row: (row["model_name"], row["split_name"]))


def read_deduplicated_score_groups(data_dir):
    return group_by_model_and_split(
        {
            (row["model_name"], row["transactionid"]): row
            for row in read_valid_probability_rows(data_dir)
        }.values()
    )


@pytest.mark.parametrize(
    ("labels", "scores", "expected"),
    [
        ((0, 1), (0.3, 0.3), {"roc_auc": 0.5, "pr_auc": 0.5, "threshold": 0.3}),
        ((1, 0, 1, 0), (0.9, 0.8, 0.7, 0.6), {"threshold": 0.7, "f1": 0.8}),
        ((1, 0, 0, 1), (0.9, 0.8, 0.7, 0.6), {"threshold": 0.6, "recall": 1.0}),
        (
            (0, 0),
            (0.2, 0.1),
            {"roc_auc": None, "pr_auc": None, "threshold": 0.1, "f1": 0.0},
        ),
        ((1, 1), (0.2, 0.1), {"roc_auc": None, "pr_auc": 1.0, "f1": 1.0}),
    ],
)
def test_metrics_on_small_inputs(spark, labels, scores, expected):
    row = ranking.compute_metrics_at_best_f1(
        ranking.compute_curve_points(
            compute_outcomes(spark, zip(labels, scores)), GROUP_COLUMNS
        ),
        GROUP_COLUMNS,
    ).first()
    assert {name: row[name] for name in expected} == expected


@pytest.mark.parametrize(
    ("threshold", "rates"), [(0.7, (2 / 3, 1.0, 0.8)), (0.95, (0.0, 0.0, 0.0))]
)
def test_explicit_threshold_is_inclusive(spark, threshold, rates):
    curve_df = ranking.compute_curve_points(
        compute_outcomes(spark, [(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.6)]), GROUP_COLUMNS
    )
    assert (
        decisions.compute_metrics_at_thresholds(curve_df, threshold)
        .select("precision", "recall", "f1")
        .first()
        == rates
    )


def test_range_partitioning_does_not_change_curve(spark):
    pairs = make_noisy_pairs(400)
    outcomes_df = compute_outcomes(spark, pairs)
    unpartitioned_df, partitioned_df = (
        ranking.compute_curve_points(
            outcomes_df, GROUP_COLUMNS, SlicedOrder("score", "double", boundaries)
        )
        for boundaries in ((), (-1.0, 0.1, 0.100001, 0.5, 0.6, 0.99, 2.0))
    )
    assert_same_rows(partitioned_df.collect(), unpartitioned_df.collect())
    row = ranking.compute_metrics_at_best_f1(partitioned_df, GROUP_COLUMNS).first()
    assert row.roc_auc == pytest.approx(brute_force.roc_auc(pairs), rel=1e-12)
    assert row.pr_auc == pytest.approx(brute_force.average_precision(pairs), rel=1e-12)
    assert row.threshold == brute_force.best_threshold(pairs)


def test_metrics_depend_only_on_score_order(spark):
    baseline, transformed, negated = (
        ranking.compute_metrics_at_best_f1(
            ranking.compute_curve_points(
                compute_outcomes(spark, make_noisy_pairs(300, score_fn)), GROUP_COLUMNS
            ),
            GROUP_COLUMNS,
        ).first()
        for score_fn in (
            lambda score: score,
            lambda score: score**5,
            lambda score: -score,
        )
    )
    assert transformed.asDict() == pytest.approx(
        baseline.asDict() | {"threshold": baseline.threshold**5}
    )
    assert negated.roc_auc == pytest.approx(1 - baseline.roc_auc)


def test_sampled_boundaries_partition_clustered_scores_evenly(spark):
    scores_df = spark.range(60_000).selectExpr("0.5 + id * id * 1e-20 AS score")
    partitioned_df = SlicedOrder.sampled(scores_df, "score").with_slice(scores_df)
    partition_sizes = [
        row["count"] for row in partitioned_df.groupBy(SLICE).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 6000


@pytest.mark.parametrize("slice_rows", [25, 10_000])
def test_per_column_auc_matches_brute_force(spark, slice_rows):
    rng = random.Random(2)
    rows = [
        (
            score,
            -score,
            round(score, 1),
            rng.choice((0.0, -0.0)),
            score if label else nan,
            None,
            label,
        )
        for label, score in make_noisy_pairs(500)
    ]
    unlabelled_row = (0.9,) * 6 + (None,)
    df = spark.createDataFrame(
        [*rows, unlabelled_row],
        ", ".join(f"s{i} double" for i in range(6)) + ", isfraud int",
    )
    auc_df = compute_auc_per_column(
        df, 500, lambda batch: map(as_numbers, batch.columns[:6]), 6, slice_rows
    )
    expected = []
    for column_index in range(5):
        pairs = [
            (row[-1], row[column_index])
            for row in rows
            if not brute_force.is_missing(row[column_index])
        ]
        expected.append(
            (
                column_index,
                len(pairs),
                sum(label for label, _ in pairs),
                brute_force.roc_auc(pairs),
            )
        )
    assert sorted(auc_df.collect()) == expected


def assert_estimates_within_tolerance(row, pairs):
    assert (row.n_rows, row.n_fraud) == (len(pairs), sum(label for label, _ in pairs))
    assert row.roc_auc == pytest.approx(brute_force.roc_auc(pairs), abs=0.002)
    assert row.pr_auc == pytest.approx(brute_force.average_precision(pairs), abs=0.01)


def assert_near_optimal_threshold(row, pairs):
    assert (row.n_rows, row.tp, row.fp, row.fn) == (
        len(pairs),
        *brute_force.confusion_counts_at(pairs, row.threshold),
    )
    assert row.f1 == pytest.approx(brute_force.f1_at(pairs, row.threshold))
    assert row.f1 >= brute_force.f1_at(pairs, brute_force.best_threshold(pairs)) - 0.005


@pytest.mark.parametrize(
    "score_of",
    [lambda x: x * 1e-20, lambda x: 1 - (1 - x) * 1e-9, lambda x: 0.5 + x * 1e-7],
    ids=["near 0", "near 1", "within one bin"],
)
def test_estimates_stay_within_tolerance_for_clustered_scores(spark, score_of):
    pairs = make_noisy_pairs(900, score_of)
    assert_estimates_within_tolerance(
        binned_ranking.estimate_ranking_metrics(
            compute_outcomes(spark, pairs), GROUP_COLUMNS
        ).first(),
        pairs,
    )
    assert_near_optimal_threshold(
        binned_ranking.estimate_best_threshold(
            compute_outcomes(spark, pairs), GROUP_COLUMNS
        ).first(),
        pairs,
    )


def test_approximate_queries_handle_edge_case_scores(spark, odd_dir):
    pairs_by_group = {
        key: labelled_scores(rows)
        for key, rows in group_by_model_and_split(
            read_valid_probability_rows(odd_dir)
        ).items()
    }
    estimates = evaluation.approx_ranking_metrics(spark, odd_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(pairs_by_group)
    for row in estimates:
        assert_estimates_within_tolerance(row, pairs_by_group[row[:2]])
    thresholds = evaluation.approx_best_threshold(spark, odd_dir).collect()
    assert sorted(row.model_name for row in thresholds) == [
        "neural",
        "one score",
        "only valid",
        "tree",
    ]
    for row in thresholds:
        assert_near_optimal_threshold(row, pairs_by_group[row.model_name, "valid"])


def assert_minimizes_cross_entropy(pairs, slope, intercept):
    """Assert that the gradient of the cross-entropy loss is zero, which implies a minimum as the loss is convex."""
    n_fraud = sum(label for label, _ in pairs)
    targets = {1: (n_fraud + 1) / (n_fraud + 2), 0: 1 / (len(pairs) - n_fraud + 2)}
    scores = np.array([score for _, score in pairs])
    errors = np.array(
        [
            brute_force.sigmoid(slope * score + intercept) - targets[label]
            for label, score in pairs
        ]
    )
    assert (
        abs(errors.mean()) < 1e-9
        and abs(errors @ (scores - scores.mean())) < 1e-9 * len(pairs) * scores.std()
    )


@pytest.mark.parametrize(
    "pairs",
    [
        [(0, 0.1)] * 500 + [(1, 0.9)],
        [(1, 0.2), (0, 0.8)],
        make_noisy_pairs(300, lambda x: 0.5 + x * 1e-5),
    ],
    ids=["separable", "falling", "crowded"],
)
def test_sigmoid_fit_converges_on_edge_cases(spark, pairs):
    coefficients = SigmoidCalibration.fit(
        compute_outcomes(spark, pairs)
    ).coefficients.first()
    assert_minimizes_cross_entropy(pairs, coefficients.slope, coefficients.intercept)


def test_platt_calibration_fits_on_valid_split_and_calibrates_test_split(
    spark, odd_dir
):
    score_groups = read_deduplicated_score_groups(odd_dir)
    rows_by_model = group_by(
        calibration.platt_calibration(spark, odd_dir).collect(),
        lambda row: row.model_name,
    )
    assert sorted(rows_by_model) == ["neural", "tree"]
    for model, rows in rows_by_model.items():
        assert sorted(row.transactionid for row in rows) == sorted(
            row["transactionid"] for row in score_groups[model, "test"]
        )
        assert_minimizes_cross_entropy(
            labelled_scores(score_groups[model, "valid"]),
            rows[0].slope,
            rows[0].intercept,
        )
        for row in rows:
            assert row.calibrated == pytest.approx(
                brute_force.sigmoid(row.slope * row.score + row.intercept)
            )


def test_isotonic_calibration_matches_brute_force(spark, odd_dir):
    score_groups = read_deduplicated_score_groups(odd_dir)
    expected = []
    for model in ("tree", "neural", "no frauds", "one score"):
        fit = brute_force.isotonic_fit(labelled_scores(score_groups[model, "valid"]))
        for row in score_groups[model, "test"]:
            calibrated = float(np.interp(row["score"], list(fit), list(fit.values())))
            expected.append((model, row["transactionid"], row["score"], calibrated))
    assert_same_rows(
        calibration.isotonic_calibration(spark, odd_dir).collect(), expected
    )


def test_isotonic_fit_pools_blocks_across_range_partitions(spark):
    pairs = make_noisy_pairs(20_000)
    calibrator = IsotonicCalibration.fit(compute_outcomes(spark, pairs))
    assert (
        SlicedOrder.sampled(
            ranking.aggregate_outcomes(compute_outcomes(spark, pairs), GROUP_COLUMNS),
            "score",
        ).n_slices
        > 2
    )
    rows = sorted(
        calibrator.apply(compute_outcomes(spark, pairs))
        .select("score", "calibrated", "n_fraud")
        .collect()
    )
    scores, calibrated, labels = map(np.array, zip(*rows))
    assert len(rows) == len(pairs) and np.all(np.diff(calibrated) >= 0)
    # A non-decreasing fit is optimal if its cumulative residual is never negative and is zero wherever the fit increases.
    cumulative_residuals = np.cumsum(labels - calibrated)
    assert np.all(cumulative_residuals[np.append(np.diff(scores) > 0, True)] > -1e-7)
    assert np.allclose(
        cumulative_residuals[np.append(np.diff(calibrated) > 0, True)], 0, atol=1e-7
    )
