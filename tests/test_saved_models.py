"""Check saved-model queries that have no SQL equivalent against row-by-row reference implementations."""

from functools import partial
from statistics import fmean

import numpy as np
import pytest

from riskspark.jobs.scoring import score_with_ensemble
from riskspark.models.scrambling import permutation_importances
from riskspark.models.shapley import explain_scores
from riskspark.plans import calibration, saved_models
from riskspark.schema import IDENTITY_TYPES, TRANSACTION_TYPES
from riskspark.sources.data_folder import DataFolder
from tests import brute_force
from tests.brute_force import network_score
from tests.comparing import assert_same_rows, assert_scalable_plan, get_physical_plan
from tests.odd_tables import read_records

FEATURES = list(TRANSACTION_TYPES | IDENTITY_TYPES)[2:]


@pytest.fixture(scope="module")
def feed(odd_dir):
    identities = brute_force.newest(read_records(odd_dir, "feed_identity"))
    transactions = brute_force.newest(read_records(odd_dir, "feed_transaction"))
    return {key: identities.get(key, {}) | row for key, row in transactions.items()}


@pytest.fixture(scope="module")
def history(odd_dir):
    identities = {
        row["transactionid"]: row for row in read_records(odd_dir, "train_identity")
    }
    rows = [
        row | identities.get(row["transactionid"], {})
        for row in read_records(odd_dir, "train_transaction")
    ]
    return sorted(rows, key=lambda row: (row["transactiondt"], row["transactionid"]))


@pytest.fixture(scope="module")
def periods(history):
    holdout_size = len(history) // 5
    return {
        "valid": history[-2 * holdout_size : -holdout_size],
        "test": history[-holdout_size:],
    }


@pytest.fixture(scope="module")
def networks(odd_dir):
    return read_records(odd_dir, "saved_net")


@pytest.fixture(scope="module")
def tree_score(odd_dir):
    trees = read_records(odd_dir, "saved_tree")
    return lambda row: brute_force.sigmoid(brute_force.tree_log_odds(trees, row))


def test_saved_network_backtest_matches_reference(spark, odd_dir, periods, networks):
    actual = {
        row.net_name: row
        for row in saved_models.evaluate_saved_nets(spark, odd_dir).collect()
    }
    for network in networks:
        valid, test = (
            [(row["isfraud"], network_score(network, row)) for row in rows]
            for rows in periods.values()
        )
        metrics = actual[network["net_name"]]
        threshold = brute_force.best_threshold(valid)
        expected = (
            threshold,
            brute_force.roc_auc(test),
            brute_force.f1_at(test, threshold),
        )
        assert (metrics.threshold, metrics.roc_auc, metrics.f1) == pytest.approx(
            expected
        )


def test_ensemble_weights_trees_and_networks_equally(
    spark, odd_dir, feed, networks, tree_score
):
    pairs = {
        key: (tree_score(row), fmean(network_score(net, row) for net in networks))
        for key, row in feed.items()
    }
    expected = [(key, *pair, fmean(pair)) for key, pair in pairs.items()]
    assert_same_rows(
        saved_models.score_feed_with_ensemble(spark, odd_dir).collect(), expected
    )


@pytest.mark.parametrize("n_networks", [0, 2])
def test_ensemble_scoring_avoids_shuffle(spark, odd_dir, n_networks):
    data = DataFolder(spark, odd_dir)
    scores = score_with_ensemble(
        data.transactions,
        data.table("saved_tree"),
        data.table("saved_net").limit(n_networks),
    )
    assert "Exchange" not in get_physical_plan(scores)
    assert all(row.score == row.tree_score for row in scores.collect()) == (
        n_networks == 0
    )


def test_feed_scores_are_calibrated_on_validation_split(
    spark, odd_dir, feed, periods, tree_score
):
    fit = brute_force.isotonic_fit(
        [(row["isfraud"], tree_score(row)) for row in periods["valid"]]
    )
    scores = {key: tree_score(row) for key, row in feed.items()}
    expected = [
        (key, score, float(np.interp(score, list(fit), list(fit.values()))))
        for key, score in scores.items()
    ]
    result = calibration.calibrated_feed_scores(spark, odd_dir)
    assert_scalable_plan(result)
    assert_same_rows(result.collect(), expected)


def test_explanations_match_brute_force_shapley_values(spark, odd_dir, feed, history):
    trees = read_records(odd_dir, "saved_tree")
    data = DataFolder(spark, odd_dir)
    rows = saved_models.explain_feed_scores(spark, odd_dir).collect()
    assert {row[0]: row.log_odds for row in rows} == {
        key: brute_force.tree_log_odds(trees, feed[key]) for key in feed
    }
    assert all(
        row.base_value + sum(row.contributions) == pytest.approx(row.log_odds, abs=1e-9)
        for row in rows
    )
    for row in rows[:5]:
        bases, values = zip(
            *(
                brute_force.shapley_values(tree, history, feed[row.transactionid])
                for tree in trees
            )
        )
        expected = [
            sum(bases),
            *(
                sum(tree_values.get(name, 0) for tree_values in values)
                for name in FEATURES
            ),
        ]
        assert [row.base_value, *row.contributions] == pytest.approx(
            expected, abs=1e-10
        )
    chunked = explain_scores(
        data.feed(),
        data.history(),
        data.table("saved_tree"),
        FEATURES,
        ["transactionid"],
        9000,
    )
    assert_same_rows(chunked.collect(), rows)


def test_permutation_importances_match_reference(spark, odd_dir, periods, networks):
    valid = periods["valid"]
    trees = read_records(odd_dir, "saved_tree")
    donors = valid[len(valid) // 2 :] + valid[: len(valid) // 2]
    models = {("tree", "tree"): partial(brute_force.tree_log_odds, trees)}
    models |= {
        ("neural", net["net_name"]): partial(brute_force.network_log_odds, net)
        for net in networks
    }

    def auc(scorer, name=None):
        pairs = [
            (row["isfraud"], scorer(row | {name: donor.get(name)}))
            for row, donor in zip(valid, donors)
        ]
        return brute_force.roc_auc(pairs)

    aucs = [
        (*model, name, auc(scorer), auc(scorer, name))
        for model, scorer in models.items()
        for name in FEATURES
    ]
    expected = [(*row, row[-2] - row[-1]) for row in aucs]
    assert sum(row[-1] != 0 for row in expected) > 5
    assert_same_rows(
        saved_models.permutation_importance(spark, odd_dir).collect(), expected
    )


def test_explanations_and_importances_handle_empty_tables(spark, odd_dir, empty_dir):
    assert saved_models.explain_feed_scores(spark, empty_dir).collect() == []
    models = map(DataFolder(spark, odd_dir).table, ("saved_tree", "saved_net"))
    importances = permutation_importances(
        DataFolder(spark, empty_dir).history(), *models, FEATURES
    ).collect()
    assert len(importances) == 3 * len(FEATURES) and {
        row[3:] for row in importances
    } == {(None, None, None)}
