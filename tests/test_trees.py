"""Tests for tree scoring, MLlib training, early stopping and hyperparameter search."""

import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from riskspark.models import trees
from riskspark.plans.saved_models import gain_importance_top30
from riskspark.sources.data_folder import DataFolder
from tests import brute_force
from tests.odd_tables import read_records


@pytest.fixture(scope="module")
def planted(spark):
    """Build synthetic data where fraud is set by a missing number, a null string, rare categories or a threshold."""
    df = spark.range(3000).selectExpr(
        "id AS transactionid",
        "if(pmod(hash(id, 1), 12) = 0, if(id % 2 = 0, NULL, double('NaN')), hash(id, 2) / 1e9) AS gappy",
        "CASE pmod(hash(id, 3), 10) WHEN 0 THEN concat('rare', id) WHEN 1 THEN 'missing' ELSE 'usual' END AS device",
        "CASE pmod(hash(id, 4), 10) WHEN 0 THEN NULL WHEN 1 THEN 'missing' ELSE 'usual' END AS mail",
        "pmod(hash(id, 5), 20) AS amount",
        "1.0D AS constant",
    )
    is_fraud = "nanvl(gappy, NULL) IS NULL OR device LIKE 'rare%' OR mail IS NULL OR amount > 18"
    return df.withColumn("isfraud", expr(f"tinyint({is_fraud})"))


@pytest.mark.parametrize("part_bytes", [3000, 1 << 20], ids=["in parts", "at once"])
def test_scores_and_auc_by_round_match_reference_traversal(spark, odd_dir, part_bytes):
    data = DataFolder(spark, odd_dir)
    history = data.history()
    model = data.table("saved_tree")
    saved_trees = sorted(
        read_records(odd_dir, "saved_tree"), key=lambda tree: tree["tree_no"]
    )
    rows = [row.asDict() for row in history.collect()]
    scored = trees.score_with_trees(
        history.drop("isfraud"), model, ["transactionid"], part_bytes
    )
    expected = {
        row["transactionid"]: brute_force.tree_log_odds(saved_trees, row)
        for row in rows
    }
    assert dict(scored.select("transactionid", "log_odds").collect()) == expected
    expected_aucs = [
        brute_force.roc_auc(
            [
                (row["isfraud"], brute_force.tree_log_odds(saved_trees[:n_trees], row))
                for row in rows
            ]
        )
        for n_trees in range(1, len(saved_trees) + 1)
    ]
    assert (
        list(trees.auc_by_round(history, len(rows), model, part_bytes)) == expected_aucs
    )


def test_scoring_handles_very_deep_tree_and_missing_feature_column(spark):
    nodes = []
    for level in range(1500):
        nodes.append(
            (
                "id",
                float(level),
                None,
                level == 700,
                len(nodes) + 1,
                len(nodes) + 2,
                1.0,
                None,
            )
        )
        nodes.append((*[None] * 7, float(level)))
    model = spark.createDataFrame(
        [(1, [*nodes, (*[None] * 7, -1.0)])], trees.TREE_SCHEMA
    )
    scored = trees.score_with_trees(spark.range(1501), model, ["id"]).collect()
    assert [row.log_odds for row in scored] == [*range(1500), -1]
    assert (
        trees.score_with_trees(spark.range(1).toDF("other"), model, ["other"])
        .first()
        .log_odds
        == 700
    )


def test_empty_model_scores_one_half(spark):
    model = spark.createDataFrame([], trees.TREE_SCHEMA)
    assert trees.score_with_trees(spark.range(1), model, ["id"]).collect() == [
        (0, 0.0, 0.5)
    ]


def test_perfect_binary_tree_is_traversed_in_one_step_per_level(monkeypatch):
    depth = 14
    steps = []
    goes_left = trees.Tree.goes_left
    leaf = dict.fromkeys(
        (
            "feature",
            "threshold",
            "categories",
            "missing_left",
            "left_child",
            "right_child",
        )
    )
    nodes = [
        leaf | {"leaf_value": float(i + 1 - 2**depth)}
        for i in range(2 ** (depth + 1) - 1)
    ]
    for i in range(2**depth - 1):
        midpoint = (2 * i + 3 << depth - (i + 1).bit_length()) - 2**depth - 0.5
        nodes[i] |= {
            "feature": "x",
            "threshold": midpoint,
            "left_child": 2 * i + 1,
            "right_child": 2 * i + 2,
        }
    monkeypatch.setattr(
        trees.Tree, "goes_left", lambda *args: steps.append(1) or goes_left(*args)
    )
    (tree,), values = trees.TreeEnsemble.of([{"nodes": nodes}]).trees, np.arange(
        2.0**depth
    )
    assert (tree.values_reached(values[None]) == values).all() and len(steps) == depth


def test_importance_is_written_in_rank_order(spark, small_dir, tmp_path):
    top_features = (
        gain_importance_top30(spark, small_dir, str(tmp_path))
        .orderBy("importance_rank")
        .collect()
    )
    (path,) = Path(tmp_path).rglob("feature_importance.tsv")
    assert path.read_text().splitlines() == [
        f"{row.feature}\t{row.total_gain:.1f}" for row in top_features
    ]
