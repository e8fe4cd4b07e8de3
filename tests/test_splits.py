"""Tests for global rank cutoffs and the dataset splits and cross-validation folds built on them."""

import random
from collections import Counter
from fractions import Fraction
from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit

from riskspark.operators import splits
from riskspark.operators.selection import limit_by_key, find_rank_cutoffs
from riskspark.operators.splits import ClassCounts, Shares
from riskspark.plans import splitting
from tests.brute_force import group_by
from tests.comparing import get_physical_plan
from tests.odd_tables import read_records

KEY_GENERATORS = {
    "whole range": lambda rng: rng.choice(
        (-(2**63), 2**63 - 1, 0, rng.randrange(-(2**63), 2**63))
    ),
    "one hot value": lambda rng: rng.choice(
        (77, rng.randrange(-500, 500), rng.randrange(10**9))
    ),
    "crowded far from zero": lambda rng: 2**60 + rng.randrange(50),
}


def history(spark, n_rows):
    columns = (
        "id AS transactionid",
        "id div 3 AS transactiondt",
        "tinyint(id % 10 = 3) AS isfraud",
    )
    return spark.range(n_rows).selectExpr(*columns)


@pytest.mark.parametrize("few_rows", [1, 10_000])
@pytest.mark.parametrize("draw", KEY_GENERATORS.values(), ids=KEY_GENERATORS)
def test_rank_cutoffs_match_full_sort(spark, draw, few_rows):
    rng = random.Random(1)
    rows = sorted((draw(rng), key) for key in rng.sample(range(-(10**12), 10**12), 600))
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    positions = [0, 1, 199, 300, 301, 599, 600]
    cutoffs = find_rank_cutoffs(
        df, [col("a"), col("b")], lambda _: positions, few_rows=few_rows
    )
    flags = [row[2:] for row in sorted(df.select("a", "b", *cutoffs).collect())]
    assert flags == [
        tuple(rank >= position for position in positions) for rank in range(600)
    ]


@pytest.mark.parametrize(
    ("n_rows", "held_out"), [(0, 0), (4, 0), (5, 1), (10, 2), (104, 20)]
)
def test_time_split_holds_out_20_percent_each_for_validation_and_test(
    spark, n_rows, held_out
):
    df = history(spark, n_rows)
    names = [
        row.split_name for row in sorted(splits.split_by_time(df).assign(df).collect())
    ]
    assert (
        names
        == ["train"] * (n_rows - 2 * held_out)
        + ["valid"] * held_out
        + ["test"] * held_out
    )


def test_null_timestamps_are_assigned_to_train(spark):
    df = history(spark, 12).withColumn(
        "transactiondt", expr("if(transactionid < 10, transactiondt, NULL)")
    )
    names = [
        row.split_name for row in sorted(splits.split_by_time(df).assign(df).collect())
    ]
    assert names[5:] == ["train", "valid", "valid", "test", "test", "train", "train"]


def test_split_predicate_is_pushed_down_to_scan(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/train_transaction.parquet")
    plan = get_physical_plan(df.filter(splits.split_by_time(df).is_test))
    assert "Exchange" not in plan
    assert "GreaterThan(transactiondt" in plan


def test_approximate_time_split_breaks_ties_within_skewed_timestamp(spark):
    df = history(spark, 90_000).withColumn(
        "transactiondt", least("transactiondt", lit(10_000))
    )
    assigned = splits.split_by_time(df, tolerance=0.001).assign(df)
    id_ranges = assigned.groupBy("split_name").agg(
        F.min("transactionid"), F.max("transactionid"), count("*")
    )
    train, valid, test = sorted(id_ranges.collect(), key=lambda row: row[1])
    assert (train[0], valid[0], test[0]) == ("train", "valid", "test")
    assert train[2] < valid[1] and valid[2] < test[1]
    assert abs(valid[3] - 18_000) <= 90 and abs(test[3] - 18_000) <= 90


def test_approximate_time_split_query(spark, odd_dir):
    rows = sorted(
        splitting.approx_time_split(spark, odd_dir).collect(),
        key=lambda row: (row[1], row[0]),
    )
    assert [row.split_name for row in rows] == ["train"] * 243 + ["valid"] * 80 + [
        "test"
    ] * 80


def test_stratified_split_has_exact_sizes_and_ignores_order(spark, medium_dir):
    rows = sorted(splitting.stratified_split(spark, medium_dir).collect())
    for class_rows in group_by(rows, lambda row: row.isfraud).values():
        sizes = Counter(row.split_name for row in class_rows)
        assert abs(sizes["test"] - len(class_rows) / 5) <= 0.5
        assert abs(sizes["valid"] - (len(class_rows) - sizes["test"]) / 5) <= 0.5
    sizes, first_half = Counter(row.split_name for row in rows), Counter(
        row.split_name for row in rows[: len(rows) // 2]
    )
    assert all(
        abs(first_half[name] / size - 0.5) <= 2.5 / sqrt(size)
        for name, size in sizes.items()
    )


def test_stratified_split_depends_on_seed_but_not_partitioning_or_key_type(spark):
    def collect_assignments(df, seed):
        return sorted(splits.split_stratified(df, seed=seed).assign(df).collect())

    df = history(spark, 500)
    downcast_df = df.repartition(7).withColumn(
        "transactionid", col("transactionid").cast("smallint")
    )
    assert (
        collect_assignments(df.coalesce(1), 42)
        == collect_assignments(downcast_df, 42)
        != collect_assignments(df, 43)
    )


def test_hash_split_is_stable_as_data_grows(spark):
    split = splits.split_by_hash()
    small, large = (
        sorted(split.assign(history(spark, n_rows)).collect())
        for n_rows in (1000, 20_000)
    )
    assert large[:1000] == small
    sizes = Counter(row.split_name for row in large)
    for name, fraction in {"train": 0.64, "valid": 0.16, "test": 0.2}.items():
        assert abs(sizes[name] - 20_000 * fraction) <= 5 * sqrt(
            20_000 * fraction * (1 - fraction)
        )


def test_stable_split_covers_history_and_feed_without_duplicates(spark, odd_dir):
    history_ids = {
        row["transactionid"] for row in read_records(odd_dir, "train_transaction")
    }
    feed_ids = {
        row["transactionid"] for row in read_records(odd_dir, "feed_transaction")
    }
    rows = splitting.stable_holdout_split(spark, odd_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (key, key in history_ids) for key in sorted(history_ids | feed_ids)
    ]


def test_time_strategy_falls_back_without_time_column(spark):
    df = history(spark, 100).drop("transactiondt")
    assigned = splits.split_by_strategy(df, "time").assign(df)
    assert Counter(row.split_name for row in assigned.collect()) == {
        "train": 64,
        "valid": 16,
        "test": 20,
    }
    with pytest.raises(ValueError, match="unknown split strategy"):
        splits.split_by_strategy(df, "alphabetical")


def test_split_fractions_reject_empty_training_set():
    with pytest.raises(ValueError):
        Shares(Fraction(1, 2), Fraction(1, 2))


def test_folds_differ_by_at_most_one_row_per_class(spark):
    df = history(spark, 233)
    sizes = (
        df.groupBy("isfraud", splits.assign_stratified_folds(df, 5).alias("fold"))
        .count()
        .collect()
    )
    for class_folds in group_by(sizes, lambda row: row.isfraud).values():
        assert sorted(row.fold for row in class_folds) == [0, 1, 2, 3, 4]
        assert (
            max(row["count"] for row in class_folds)
            - min(row["count"] for row in class_folds)
            <= 1
        )


def test_label_permutation_preserves_fraud_count(spark):
    df = history(spark, 1000)
    pair_counts = Counter(
        df.select("isfraud", splits.permute_labels(df, 100, seed=1)).collect()
    )
    assert pair_counts[0, 1] + pair_counts[1, 1] == 100
    assert pair_counts[1, 1] < 30


@pytest.mark.parametrize(
    ("n_fraud", "n_legit", "weight"), [(1, 9, 9.0), (0, 9, 9.0), (4, 10, 2.5)]
)
def test_fraud_weight(n_fraud, n_legit, weight):
    assert ClassCounts(n_fraud, n_legit).fraud_weight == weight


@pytest.mark.parametrize("limit", [0, 7, 50, 51])
def test_limit_by_key_returns_lowest_ids(spark, limit):
    limited_df = limit_by_key(history(spark, 50).repartition(4), "transactionid", limit)
    assert sorted(row.transactionid for row in limited_df.collect()) == list(
        range(min(limit, 50))
    )
