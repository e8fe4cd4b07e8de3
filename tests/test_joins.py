"""Tests for skewed joins and per-key deduplication."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from riskspark.operators.joins import (
    join_identities,
    build_column_parts,
    get_latest_deliveries,
    left_join,
)
from tests.comparing import get_physical_plan


def test_salted_join_matches_plain_left_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_key_expr = (
        "CASE id % 6 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id % 200 END"
    )
    left_df = spark.range(900).selectExpr(
        f"int({skewed_key_expr}) AS key", "id % 4 AS a"
    )
    right_df = spark.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 9 WHEN 1 THEN id % 100 END AS key", "id AS b"
    )
    salted_df = left_join(left_df, right_df, ["key"], hot_rows=50)
    assert "_salt" in get_physical_plan(salted_df)
    assert Counter(salted_df.collect()) == Counter(
        left_df.join(right_df, "key", "left").collect()
    )


def test_duplicate_rows_are_distributed_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    left_df = spark.range(8000, numPartitions=8).selectExpr("if(id < 0, id, 5) AS key")
    joined_df = left_join(
        left_df,
        spark.range(10).selectExpr("id AS key", "id AS b"),
        ["key"],
        hot_rows=100,
    )
    partition_sizes = Counter(
        row.task
        for row in joined_df.select(spark_partition_id().alias("task"), "b").collect()
    )
    assert partition_sizes.total() == 8000 and max(partition_sizes.values()) <= 4000


@pytest.mark.parametrize("broadcast_limit", [-1, 10 << 20])
def test_high_fanout_key_is_distributed_across_partitions(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    left_df, right_df = (
        spark.range(n, numPartitions=1).selectExpr("if(id < 0, id, 5) AS key")
        for n in (300, 400)
    )
    joined_df = left_join(
        left_df, right_df.withColumn("b", col("key")), ["key"], hot_rows=1000
    )
    partition_sizes = Counter(
        joined_df.select(spark_partition_id().alias("task"), "b")
        .toArrow()["task"]
        .to_pylist()
    )
    assert (
        partition_sizes.total() == 120_000 and max(partition_sizes.values()) <= 40_000
    )


def test_duplicate_keys_fan_out_and_overlapping_columns_get_suffixes(spark):
    transactions_df = spark.createDataFrame(
        [("a", 1), ("b", 2)], "note string, transactionid bigint"
    )
    identities_df = spark.createDataFrame(
        [(1, "x"), (1, "y"), (3, "z")], "transactionid bigint, note string"
    )
    merged_df = join_identities(transactions_df, identities_df)
    assert merged_df.columns == ["note_x", "transactionid", "note_y"]
    assert Counter(merged_df.collect()) == Counter(
        [("a", 1, "x"), ("a", 1, "y"), ("b", 2, None)]
    )
    assert join_identities(transactions_df, None) is transactions_df


def test_column_parts_join_only_ids_and_labels(spark, small_dir):
    input_dfs = (
        spark.read.parquet(f"{small_dir}/train_{name}.parquet")
        for name in ("transaction", "identity")
    )
    wide_df, narrow_df = build_column_parts(*input_dfs)
    assert "Join" not in get_physical_plan(wide_df)
    assert (
        "ReadSchema: struct<transactionid:bigint,isfraud:tinyint>"
        in get_physical_plan(narrow_df)
    )
    assert wide_df.count() == narrow_df.count()


def test_latest_deliveries_are_partially_deduplicated_before_shuffle(spark):
    feed_df = spark.range(100).selectExpr(
        "id AS delivery_id", "least(id, 2) AS transactionid"
    )
    latest_df = get_latest_deliveries(feed_df)
    assert ", 1, Partial" in get_physical_plan(latest_df)
    assert sorted(latest_df.collect()) == [(0, 0), (1, 1), (99, 2)]
