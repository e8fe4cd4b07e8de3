"""End-to-end tests for the training queries, covering holdout accuracy and stored outputs."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id
from riskspark.operators import joins
from riskspark.plans import encoding
from riskspark.sinks.stored_table import StoredTable
from tests.brute_force import roc_auc
from tests.odd_tables import read_records, write_table_file

EVALUATION_ARTIFACTS = {
    "roc_curve",
    "precision_recall_curve",
    "confusion_matrix",
    "metrics",
}


def make_seven_pattern_dataset(spark):
    columns = (
        "id AS transactionid",
        "string(id % 7) AS kind",
        "tinyint(id % 7 < 3) AS isfraud",
    )
    return spark.range(600, numPartitions=1).selectExpr(*columns)


def test_tree_table_avoids_sort_by_split_and_skew_detection(
    spark, small_dir, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    limits = []
    write = StoredTable._write
    monkeypatch.setattr(
        StoredTable,
        "_write",
        lambda *args: limits.append(spark.conf.get(conf_key)) or write(*args),
    )
    monkeypatch.setattr(
        joins, "left_join", lambda *_: pytest.fail("the ids were counted")
    )
    encoding.build_tree_training_table(spark, small_dir)
    assert limits == ["4"] and spark.conf.get(conf_key) == "0"


def test_tree_table_splits_are_read_into_separate_partitions(
    spark, small_dir, configure
):
    configure("spark.sql.files.minPartitionNum", 1)
    df = encoding.build_tree_training_table(spark, small_dir)
    partition_splits = (
        df.select(spark_partition_id(), "split_name").distinct().collect()
    )
    assert len(dict(partition_splits)) == len(partition_splits) == 3
