"""Tests for medians, scaling, vocabularies and dictionary encoding."""

import json
import random
import statistics
from math import nan

import pytest

from riskspark.operators import dictionaries
from riskspark.plans import encoding
from tests import odd_tables
from tests.brute_force import is_missing
from tests.comparing import assert_same_rows, get_physical_plan

COLUMN_GENERATORS = {
    "normal": lambda rng, i: rng.gauss(0, 1),
    "ascending": lambda rng, i: float(i * i),
    "two camps": lambda rng, i: rng.random() + (i >= 500) * 1e9,
    "hot value": lambda rng, i: rng.choice((0.25, rng.random(), rng.random())),
    "sparse": lambda rng, i: rng.random() if i % 111 == 0 else rng.choice((None, nan)),
    "zeros": lambda rng, i: rng.choice((0.0, -0.0, 5e-324, 1e-323)),
    "neighbours": lambda rng, i: 1 + (i // 100) * 2**-52,
    "many magnitudes": lambda rng, i: 10.0 ** (i / 20 - 25),
}


def words(spark, values):
    return spark.createDataFrame([(value,) for value in values], "word string")


def test_frequency_encoding_ignores_nulls_and_maps_unseen_values_to_zero(spark):
    frequencies_df = dictionaries.build_frequency_table(
        words(spark, ["c", "c", "a", "b", None]), ["word"]
    )
    encoded_df = dictionaries.with_frequency_features(
        words(spark, ["c", "z", None]), frequencies_df, ["word"]
    )
    assert encoded_df.collect() == [("c", 0.5), ("z", 0), (None, 0)]


def test_numeric_keys_match_by_value_across_types(spark):
    train_df = spark.createDataFrame(
        [(0.0,), (-0.0,), (1e7,), (1.5,), (nan,)], "code double"
    )
    feed_df = spark.createDataFrame([(0,), (10_000_000,), (1,)], "code int")
    encoded_df = dictionaries.with_frequency_features(
        feed_df, dictionaries.build_frequency_table(train_df, ["code"]), ["code"]
    )
    assert [row.code_freq for row in encoded_df.collect()] == [0.5, 0.25, 0]


@pytest.mark.parametrize(
    ("inline_bytes", "broadcast_bytes", "join"),
    [
        (1 << 20, 1 << 20, None),
        (0, 1 << 20, "BroadcastHashJoin"),
        (0, 0, "SortMergeJoin"),
    ],
)
def test_dictionary_size_determines_join_strategy(
    spark, configure, inline_bytes, broadcast_bytes, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, NULL, string(id)) AS word")
    codes_df = dictionaries.build_code_table(dictionaries.value_counts(df))
    encoded_df = dictionaries.look_up(
        df, codes_df, "code", {"word": "code"}, -1, inline_bytes, broadcast_bytes
    )
    assert (
        join in get_physical_plan(encoded_df)
        if join
        else "Join" not in get_physical_plan(encoded_df)
    )
    rows = encoded_df.collect()
    expected = {
        word: code
        for code, word in enumerate(sorted(row.word for row in rows if row.word))
    }
    assert len(rows) == 9000 and all(
        row.code == expected.get(row.word, -1) for row in rows
    )


def test_holdout_rows_do_not_leak_into_train_encoding(spark, odd_dir, tmp_path):
    rows = odd_tables.read_records(odd_dir, "train_transaction")
    rows.sort(key=lambda row: (row["transactiondt"], row["transactionid"]))
    n_train = len(rows) - 2 * (len(rows) // 5)
    modified_rows = rows[:n_train] + [
        row | {"c1": 1e6, "m1": "new", "isfraud": 1} for row in rows[n_train:]
    ]

    def encode_train_split(records, data_dir):
        odd_tables.write_table_file(data_dir, "train_transaction", records, 0)
        return (
            encoding.build_neural_training_table(spark, str(data_dir))
            .filter("split_name = 'train'")
            .collect()
        )

    assert_same_rows(
        encode_train_split(modified_rows, tmp_path / "altered"),
        encode_train_split(rows, tmp_path / "plain"),
    )
