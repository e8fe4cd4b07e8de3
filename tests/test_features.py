"""Tests for row-level features, column roles and type downcasting."""

from math import log, nan

import pytest

from riskspark.functions.features import with_basic_features
from riskspark.functions.missing import replace_nan_with_null
from riskspark.schema import get_categorical_features, get_numeric_features


def featured(spark, schema, values):
    return with_basic_features(
        spark.createDataFrame([(value,) for value in values], schema)
    ).collect()


def test_amount_features_use_float32_precision(spark):
    rows = featured(
        spark, "transactionamt double", [12.25, -1.5, -1.0, 12.99, 1e30, None, nan]
    )
    assert [row.transactionamt_decimal for row in rows] == [
        250,
        500,
        0,
        pytest.approx(989.99976),
        0,
        None,
        None,
    ]
    assert [row.transactionamt_log for row in rows[:3]] == [
        pytest.approx(log(13.25)),
        None,
        None,
    ]
    assert [row.n_missing for row in rows] == [0, 1, 1, 0, 0, 3, 3]


def test_hour_and_day_are_never_negative(spark):
    rows = featured(spark, "transactiondt bigint", [3599, 3600, 7 * 86_400, -1, None])
    assert [(row.hour, row.dayofweek) for row in rows] == [
        (0, 0),
        (1, 0),
        (0, 0),
        (23, 6),
        (None, None),
    ]


def test_email_provider_is_domain_prefix_before_first_dot(spark):
    rows = featured(
        spark,
        "p_emaildomain string",
        ["post.box.example", " Plain", ".example", "", None],
    )
    assert [row.p_emaildomain_bin for row in rows] == [
        "post",
        " Plain",
        "",
        "",
        "missing",
    ]


def test_skips_features_when_source_columns_are_missing(spark):
    assert with_basic_features(spark.range(1)).columns == ["id", "n_missing"]


def test_null_label_does_not_affect_features(spark):
    assert [row.n_missing for row in featured(spark, "isfraud tinyint", [None, 1])] == [
        0,
        0,
    ]


def test_supports_custom_source_column_names(spark):
    payments_df = spark.createDataFrame(
        [(2.5, 7200, "a.b")], "`net amount` double, `at.second` bigint, shop string"
    )
    row = with_basic_features(
        payments_df, amount="net amount", time="at.second", domains=["shop"]
    ).first()
    assert (row["net amount_decimal"], row.hour, row.shop_bin) == (500, 2, "a")


def test_features_cannot_be_added_twice(spark):
    with pytest.raises(ValueError, match="already"):
        with_basic_features(with_basic_features(spark.range(1)))


def test_numeric_and_categorical_features_are_inferred_from_schema(spark):
    df = spark.createDataFrame(
        [],
        "transactionid bigint, isfraud tinyint, card1 bigint, m1 string, flag boolean",
    )
    assert get_numeric_features(df) == ["card1", "flag"]
    assert get_categorical_features(df) == ["m1"]
    assert get_categorical_features(df, ["card1", "absent"]) == ["m1", "card1"]


def test_replaces_nan_with_null_in_float_and_double_columns(spark):
    cleaned_df = replace_nan_with_null(
        spark.createDataFrame([(nan, nan, "NaN")], "a float, b double, c string")
    )
    assert cleaned_df.dtypes == [("a", "float"), ("b", "double"), ("c", "string")]
    assert cleaned_df.first() == (None, None, "NaN")
