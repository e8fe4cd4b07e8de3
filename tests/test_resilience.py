"""Tests for resilience to task retries and data skew."""

import pytest
from riskspark.operators.splits import split_stratified
from riskspark.plans import encoding, loading
from riskspark.plans import profiling as profiles
from tests import odd_tables

GROUP_COLUMNS = ["model_name"]


def make_skewed_scores(spark, n_rows):
    """Build skewed scores where 90% of rows belong to one model and a third share the same score."""
    return spark.range(n_rows, numPartitions=4).selectExpr(
        "id AS transactionid",
        "if(id % 10 = 0, 'small', 'large') AS model_name",
        "tinyint(pmod(hash(id), 7) = 0) AS isfraud",
        "if(id % 3 = 0, 0.5D, pmod(xxhash64(id), 1000000) / 1e6) AS score",
    )


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (loading.load_merged_table, 3),
        (loading.narrow_type_plan, 88),
        (encoding.frequency_encode, 3),
        (encoding.build_neural_training_table, 3),
        (profiles.fraud_rate_by_hour_and_day, 1),
    ],
)
def test_query_handles_minimal_input_without_identity_table(
    spark, tmp_path, query, n_rows
):
    records = [
        {"transactionid": key, "isfraud": 0, "transactiondt": 5} for key in range(3)
    ]
    odd_tables.write_table_file(tmp_path, "train_transaction", records, 0)
    assert len(query(spark, str(tmp_path)).collect()) == n_rows
