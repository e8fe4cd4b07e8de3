"""Check that approximate column statistics stay within their error bounds."""

from collections import Counter

import pytest

from riskspark.operators import sketches
from riskspark.plans import profiling
from tests.brute_force import group_by, is_missing
from tests.comparing import assert_scalable_plan
from tests.odd_tables import read_records

N_ROWS = 300_000


@pytest.fixture(scope="module")
def merged(odd_dir):
    identities = {
        row["transactionid"]: row for row in read_records(odd_dir, "train_identity")
    }
    return [
        row | identities.get(row["transactionid"], {})
        for row in read_records(odd_dir, "train_transaction")
    ]


def get_non_missing_values(rows, column):
    return [row[column] for row in rows if not is_missing(row.get(column))]


def test_medians_on_edge_case_data(spark, odd_dir, merged):
    result = profiling.approx_medians(spark, odd_dir)
    assert_scalable_plan(result)
    rows = result.collect()
    assert len(rows) == 97
    for name, n_values, median in rows:
        values = get_non_missing_values(merged, name)
        assert n_values == len(values)
        assert min(values, default=0) <= median <= max(values, default=0)
        assert (
            max(sum(v < median for v in values), sum(v > median for v in values))
            <= 0.501 * n_values + 1
        )


def test_medians_when_input_exceeds_sketch_capacity(spark):
    df = spark.range(N_ROWS, numPartitions=70).selectExpr(
        "id AS rising", f"id * 7919 % {N_ROWS} AS scattered"
    )
    for row in sketches.estimate_medians(df, df.columns).collect():
        assert row.n_values == N_ROWS and abs(row.median - N_ROWS / 2) <= 0.001 * N_ROWS


def test_cardinalities_on_edge_case_data(spark, odd_dir, merged):
    rows = profiling.approx_category_cardinality(spark, odd_dir).collect()
    assert len(rows) == 49
    for name, n_values, estimate in rows:
        values = get_non_missing_values(merged, name)
        assert n_values == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=2)


def test_cardinalities_of_unique_and_all_null_columns(spark):
    df = spark.range(N_ROWS, numPartitions=70).selectExpr(
        "string(id) AS many", "string(NULL) AS none"
    )
    actual = sorted(sketches.estimate_cardinalities(df, df.columns).collect())
    assert actual == [("many", N_ROWS, pytest.approx(N_ROWS, rel=0.05)), ("none", 0, 0)]


def assert_heavy_hitters(reported, counts):
    n_rows = counts.total()
    assert {value for value, count in counts.items() if count >= n_rows / 200} <= {
        row.value for row in reported
    }
    for row in reported:
        assert (
            counts[row.value]
            >= n_rows / 400
            >= abs(row.approx_count - counts[row.value])
        )


def test_heavy_hitters_on_edge_case_data(spark, odd_dir, merged):
    by_column = group_by(
        profiling.approx_frequent_categories(spark, odd_dir).collect(),
        lambda row: row.column_name,
    )
    assert len(by_column) >= 43
    for name, reported in by_column.items():
        assert_heavy_hitters(
            reported,
            Counter("missing" if r.get(name) is None else str(r[name]) for r in merged),
        )


def test_heavy_hitters_on_long_tailed_distribution(spark):
    word_sql = "CASE id % 3 WHEN 0 THEN -int(sqrt(id) / 4) WHEN 1 THEN int(1e6 / (1 + pmod(hash(id), 50000))) ELSE id END"
    df = spark.range(90_000).selectExpr(f"string({word_sql}) AS word")
    reported = sketches.find_heavy_hitters(df, ["word"], 90_000).collect()
    assert len(reported) > 20
    assert_heavy_hitters(reported, Counter(df.toArrow()["word"].to_pylist()))
