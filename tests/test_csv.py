"""Tests for CSV import and export, the loader, and the synthetic data generator."""

import csv
import logging
from math import sqrt
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException

from riskspark.jobs import exports
from riskspark.jobs.loading import read_inputs, write_merged_table
from riskspark.plans import exports as export_queries
from riskspark.schema import TRANSACTION_TYPES
from riskspark.sinks.stored_table import StoredTable
from riskspark.sources.csv_files import read_csv
from riskspark.sources.export_lines import read_export_files
from riskspark.sources.stand_ins import (
    generate_synthetic_identities,
    generate_synthetic_transactions,
)
from riskspark.sources.tables import open_table
from tests.comparing import assert_same_rows, get_physical_plan
from tests.odd_tables import read_records


def write(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_schema_is_inferred_after_parsing_null_tokens(spark, tmp_path):
    path = write(
        tmp_path / "a.csv",
        "Whole,Holed,Empty,id-01,Flag",
        "1,2,,None,True",
        '-3,NA,"n/a", x ,false',
    )
    df = read_csv(spark, [path])
    expected_types = {
        "whole": "bigint",
        "holed": "double",
        "empty": "double",
        "id_01": "string",
        "flag": "boolean",
    }
    assert dict(df.dtypes) == expected_types
    assert df.collect() == [(1, 2.0, None, None, True), (-3, None, None, " x ", False)]


def test_round_trip_preserves_edge_case_strings_and_numbers(spark, tmp_path):
    strings = [
        "two\nlines",
        "return\r",
        "both\r\n",
        '""',
        '","',
        "end\\",
        '\\"',
        " ",
        "\t",
        "#note",
        "\0",
        "﻿",
    ]
    numbers = [0.1 + 0.2, 5e-324, -1.7976931348623157e308, 2e23, -0.0, 1e7]
    rows = list(zip(strings, numbers * 2))
    table = exports.export_csv(
        spark.createDataFrame(rows, "text string, number double"), str(tmp_path)
    )
    assert sorted(table.read().collect()) == sorted(rows)
    assert sorted(open_table(spark, str(tmp_path)).collect()) == sorted(rows)


def test_export_replaces_previous_export(spark, tmp_path):
    (tmp_path / "_notes.txt").write_text("kept")
    for df in (spark.range(50, numPartitions=3), spark.range(7, 9, numPartitions=1)):
        exports.export_csv(df, str(tmp_path))
    with pytest.raises(PySparkException):
        exports.export_csv(
            spark.range(1).selectExpr("string(raise_error('stop')) AS id"),
            str(tmp_path),
        )
    assert sorted(spark.read.csv(str(tmp_path), header=True).collect()) == [
        ("7",),
        ("8",),
    ]
    assert (
        len(list(tmp_path.glob("_replaced/*/*.csv"))) == 3
        and (tmp_path / "_notes.txt").exists()
    )


def test_missing_fields_are_null_padded_and_extra_fields_raise(spark, tmp_path):
    # Synthetic test data; the last line is intentionally malformed.
    lines = ["TransactionID,DeviceInfo,TransactionAmt", '1,"a,b,c,d"', "2,b,7,9.5"]
    assert read_csv(spark, [write(tmp_path / "short.csv", *lines[:2])]).collect() == [
        (1, "a,b,c,d", None)
    ]
    column_types = {
        "transactionid": "bigint",
        "deviceinfo": "string",
        "transactionamt": "double",
    }
    df = read_csv(spark, [write(tmp_path / "long.csv", *lines)], column_types)
    for action in (df.collect, df.count, df.select("deviceinfo").collect):
        with pytest.raises(
            PySparkException, match="more fields than its header: 2,b,7,9.5"
        ):
            action()


def test_loader_joins_downcasts_and_logs_counts(spark, tmp_path, caplog):
    transactions_path = write(
        tmp_path / "t.csv",
        "TransactionID,isFraud,TransactionAmt",
        "300,0,2.5",
        "1,1,",
        "2,0,4",
    )
    identities_path = write(
        tmp_path / "i.csv", "TransactionID,id-01", "300,7", "2,40000", "9,5000000000"
    )
    with caplog.at_level(logging.INFO, "riskspark"):
        merged_df = write_merged_table(
            *read_inputs(spark, transactions_path, identities_path, row_limit=2),
            str(tmp_path / "merged"),
        )
    assert [dtype for _, dtype in merged_df.dtypes] == [
        "tinyint",
        "tinyint",
        "float",
        "int",
    ]
    assert sorted(merged_df.collect()) == [(1, 1, None, None), (2, 0, 4.0, 40_000)]
    expected_logs = [
        "transactions: 2 rows, 3 columns",
        "identities: 3 rows, 2 columns",
        "merged: 2 rows, 4 columns",
    ]
    assert caplog.messages[:3] == expected_logs


def test_transactions_are_required_and_identities_are_optional(spark, tmp_path):
    existing_path = write(tmp_path / "t.csv", "TransactionID", "1")
    missing_path = str(tmp_path / "absent.csv")
    assert read_inputs(spark, existing_path, missing_path)[1] is None
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        read_inputs(spark, missing_path, existing_path)


def test_open_table_reads_catalog_tables(spark):
    spark.range(2).toDF("TransactionID").createOrReplaceTempView("payments")
    assert open_table(spark, "payments").columns == ["transactionid"]
    assert open_table(spark, "no_such_table") is None


def test_line_numbers_are_sequential_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 300)
    configure("spark.sql.files.openCostInBytes", 1)
    lines_by_file = {
        "a b+c/transaction.csv": [f"line {n}" * (n % 3) for n in range(200)],
        "d/identity.csv": ["one", "two"],
    }
    for name, lines in lines_by_file.items():
        write(tmp_path / name, *lines)
    expected = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert sorted(read_export_files(spark, str(tmp_path)).collect()) == expected


def test_ingest_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path, caplog):
    # Synthetic test data; some lines are intentionally malformed.
    write(
        tmp_path / "in/x/transaction.csv",
        "TransactionID,C1",
        "1,2",
        "2,two",
        ",3",
        "4,5,6",
        "",
        "5",
    )
    write(tmp_path / "in/x/identity.csv", "id-01,TransactionID", "0.5,1")
    with caplog.at_level(logging.INFO, "riskspark"):
        for _ in range(2):
            merged_df = exports.ingest_exports(
                read_export_files(spark, str(tmp_path / "in")), str(tmp_path)
            )
    assert sorted(merged_df.select("transactionid", "c1", "id_01").collect()) == [
        (1, 2.0, 0.5),
        (5, None, None),
    ]
    rejected_df = (
        StoredTable(spark, str(tmp_path / "quarantine"))
        .read()
        .select("line_no", "reason", "bad_column")
    )
    assert sorted(rejected_df.collect()) == [
        (3, "bad_number", "c1"),
        (4, "no_id", None),
        (5, "too_many_fields", None),
    ]
    assert "3 lines accepted, 3 rejected" in caplog.messages


def assert_mean(values, expected_mean, stddev):
    assert abs(np.mean(values) - expected_mean) <= 5 * stddev / sqrt(len(values))


def assert_proportion(flags, proportion):
    assert_mean(flags, proportion, sqrt(proportion * (1 - proportion)))


def test_synthetic_transactions_match_expected_distributions(spark):
    df = generate_synthetic_transactions(spark, 20_000, seed=42)
    assert dict(df.dtypes) == TRANSACTION_TYPES and "Exchange" not in get_physical_plan(
        df
    )
    pdf = df.toArrow().to_pandas()
    is_fraud = pdf.isfraud == 1
    assert pdf.transactionid.tolist() == list(range(2_987_001, 3_007_001))
    assert (
        pdf.transactiondt.is_monotonic_increasing
        and pdf.transactiondt.between(86_400, 15_551_999).all()
    )
    assert_proportion(is_fraud, 0.035)
    amounts = pdf.transactionamt / np.where(is_fraud, 1.4, 1)
    assert np.allclose(amounts, amounts.round(2), rtol=1e-12)
    assert_mean(np.log(amounts), 4, 1)
    assert set(pdf.c1 - 8 * is_fraud) == set(pdf.c14) == set(range(50))
    assert pdf.card1.between(1000, 17_999).all()
    assert_proportion(pdf.d7.isna(), 0.4)
    assert_proportion(pdf.m3 == "T", 1 / 3)
    assert_proportion(pdf.v9.isna(), 0.5)
    assert_mean(pdf.v9.dropna() ** 2, 1, sqrt(2))
    correlations = pdf.filter(regex=r"^[cdv]\d").drop(columns="c1").corr().to_numpy()
    assert np.abs(correlations - np.eye(len(correlations))).max() < 5 / sqrt(5000)


def test_synthetic_identities_are_seeded_and_cover_quarter_of_transactions(spark):
    pdf, same_seed_pdf, other_seed_pdf = (
        generate_synthetic_identities(spark, 8000, seed).toArrow().to_pandas()
        for seed in (42, 42, 43)
    )
    assert (
        pdf.equals(same_seed_pdf)
        and not pdf.equals(other_seed_pdf)
        and pdf.transactionid.is_unique
    )
    assert_proportion(np.isin(np.arange(2_987_001, 2_995_001), pdf.transactionid), 0.25)
    assert_mean(pdf.id_05, 0, 1)
    assert_proportion(pdf.id_20.isna(), 0.25)
    assert pdf.deviceinfo.nunique() == 4


def test_synthetic_data_query_results_match_written_files(spark, small_dir, tmp_path):
    transactions_df = export_queries.generate_fixture_transactions(
        spark, small_dir, str(tmp_path)
    )
    identities_df = export_queries.generate_fixture_identity(
        spark, small_dir, str(tmp_path)
    )
    file_contents = (path.read_text() for path in tmp_path.glob("transaction/*.csv"))
    written_rows = [
        row for text in file_contents for row in csv.DictReader(text.splitlines())
    ]
    assert list(written_rows[0]) == list(TRANSACTION_TYPES)
    assert len(written_rows) == len(read_records(small_dir, "train_transaction"))
    amounts = {
        int(row["transactionid"]): float(row["transactionamt"]) for row in written_rows
    }
    assert amounts == dict(
        transactions_df.select("transactionid", "transactionamt").collect()
    )
    assert_same_rows(
        open_table(spark, str(tmp_path / "identity")).collect(), identities_df.collect()
    )
