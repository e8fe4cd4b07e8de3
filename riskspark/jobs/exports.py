"""Jobs for ingesting raw CSV exports into a typed table and exporting tables as CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, regexp_replace

from riskspark.functions.missing import replace_nan_with_null
from riskspark.operators.joins import left_join
from riskspark.schema import ID
from riskspark.sinks.csv_table import CsvTable
from riskspark.sinks.stored_table import overwrite_table
from riskspark.sources.export_lines import (
    FILE_NAME,
    get_accepted_rows,
    validate_lines,
    get_rejected_lines,
)
from riskspark.sources.stand_ins import (
    generate_synthetic_identities,
    generate_synthetic_transactions,
)
from riskspark.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)


def ingest_exports(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse the lines once, quarantine invalid ones and join transactions to identities within each export folder.

    Overwrites ``merged`` and ``quarantine`` in ``output_dir``, so reruns are idempotent. Returns ``merged``.
    """
    validated = materialize(validate_lines(lines))

    def get_rows_with_folder(file_type: str) -> DataFrame:
        folder = regexp_replace(FILE_NAME, r"/?[^/]*\z", "")
        return (
            get_accepted_rows(validated, file_type)
            .withColumn(FILE_NAME, folder)
            .withColumnRenamed(FILE_NAME, "folder")
        )

    joined = left_join(
        get_rows_with_folder("transaction"),
        get_rows_with_folder("identity"),
        ["folder", ID],
    )
    merged, _, counts = run_concurrently(
        lines.sparkSession,
        [
            lambda: overwrite_table(joined, f"{output_dir}/merged"),
            lambda: quarantine(validated, output_dir),
            lambda: validated.agg(
                count_if(col("reason").isNull()), count("reason")
            ).first(),
        ],
    )
    log.info("%d lines accepted, %d rejected", *counts)
    return merged


def quarantine(validated: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the ``quarantine`` table with the rejected lines and return it."""
    return overwrite_table(get_rejected_lines(validated), f"{output_dir}/quarantine")


def export_csv(df: DataFrame, path: str) -> CsvTable:
    """Overwrite the CSV files in ``path`` with ``df``, writing missing values as empty fields."""
    table = CsvTable(df.sparkSession, path)
    table.replace(replace_nan_with_null(df))
    return table


def write_synthetic_transactions(
    spark: SparkSession, n_rows: int, seed: int, output_dir: str
) -> DataFrame:
    """Generate synthetic transactions, write them as CSV to ``output_dir/transaction`` and return them."""
    transactions = generate_synthetic_transactions(spark, n_rows, seed)
    CsvTable(spark, f"{output_dir}/transaction").replace(transactions)
    return transactions


def write_synthetic_identities(
    spark: SparkSession, n_transactions: int, seed: int, output_dir: str
) -> DataFrame:
    """Generate identities for the synthetic transactions, write them as CSV to ``output_dir/identity`` and return them."""
    identities = generate_synthetic_identities(spark, n_transactions, seed)
    CsvTable(spark, f"{output_dir}/identity").replace(identities)
    return identities
