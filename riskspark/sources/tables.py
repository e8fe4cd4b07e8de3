"""Resolve and read input tables from Parquet, CSV, this library's sinks or the catalog."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from riskspark import files
from riskspark.functions.csv_text import canonical_name
from riskspark.sinks.csv_table import CsvTable
from riskspark.sinks.stored_table import StoredTable
from riskspark.sources.csv_files import read_csv
from riskspark.workspace import materialize

CSV_FILE_PATTERN = re.compile(r".*\.csv(\.\w+)?", re.IGNORECASE)
TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*){0,2}")


def open_table(spark: SparkSession, source: str) -> DataFrame | None:
    """Read a file, directory or catalog table with canonical column names. Return None if it does not exist."""
    if files.exists(spark, source):
        df = _read_path(spark, source.rstrip("/"))
    elif TABLE_NAME_PATTERN.fullmatch(source) and spark.catalog.tableExists(source):
        df = spark.table(source)
    else:
        return None
    canonical_names = [canonical_name(name) for name in df.columns]
    return df if canonical_names == df.columns else df.toDF(*canonical_names)


def require_table(spark: SparkSession, source: str) -> DataFrame:
    """Read a required input with ``open_table``, raising ``FileNotFoundError`` if it does not exist."""
    df = open_table(spark, source)
    if df is None:
        raise FileNotFoundError(f"the input {source} does not exist")
    return df


def _read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read the table at ``path``. CSV is parsed once and materialized, because jobs read a few columns at a time."""
    csv_table = CsvTable(spark, path)
    stored_table = StoredTable(spark, path)
    if _is_csv_path(spark, path):
        return materialize(
            csv_table.read() if csv_table.exists() else read_csv(spark, [path])
        )
    return stored_table.read() if stored_table.exists() else spark.read.parquet(path)


def _is_csv_path(spark: SparkSession, path: str) -> bool:
    return bool(CSV_FILE_PATTERN.fullmatch(path)) or files.exists(
        spark, f"{path}/*.csv*"
    )
