"""CSV ingestion, validation and export, plus synthetic fixture generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskspark.functions.csv_text import MISSING_TOKENS
from riskspark.functions.packing import pack_column_families
from riskspark.jobs import exports
from riskspark.operators.joins import join_identities
from riskspark.operators.splits import SEED
from riskspark.plans import sql_parts as sql
from riskspark.schema import ID, IDENTITY_TYPES, TRANSACTION_TYPES
from riskspark.sources.data_folder import DataFolder
from riskspark.sources.export_lines import validate_lines, infer_types
from riskspark.workspace import (
    run_concurrently,
    new_shared_path,
    repartition_small_scan,
)

EXPORT_FIELDS_SQL = rf"""
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM export_line WHERE line_text <> ''),
headers AS (
    SELECT file_name, replace(split_part(file_name, '/', 2), '.csv', '') AS file_kind,
           list_transform(fields, lambda name: replace(lower(name), 'id-', 'id_')) AS header
    FROM split_lines WHERE line_no = 1),
fields AS (
    SELECT * EXCLUDE (raw), if(raw IN {MISSING_TOKENS}, NULL, raw) AS value,
           regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number,
           if(regexp_full_match(value, '[+-]?\d+'), try_cast(value AS BIGINT), NULL) AS whole
    FROM (SELECT file_name, file_kind, line_no, line_text, len(fields) > len(header) AS is_too_long,
                 generate_subscripts(header, 1) AS position, unnest(header) AS column_name,
                 unnest(fields[:len(header)]) AS raw
          FROM split_lines JOIN headers USING (file_name) WHERE line_no > 1)),
checked AS (
    SELECT file_name, file_kind, line_no, line_text,
           first(column_name ORDER BY position) FILTER (NOT is_too_long AND value IS NOT NULL AND CASE
               WHEN column_name = 'isfraud' THEN whole IS NULL OR whole NOT BETWEEN -128 AND 127
               WHEN column_name IN ('transactionid', 'transactiondt', 'card1') THEN whole IS NULL
               ELSE column_name IN {tuple(sql.NUMERIC_COLUMNS)} AND NOT is_number END) AS bad_column,
           map(list(column_name), list(value)) AS cells,
           CASE WHEN any_value(is_too_long) THEN 'too_many_fields' WHEN bad_column IS NOT NULL THEN 'bad_number'
                WHEN cells['transactionid'] IS NULL THEN 'no_id' END AS reason
    FROM fields GROUP BY file_name, file_kind, line_no, line_text)"""


def _load_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        DataFolder(spark, data_dir).table("export_line"), "file_name", "line_no"
    )


def ingest_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV exports into a typed table of transactions joined with identities, quarantining invalid lines."""
    return pack_column_families(
        exports.ingest_exports(
            _load_export_lines(spark, data_dir),
            output_dir or new_shared_path(spark, "ingest"),
        )
    )


def _cast_fields_sql(column_types: dict[str, str]) -> str:
    return ", ".join(
        f"try_cast(cells['{name}'] AS {dtype}) AS {name}"
        for name, dtype in column_types.items()
    )


INGESTED_EXPORTS_SQL = f"""
WITH {EXPORT_FIELDS_SQL},
accepted AS (SELECT split_part(file_name, '/', 1) AS folder, * FROM checked WHERE reason IS NULL)
SELECT folder, {sql.pack_stored_columns(sql.MERGED_TYPES)}
FROM (SELECT folder, {_cast_fields_sql(TRANSACTION_TYPES)} FROM accepted WHERE file_kind = 'transaction')
LEFT JOIN (SELECT folder, {_cast_fields_sql(IDENTITY_TYPES)} FROM accepted WHERE file_kind = 'identity')
USING (folder, transactionid)"""


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the export lines that fail validation, along with the rejection reason."""
    return exports.quarantine(
        validate_lines(_load_export_lines(spark, data_dir)),
        output_dir or new_shared_path(spark, "validate"),
    )


REJECTED_LINES_SQL = f"""
WITH {EXPORT_FIELDS_SQL}
SELECT file_name, line_no, reason, bad_column, line_text FROM checked WHERE reason IS NOT NULL"""


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from the raw text of all CSV exports."""
    return infer_types(_load_export_lines(spark, data_dir))


INFERRED_TYPES_SQL = f"""
WITH {EXPORT_FIELDS_SQL}
SELECT file_kind, column_name, count(value) AS n_values, count(line_no) - count(value) AS n_missing,
       count(*) FILTER (NOT is_number) AS n_not_numbers,
       CASE WHEN n_not_numbers > 0 THEN 'string'
            WHEN n_values > 0 AND n_missing = 0 AND count(whole) = n_values THEN 'bigint'
            ELSE 'double' END AS inferred_type
FROM (SELECT DISTINCT file_kind, unnest(header) AS column_name FROM headers)
LEFT JOIN (FROM fields WHERE NOT is_too_long) USING (file_kind, column_name)
GROUP BY file_kind, column_name"""


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export transactions and identities as CSV, then read them back and join them."""
    data, output_dir = DataFolder(spark, data_dir), output_dir or new_shared_path(
        spark, "export"
    )

    def round_trip(file_kind: str) -> DataFrame:
        return exports.export_csv(
            repartition_small_scan(data.table(f"train_{file_kind}"), ID),
            f"{output_dir}/{file_kind}",
        ).read()

    transactions, identities = run_concurrently(
        spark, [lambda: round_trip("transaction"), lambda: round_trip("identity")]
    )
    return pack_column_families(
        join_identities(transactions, identities, unique_ids=True)
    )


def _round_trip_column_sql(name: str) -> str:
    if sql.MERGED_TYPES[name] == "string":
        return f"if({name} IN {MISSING_TOKENS}, NULL, {name})"
    return sql.known(name) if sql.MERGED_TYPES[name] == "double" else name


ROUND_TRIP_SQL = f"WITH {sql.HISTORY_CTE} SELECT {sql.packed(sql.MERGED_TYPES, _round_trip_column_sql)} FROM history"


def generate_fixture_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write synthetic transactions with the same row count as the history."""
    n_rows = DataFolder(spark, data_dir).transactions.count()
    output_dir = output_dir or new_shared_path(spark, "stand-in")
    return pack_column_families(
        exports.write_synthetic_transactions(spark, n_rows, SEED, output_dir)
    )


def generate_fixture_identity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the synthetic identity records that match the synthetic transactions."""
    n_rows = DataFolder(spark, data_dir).transactions.count()
    return exports.write_synthetic_identities(
        spark, n_rows, SEED, output_dir or new_shared_path(spark, "stand-in")
    )
