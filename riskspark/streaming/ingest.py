"""Incremental ingestion of CSV exports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from riskspark.operators.joins import left_join
from riskspark.sinks.stored_table import StoredTable
from riskspark.sources.export_lines import (
    DECLARED_TYPES,
    FILE_NAME,
    get_accepted_rows,
    validate_lines,
    compute_file_counts,
    get_rejected_lines,
)
from riskspark.streaming.plumbing import start_foreach_batch_sink
from riskspark.workspace import run_concurrently, materialized, repartition_small_scan


def open_file_counts_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Open the table that holds one row of counts per loaded file."""
    return StoredTable(spark, f"{output_dir}/files")


def start_ingest(
    lines: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Ingest a stream of export lines. Each file must arrive within a single micro-batch. See ``load_files``."""
    return start_foreach_batch_sink(
        lines, partial(load_files, output_dir), output_dir, trigger_interval
    )


def load_files(output_dir: str, lines: DataFrame, batch_id: int) -> None:
    """Append valid lines to the ``transaction`` and ``identity`` tables, and invalid lines to ``quarantine``.

    The file counts are written last and mark a file as loaded, so redelivered files are skipped. A batch that is
    replayed after an interruption writes only to the tables it had not yet committed to.
    """
    spark = lines.sparkSession
    file_counts_table = open_file_counts_table(spark, output_dir)
    lines = repartition_small_scan(lines, FILE_NAME, "line_no")
    if file_counts_table.exists():
        loaded_files = file_counts_table.read().select(
            FILE_NAME, lit(True).alias("is_loaded")
        )
        lines = (
            left_join(lines, loaded_files, [FILE_NAME])
            .filter(col("is_loaded").isNull())
            .drop("is_loaded")
        )
    with materialized(validate_lines(lines)) as validated:
        rows_by_table = {
            kind: get_accepted_rows(validated, kind) for kind in DECLARED_TYPES
        }
        rows_by_table["quarantine"] = get_rejected_lines(validated)
        tables = {
            name: StoredTable(spark, f"{output_dir}/{name}") for name in rows_by_table
        }
        run_concurrently(
            spark,
            [
                partial(tables[name].append, rows, batch_id)
                for name, rows in rows_by_table.items()
            ],
        )
        file_counts_table.append(compute_file_counts(validated), batch_id)
