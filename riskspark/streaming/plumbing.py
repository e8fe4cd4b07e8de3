"""Sources, sinks and skew-aware deduplication shared by the streaming jobs.

Each job stores its checkpoint and tables under one ``output_dir`` and resumes from there. Unless a
``trigger_interval`` such as ``"1 minute"`` is given, the job processes all available data and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskspark.batches import Batches, map_batches, ship_package
from riskspark.schema import (
    DELIVERY_ID,
    IDENTITY_TYPES,
    RECEIVED_TIME,
    TRANSACTION_TYPES,
)
from riskspark.sources.export_lines import LINE_SCHEMA
from riskspark.workspace import scratch_scope

BATCH_BYTES_PER_CORE = 128 << 20
ARRIVAL_COLUMN = "arrival"
# Spark's watermark starts at the Unix epoch, so shift event times forward to keep negative ones from counting as late.
EVENT_TIME_OFFSET = 1 << 32


def read_transaction_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream transaction deliveries from Parquet files using the declared schema."""
    return _read_delivery_stream(spark, path, TRANSACTION_TYPES, max_files)


def read_identity_stream(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream identity deliveries from Parquet files using the declared schema."""
    return _read_delivery_stream(spark, path, IDENTITY_TYPES, max_files)


def read_export_line_stream(
    spark: SparkSession, path: str, whole_files: bool = False
) -> DataFrame:
    """Stream export lines from Parquet files.

    Set ``whole_files`` only if no CSV file spans multiple Parquet files; a backlog is then processed in size-limited
    micro-batches. Otherwise each micro-batch reads all available data, to avoid splitting a CSV file across batches.
    """
    options = _batch_limit_options(spark, None) if whole_files else {}
    return (
        spark.readStream.schema(LINE_SCHEMA).options(**options).parquet(_as_glob(path))
    )


def _read_delivery_stream(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    max_files: int | None,
) -> DataFrame:
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in {
            DELIVERY_ID: "bigint",
            RECEIVED_TIME: "bigint",
            **column_types,
        }.items()
    )
    return (
        spark.readStream.schema(schema)
        .options(**_batch_limit_options(spark, max_files))
        .parquet(_as_glob(path))
    )


def _batch_limit_options(spark: SparkSession, max_files: int | None) -> dict[str, int]:
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": max_bytes}
    )


def _as_glob(path: str) -> str:
    """Convert ``path`` to a glob so it can name a single file; file sources only accept directories and globs."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"


def _deduplicate_within_batch(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate each Arrow batch by ``key`` to reduce hot-key skew, as stateful operators lack partial aggregation."""

    def keep_first(batches: Batches) -> Batches:
        return (
            batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])
            for batch in batches
        )

    return map_batches(stream, keep_first, stream.schema)


def deduplicate_deliveries(
    stream: DataFrame, max_delay: int | None = None
) -> DataFrame:
    """Deduplicate by delivery ID. By default the state keeps every ID, so rows and duplicates can be arbitrarily late.

    ``max_delay`` is the maximum number of seconds a row may lag behind the latest ``received_dt``. When it is set, a
    watermark on the added ``arrival`` column evicts older state, and rows that exceed the delay are dropped.
    """
    prededuplicated = _deduplicate_within_batch(stream, DELIVERY_ID)
    if max_delay is None:
        return prededuplicated.dropDuplicates([DELIVERY_ID])
    timestamped = prededuplicated.withColumn(
        ARRIVAL_COLUMN, timestamp_seconds(col(RECEIVED_TIME) + EVENT_TIME_OFFSET)
    )
    return timestamped.withWatermark(
        ARRIVAL_COLUMN, f"{max_delay + 1} seconds"
    ).dropDuplicates([DELIVERY_ID, ARRIVAL_COLUMN])


def start_parquet_sink(
    stream: DataFrame, output_dir: str, table_name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append the stream to a Parquet table. Spark's file sink commits each micro-batch exactly once."""
    return _start_query(
        stream.writeStream.format("parquet").option(
            "path", f"{output_dir}/{table_name}"
        ),
        output_dir,
        trigger_interval,
    )


def start_foreach_batch_sink(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. It must be idempotent, as the last batch may be replayed."""

    def process_and_clean_up(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch, batch_id)

    # Ship the package up front: from inside foreachBatch it would only reach tasks in this stream's own session.
    ship_package(stream.sparkSession)
    return _start_query(
        stream.writeStream.foreachBatch(process_and_clean_up),
        output_dir,
        trigger_interval,
    )


def _start_query(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
