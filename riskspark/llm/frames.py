"""DataFrame helpers for the corpus operators: row keys, scratch tables and size-aware broadcast joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskspark.batches import Batches, ship_package
from riskspark.workspace import (
    BROADCAST_MAX_BYTES,
    materialize,
    create_scratch_dir,
    scratch_scope,
    repartition_small_scan,
)

MAX_ID = 2**63 - 1
NARROW_ROW_BYTES = 64
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return repartition_small_scan(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def configure_text_session(spark: SparkSession) -> None:
    """Ship the package to the executors and lower the Arrow batch size limit, unless the user has set one.

    With Spark's default limit, each task would hold on the order of a hundred megabytes of text off-heap.
    """
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` in small batches, with this package available to ``func`` on the executors."""
    configure_text_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so other columns cannot collide with an operator's own."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def id_rank() -> Column:
    """Return the sort key for document precedence: ``doc_id``, with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_ID))


def text_hash() -> Column:
    """Hash the text to distinguish rows that share an id. With ``id_rank``, it is the join key back to the input."""
    return xxhash64(text_or_empty())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_to_documents(
    docs: DataFrame, annotations: DataFrame, how: str, output_col: str | None = None
) -> DataFrame:
    """Join ``annotations``, keyed by ``id_rank`` and ``text_hash``, to the documents as a single struct column."""
    output_col = output_col or unique_column_name(docs, "facts")
    join_condition = (id_rank() == col(output_col)["id_rank"]) & (
        text_hash() == col(output_col)["text_hash"]
    )
    return docs.join(
        annotations.select(struct(*annotations.columns).alias(output_col)),
        join_condition,
        how,
    )


def prepare_join_side(
    df: DataFrame, row_bytes: Column | int = NARROW_ROW_BYTES
) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it is small enough.

    Otherwise it is shuffled directly from the materialized table, which lets Spark split skewed partitions.
    """
    return broadcast_if_fits(materialize(df), row_bytes)


def broadcast_if_fits(
    df: DataFrame, row_bytes: Column | int = NARROW_ROW_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized table if its estimated size is within ``BROADCAST_MAX_BYTES``."""
    n_bytes = df.agg(F.sum(lit(row_bytes).cast("long"))).first()[0] or 0
    return broadcast(df) if n_bytes <= BROADCAST_MAX_BYTES else df


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest key hashes. A prefilter drops nearly all others during the scan."""
    hash_fraction = shiftrightunsigned(xxhash64(*keys), 1) / lit(float(MAX_ID))
    oversample_fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(hash_fraction <= oversample_fraction)
        .orderBy(hash_fraction, *keys)
        .limit(max_rows)
    )


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate scratch tables it created."""
    output_dir = create_scratch_dir(spark)
    with scratch_scope():
        result = build()
        result.write.mode("append").parquet(output_dir)
    return spark.read.schema(result.schema).parquet(output_dir)
