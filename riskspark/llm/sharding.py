"""Partition a corpus into size-limited shards using extendible hashing.

A document's shard depends on its id and on the sizes of its neighbours in hash order, never on the order or the
partitioning of the input. As the corpus grows, a shard either keeps its documents or splits into child shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from riskspark.llm.directory import ADDRESS_BITS, HashDirectory
from riskspark.llm.frames import unique_column_name, text_hash, text_or_empty
from riskspark.workspace import materialized

SHARD_BYTES = 64 << 20
TEXT_HASH_BITS = 16


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard_id``, ``shard_prefix`` (hash bits), ``shard_bytes`` (total text size) and ``oversized`` to each row.

    No shard exceeds ``max_bytes`` of UTF-8 text unless it cannot be split: a single document or a set of duplicate rows
    over the limit gets its own shard, flagged ``oversized``. Null text counts as zero bytes, a null id is hashed like
    any other, and empty input returns no rows. Existing columns are preserved, but the four above are overwritten.
    """
    sizes = docs.select(
        _shard_address().alias("address"), octet_length(text_or_empty()).alias("load")
    )
    with materialized(sizes) as entries:
        directory = HashDirectory.plan(entries, max_bytes)
    location_col = unique_column_name(docs, "place")
    location = col(location_col)
    shard_columns = {
        "shard_id": location["bucket"],
        "shard_prefix": substring(F.bin(location["bucket"]), 2, ADDRESS_BITS),
        "shard_bytes": location["load"],
        "oversized": location["load"] > max_bytes,
    }
    return (
        directory.locate(docs, _shard_address(), location_col)
        .withColumns(shard_columns)
        .drop(location_col)
    )


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write the result of ``assign_shards`` to a new directory as Parquet partitioned by shard, and read it back."""
    assigned = assign_shards(docs, max_bytes)
    assigned.hint("rebalance", "shard_id").write.partitionBy("shard_id").parquet(
        output_dir, compression="zstd"
    )
    return docs.sparkSession.read.schema(assigned.schema).parquet(output_dir)


def _shard_address() -> Column:
    """Return the id hash suffixed with a few text hash bits, so rows with a heavily duplicated id can still be split."""
    id_hash = shiftrightunsigned(xxhash64("doc_id"), 64 - ADDRESS_BITS + TEXT_HASH_BITS)
    return shiftleft(id_hash, TEXT_HASH_BITS) + shiftrightunsigned(
        text_hash(), 64 - TEXT_HASH_BITS
    )
