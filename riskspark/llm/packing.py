"""Hierarchical multi-length packing of documents into training sequences.

Documents are hash-partitioned into bounded-size pools, which mixes sources and makes the result independent of the
input partitioning. Within each pool, from the longest context size to the shortest:

1. Chunks too long for the next tier are packed into this tier's windows using best-fit decreasing.
2. Gaps are filled with whole chunks from the shorter tiers. A chunk is split only to fill the last few tokens.
3. Windows are grouped into steps of similar attention cost, and each step's windows are load-balanced across ranks.

Every sequence fills its context exactly, except the last one in each pool. Token IDs are never shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskspark.batches import map_groups
from riskspark.llm.arrays import release_memory, resident
from riskspark.llm.frames import select_id_and_text, prepare_join_side
from riskspark.llm.tokenizing import TextEncoder

POOL_BYTES = 4 << 20
ROW_BYTES = 64
SUBPARTITIONS_PER_POOL = 16
IDS_PER_POOL = 1 << 32
MAX_FILLER_CANDIDATES = 64

_CHUNK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
        "doc_tokens": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "context_size": pa.int32(),
        "step_id": pa.int64(),
        "step_rank": pa.int32(),
    }
)


@dataclass(frozen=True)
class ContextTiers:
    """Context sizes and the number of data-parallel ranks.

    In each step, every rank processes as many tokens as the longest context holds, in windows of a single size.
    """

    sizes: tuple[int, ...] = (512, 1024, 2048, 4096)
    n_ranks: int = 8

    def __post_init__(self) -> None:
        if (
            self.n_ranks < 1
            or not self.sizes
            or any(size < 1 or max(self.sizes) % size for size in self.sizes)
        ):
            raise ValueError(
                "there must be a rank, and every context size must divide the longest"
            )

    def windows_per_step(self, size: int) -> int:
        """Return the number of windows of the given size in one training step."""
        return self.n_ranks * (max(self.sizes) // size)


class DocumentChunk(NamedTuple):
    """A span of ``length`` tokens starting at ``start`` in the pool's document ``row``. Chunks sort by length."""

    length: int
    row: int
    start: int

    def cut(self, length: int) -> tuple[DocumentChunk, DocumentChunk]:
        """Split the chunk into its first ``length`` tokens and the remainder."""
        return DocumentChunk(length, self.row, self.start), DocumentChunk(
            self.length - length, self.row, self.start + length
        )


class PackedSequence(NamedTuple):
    """A window's ordered chunks, with its context size, training step and rank."""

    pieces: list[DocumentChunk]
    context_size: int
    step: int
    rank: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: ContextTiers = ContextTiers(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and pack the tokens into sequences. Return one row per document chunk.

    Each chunk has ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and its token
    ``ids`` as little-endian 32-bit integers. It is placed at ``offset`` in ``sequence_id``, which has a
    ``context_size`` and is assigned to ``step_id`` on ``step_rank``. Sequence and step IDs are unique but not
    consecutive.

    A null or empty text is encoded as just ``end_id``, and long texts are split into as many chunks as needed. Every
    row is packed, including duplicates and rows with a null ID. Other columns are ignored, and empty input produces
    no rows.
    """
    pooled_df = _assign_pools(select_id_and_text(docs), pool_bytes)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(
            pool, resident(TextEncoder, tokenizer_broadcast.value), end_id, tiers
        )

    return map_groups(pooled_df, ["pool"], pack, from_arrow_schema(_CHUNK_SCHEMA))


def _assign_pools(docs: DataFrame, pool_bytes: int) -> DataFrame:
    """Assign each row to a ``pool``, with ``copies`` giving the number of input rows it represents.

    Duplicate rows hash to the same key. Where they would skew a pool, they are counted, split into subpartitions and
    spread across pools by salting the key.
    """
    key = xxhash64("doc_id", "text")
    n_bytes = octet_length("text").cast("long") + ROW_BYTES
    subpartition_bytes = pool_bytes / SUBPARTITIONS_PER_POOL
    key_stats_df = docs.groupBy(key.alias("key")).agg(
        F.sum(n_bytes).alias("load"), F.count("*").alias("n_rows")
    )
    is_skewed = (col("n_rows") > 1) & (col("load") > subpartition_bytes)
    total_bytes, n_skewed = key_stats_df.agg(F.sum("load"), count_if(is_skewed)).first()

    def with_pool(df: DataFrame, partition_hash: Column, copies: Column) -> DataFrame:
        pool = pmod(partition_hash, lit(math.ceil((total_bytes or 1) / pool_bytes)))
        return df.select("doc_id", "text", pool.alias("pool"), copies.alias("copies"))

    if not n_skewed:
        return with_pool(docs, key, lit(1))
    skewed_keys_df = prepare_join_side(key_stats_df.where(is_skewed).select("key"))
    unskewed_df, skewed_df = (
        docs.join(skewed_keys_df, key == col("key"), how)
        for how in ("left_anti", "left_semi")
    )
    offset = col("first")
    count = col("count")
    rows_per_subpartition = ceil(subpartition_bytes / n_bytes)
    offsets = sequence(lit(0).cast("long"), count - 1, rows_per_subpartition)
    subpartitions_df = (
        skewed_df.groupBy("doc_id", "text")
        .count()
        .withColumn("first", explode(offsets))
    )
    salted_df = with_pool(
        subpartitions_df,
        xxhash64(key, offset),
        least(rows_per_subpartition, count - offset),
    )
    return with_pool(unskewed_df, key, lit(1)).union(salted_df)


def _pack_pool(
    pool: pa.Table, encoder: TextEncoder, end_id: int, tiers: ContextTiers
) -> pa.Table:
    order = pc.sort_indices(
        pool, [("doc_id", "ascending"), ("text", "ascending")]
    ).to_numpy()
    pool = pool.take(np.repeat(order, pool["copies"].to_numpy()[order]))
    encoded = encoder.encode(pool["text"].combine_chunks())
    release_memory()
    raw_offsets = encoded.offsets.to_numpy()
    token_ids = np.insert(encoded.values.to_numpy(), raw_offsets[1:], end_id).astype(
        "<u4"
    )
    offsets = raw_offsets + np.arange(len(raw_offsets))
    doc_ids = pool["doc_id"].to_pylist()
    lengths = np.diff(offsets).tolist()
    base_id = pool["pool"][0].as_py() * IDS_PER_POOL

    records = []
    for sequence_id, (chunks, size, step, rank) in enumerate(
        plan_sequences(lengths, tiers), base_id
    ):
        offset = 0
        for length, row, start in chunks:
            token_bytes = token_ids[offsets[row] + start :][:length].tobytes()
            placement = (sequence_id, offset, size, base_id + step, rank)
            records.append(
                (doc_ids[row], start, length, token_bytes, lengths[row], *placement)
            )
            offset += length
    return pa.table([list(column) for column in zip(*records)], schema=_CHUNK_SCHEMA)


def plan_sequences(lengths: list[int], tiers: ContextTiers) -> Iterator[PackedSequence]:
    """Pack documents of the given lengths. All sequences are full, except at most one of the shortest context size."""
    sizes = sorted(set(tiers.sizes), reverse=True)
    pending = [DocumentChunk(length, row, 0) for row, length in enumerate(lengths)]
    step = 0
    for size, next_size in zip(sizes, [*sizes[1:], 0]):
        chunks = sorted(part for chunk in pending for part in _split_chunk(chunk, size))
        pending = [chunk for chunk in chunks if chunk.length <= next_size]
        windows = _best_fit_decreasing(chunks[len(pending) :], size)

        # Round up to whole steps if there are enough tokens. Requeue the chunks of windows that cannot be filled.
        windows_per_step = tiers.windows_per_step(size)
        n_fillable = _count_tokens(chunks) / size
        n_step_aligned = math.ceil(len(windows) / windows_per_step) * windows_per_step
        n_windows = (
            min(n_step_aligned, math.floor(n_fillable))
            if next_size
            else math.ceil(n_fillable)
        )
        pending = sorted(
            pending + [chunk for window in windows[n_windows:] for chunk in window]
        )
        windows = windows[:n_windows] + [[] for _ in range(n_windows - len(windows))]
        if windows and not next_size:
            pending, windows[-1] = sorted(pending + windows[-1]), []
        for window in windows:
            _fill_gap(window, size, pending)

        for assignments in _balance_steps(windows, windows_per_step, tiers.n_ranks):
            yield from (
                PackedSequence(window, size, step, rank) for rank, window in assignments
            )
            step += 1


def _count_tokens(chunks: list[DocumentChunk]) -> int:
    return sum(chunk.length for chunk in chunks)


def _attention_cost(window: list[DocumentChunk]) -> int:
    return sum(chunk.length**2 for chunk in window)


def _split_chunk(chunk: DocumentChunk, size: int) -> Iterator[DocumentChunk]:
    while chunk.length > size:
        head, chunk = chunk.cut(size)
        yield head
    yield chunk


def _best_fit_decreasing(
    sorted_chunks: list[DocumentChunk], size: int
) -> list[list[DocumentChunk]]:
    """Bin-pack chunks, given in ascending length order, and return the windows fullest first."""
    windows, gaps = [], []
    for chunk in reversed(sorted_chunks):
        best_fit_index = bisect_left(gaps, (chunk.length, 0))
        gap, window_index = (
            gaps.pop(best_fit_index)
            if best_fit_index < len(gaps)
            else (size, len(windows))
        )
        if window_index == len(windows):
            windows.append([])
        windows[window_index].append(chunk)
        insort(gaps, (gap - chunk.length, window_index))
    return [windows[window_index] for _, window_index in gaps]


def _fill_gap(
    window: list[DocumentChunk], size: int, pending: list[DocumentChunk]
) -> None:
    gap = size - _count_tokens(window)
    while gap and pending:
        chunk = pending.pop(_find_best_filler(gap, pending))
        if chunk.length > gap:
            chunk, remainder = chunk.cut(gap)
            insort(pending, remainder)
        window.append(chunk)
        gap -= chunk.length


def _find_best_filler(gap: int, pending: list[DocumentChunk]) -> int:
    """Return the index of a chunk that fills the gap exactly, either alone or paired with a shorter one.

    Fall back to the longest chunk that fits, or the shortest chunk if none fits.
    """
    longest_fit_index = bisect_right(pending, (gap, math.inf)) - 1
    for index in range(
        longest_fit_index, max(longest_fit_index - MAX_FILLER_CANDIDATES, -1), -1
    ):
        remaining = gap - pending[index].length
        complement_index = bisect_left(pending, (remaining,))
        if remaining == 0 or (
            complement_index < index and pending[complement_index].length == remaining
        ):
            return index
    return max(longest_fit_index, 0)


def _balance_steps(
    windows: list[list[DocumentChunk]], windows_per_step: int, n_ranks: int
) -> Iterator[list[tuple[int, list[DocumentChunk]]]]:
    """Group windows of similar cost into steps, assigning each to the least-loaded rank with spare capacity."""
    sorted_windows = sorted(windows, key=_attention_cost, reverse=True)
    for start in range(0, len(windows), windows_per_step):
        loads, free_slots, assignments = (
            [0] * n_ranks,
            [windows_per_step // n_ranks] * n_ranks,
            [],
        )
        for window in sorted_windows[start : start + windows_per_step]:
            rank = min(
                (rank for rank in range(n_ranks) if free_slots[rank]),
                key=loads.__getitem__,
            )
            loads[rank] += _attention_cost(window)
            free_slots[rank] -= 1
            assignments.append((rank, window))
        yield assignments
