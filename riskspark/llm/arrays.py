"""Executor-side helpers for the corpus operators: size-bounded Arrow batch slicing, and word and n-gram hashing.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return. This matches
``bytes.split`` in Python and ``\\S+`` in Spark.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import lru_cache
from itertools import islice, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskspark.batches import Batches

SLICE_BYTES = 1 << 20
ROWS_PER_BATCH = 1000

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

Made = TypeVar("Made")

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@lru_cache(maxsize=1)
def resident(make: Callable[..., Made], *arguments: Hashable) -> Made:
    """Return ``make(*arguments)``, cached across tasks in this worker process until a different call evicts it."""
    resident.cache_clear()
    release_memory()
    return make(*arguments)


def release_memory() -> None:
    """Release unused Arrow and C allocator memory. Each pool would otherwise stay at its own high-water mark."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Batches:
    """Split batches on row boundaries so each slice holds at most ``max_bytes`` of ``column`` plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1
        slice_starts = np.flatnonzero(
            group_start_mask(sizes_to_offsets(sizes)[:-1] // max_bytes)
        )
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def align_batches_to_groups(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch input sorted by an integer ``key`` so that no group spans two batches."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def rows_to_batches(rows: Iterator[tuple], schema: pa.Schema) -> Batches:
    """Convert tuples to Arrow record batches, buffering at most one batch at a time."""
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first row and wherever any column differs from the previous row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def expand_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment sizes, return each element's segment index and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_offsets(sizes)[segment_ids],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word, and the offsets at which each text's words start. Texts must be non-null."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *raw_texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_words = np.flatnonzero(lengths > 8)
    segment_ids, positions = expand_segments((lengths[long_words] - 1) // 8)
    word_ids = long_words[segment_ids]
    byte_offsets = 8 * (positions + 1)
    tail_chunks = (
        uint64_view[starts[word_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - byte_offsets, 8)]
    )
    np.add.at(
        hashes, word_ids, mix64(mix64(tail_chunks) + byte_offsets.astype(np.uint64))
    )

    return hashes, np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in raw_texts])
    )


def hash_ngrams(word_hashes: np.ndarray, n_words: int) -> np.ndarray:
    """Hash every window of ``n_words`` consecutive words. The caller must skip n-grams that cross a text boundary."""
    n_grams = max(len(word_hashes) - n_words + 1, 0)
    ngram_hashes = np.zeros(n_grams, np.uint64)
    for shift in range(n_words):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += word_hashes[shift : shift + n_grams]
    return mix64(ngram_hashes)


def concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of adjacent offsets, e.g. per-word ids into one list per text."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def lookup_word_ids(
    words: pa.Array,
    lookup_table: pa.Table,
    fallback: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Look up the ids of distinct words in a much larger ``word``/``ids`` table, calling ``fallback`` for misses.

    The hash table is built only from the requested words, and the large table is not copied.
    """
    match_indices = pc.index_in(lookup_table["word"], words)
    hits = match_indices.drop_null().to_numpy()
    misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
    cached_ids = lookup_table["ids"].filter(match_indices.is_valid())
    computed_ids = fallback(words.take(misses))
    return pa.concat_arrays(
        [*cached_ids.cast(computed_ids.type).chunks, computed_ids]
    ).take(np.argsort(np.append(hits, misses)))
