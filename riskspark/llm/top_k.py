"""Exact top-k search by inner product, using the no-random-access (NRA) algorithm of Fagin, Lotem and Naor.

Candidates are hash-partitioned into shards and queries into blocks, and each (block, shard) pair runs in a task of
bounded size. Within a task, each dimension is a list sorted by value. The lists are only scanned sequentially: from the
top for positive weights and from the bottom for negative ones, for all queries in the block at once. An unread value
lies between the two cursors, which gives every candidate a lower and an upper bound. A query terminates once no upper
bound outside its top k reaches its k-th lower bound, and exact scores are then computed for its top k only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from riskspark.batches import ship_package
from riskspark.llm.arrays import expand_segments
from riskspark.workspace import materialize

SHARD_ROWS = 8192
BLOCK_ROWS = 4096
QUERIES_PER_STEP = 128
# Fraction of each list scanned at each checkpoint. Extreme values are read first, as they tighten the bounds most.
CHECKPOINT_FRACTIONS = (0.5, 0.75, 0.875, 0.95, 0.99, 1.0)
MAX_EXACT_DOUBLE_INT = 2**53


def quantise(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    all_finite = forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < lit(math.inf))
    )
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` top candidates per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id.
    Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded. A duplicate candidate
    is ranked once per occurrence. Duplicate queries are deduplicated, and distinct queries with the same id share
    one ranking. An empty input returns no rows, and a score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _filter_valid_vectors(queries).distinct()
    candidates, n_candidates = _drop_excess_duplicates(
        _filter_valid_vectors(candidates), k
    )
    n_blocks = max(math.ceil(queries.count() / block_rows), 1)
    n_shards = max(math.ceil(n_candidates / shard_rows), 1)

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        bucketed_df = df.withColumn(
            bucket_col, pmod(F.hash("vec_id", "vector"), lit(n_buckets))
        )
        return bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    ship_package(queries.sparkSession)
    blocks = bucket_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("block", "shard")
    shards = bucket_and_replicate(
        candidates, "shard", n_shards, "block", n_blocks
    ).groupBy("block", "shard")
    shard_top_k_df = blocks.cogroup(shards).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _drop_excess_duplicates(df: DataFrame, k: int) -> tuple[DataFrame, int]:
    """Keep at most ``k`` copies of each row, and return the result with its row count.

    Further copies can never rank in the top k, and would all hash to the same shard.
    """
    n_rows, max_rows_per_id = (
        df.groupBy("vec_id").count().agg(F.sum("count"), F.max("count")).first()
    )
    if not n_rows or max_rows_per_id <= k:
        return df, n_rows or 0
    copies = array_repeat("vector", least("count", lit(k)).cast("int"))
    capped_df = (
        df.groupBy("vec_id", "vector")
        .count()
        .select("vec_id", explode(copies).alias("vector"))
    )
    materialized_df = materialize(capped_df)
    return materialized_df, materialized_df.count()


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    results = {"query_id": [], "vec_id": [], "score": []}
    if block.num_rows and shard.num_rows:
        shard = shard.sort_by("vec_id")
        query_ids = block["vec_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        weights, vectors = _to_aligned_matrices(block["vector"], shard["vector"])
        iter_bounds = partial(read_lists, *build_sorted_lists(vectors))
        for start in range(0, len(weights), QUERIES_PER_STEP):
            step_ids = query_ids[start : start + QUERIES_PER_STEP]
            step_weights = weights[start : start + QUERIES_PER_STEP]
            excluded = (step_ids[:, None] == vec_ids) & skip_own_id
            for query_idx, candidate_idx in run_threshold_algorithm(
                step_weights, iter_bounds(), excluded, k
            ):
                results["query_id"] += step_ids[query_idx].tolist()
                results["vec_id"] += vec_ids[candidate_idx].tolist()
                results["score"] += map(
                    int, (step_weights[query_idx] * vectors[candidate_idx]).sum(axis=1)
                )
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in results.items()}
    )


def _to_aligned_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Return matrices zero-padded to equal width, as doubles if every bound fits exactly, else as Python integers."""
    list_arrays = [column.combine_chunks() for column in columns]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    width = max(int(sizes.max()) for sizes in lengths) or 1
    matrices = [np.zeros((len(vectors), width), np.int64) for vectors in list_arrays]
    for matrix, vectors, sizes in zip(matrices, list_arrays, lengths):
        matrix[expand_segments(sizes)] = vectors.flatten().to_numpy()
    max_magnitude = (
        4
        * width
        * math.prod(
            max(int(matrix.max()), -int(matrix.min()), 1) for matrix in matrices
        )
    )
    fits_in_double = max_magnitude * max(map(len, matrices)) < MAX_EXACT_DOUBLE_INT
    return [
        matrix.astype(np.float64 if fits_in_double else object) for matrix in matrices
    ]


def build_sorted_lists(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each dimension in ascending order, and return the candidate indices and the sorted values."""
    owners = np.argsort(vectors, axis=0)
    return owners, np.take_along_axis(vectors, owners, axis=0)


def read_lists(
    owners: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Scan the lists inwards from both ends, yielding each component's lower and upper bound at every checkpoint."""
    n_rows, depth = len(values), 0
    seen = np.zeros(values.shape, bool)
    seen_values = np.zeros_like(values)
    for fraction in CHECKPOINT_FRACTIONS:
        next_depth = math.ceil(fraction * n_rows / 2)
        for span in (
            slice(depth, next_depth),
            slice(n_rows - next_depth, n_rows - depth),
        ):
            np.put_along_axis(seen_values, owners[span], values[span], axis=0)
            np.put_along_axis(seen, owners[span], True, axis=0)
        depth = next_depth
        yield np.where(seen, seen_values, values[depth - 1]), np.where(
            seen, seen_values, values[n_rows - depth]
        )


def run_threshold_algorithm(
    weights: np.ndarray,
    component_bounds: Iterator[tuple[np.ndarray, np.ndarray]],
    excluded: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the top-k (query, candidate) indices of the queries that finish at each checkpoint, until all are done.

    Each bound is scaled and then reduced by the candidate's index, which breaks all ties in favour of the lower index.
    """
    n_rows = excluded.shape[1]
    queries = np.arange(len(weights))
    candidates = np.arange(n_rows)
    pruned = excluded
    for min_values, max_values in component_bounds:
        pos_weights = np.maximum(weights[queries], 0) * n_rows
        neg_weights = np.minimum(weights[queries], 0) * n_rows
        min_values = min_values[candidates].T
        max_values = max_values[candidates].T
        lower = pos_weights @ min_values + neg_weights @ max_values - candidates
        upper = pos_weights @ max_values + neg_weights @ min_values - candidates
        lower[pruned] = -math.inf
        kth = max(len(candidates) - k, 0)
        pruned = pruned | (upper < np.partition(lower, kth, axis=1)[:, kth, None])

        done = (~pruned).sum(axis=1) <= k
        query_idx, candidate_idx = np.nonzero(~pruned[done])
        yield queries[done][query_idx], candidates[candidate_idx]
        if done.all():
            return
        is_active = ~pruned[~done].all(axis=0)
        queries = queries[~done]
        candidates = candidates[is_active]
        pruned = pruned[~done][:, is_active]
