"""Exact ROC-AUC for many score columns at once, such as all features or all boosting rounds.

Unpivoting the scores would produce hundreds of rows per transaction. Instead, each task sorts its chunk of each
column, counts duplicate scores, and range-partitions the sorted run into slices at edges shared by all tasks. The
runs are shuffled once, as arrays, and the concordant fraud/legitimate pairs are counted per column and slice.
Cross-slice pairs are derived from the slice totals. The edges only affect load balancing, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from riskspark.batches import Batches, chunks, map_batches, map_groups
from riskspark.operators.cells import COLUMN_NO
from riskspark.operators.ranking import (
    N_FRAUD,
    N_LEGIT,
    group_size_aggs,
    pair_fraction_agg,
)
from riskspark.schema import LABEL
from riskspark.workspace import BROADCAST_MAX_BYTES

SLICE_ROWS = 250_000
SAMPLES_PER_SLICE = 32
MAX_EDGES = BROADCAST_MAX_BYTES // 8
MAX_SLICES = 1 << 17
SORTED_RUN_SCHEMA = f"{COLUMN_NO} int, slice_no bigint, {LABEL} bigint, scores array<double>, counts array<int>"
SLICE_SCHEMA = f"{COLUMN_NO} int, slice_no bigint, {N_FRAUD} bigint, {N_LEGIT} bigint, pairs_won double"

ScoreColumnsFn = Callable[[pa.RecordBatch], Iterable[np.ndarray]]


def compute_auc_per_column(
    df: DataFrame,
    n_rows: int,
    score_fn: ScoreColumnsFn,
    n_columns: int,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return ``column_no``, ``n_rows``, ``n_fraud`` and ``roc_auc`` for each non-empty score column.

    ``score_fn`` yields ``n_columns`` arrays for each batch of ``df``, with NaN for missing scores. Unlabelled
    rows are ignored. ``n_rows`` may be an estimate, as it only determines the number of slices.
    """
    labelled_df = df.filter(col(LABEL).isin(0, 1))
    n_slices = min(
        math.ceil(n_rows / slice_rows), MAX_SLICES, MAX_EDGES // max(n_columns, 1)
    )
    edges = {}
    if n_slices > 1:
        sample_df = labelled_df.sample(
            min(1.0, n_slices * SAMPLES_PER_SLICE / n_rows), seed=0
        )
        edges = _compute_quantile_edges(
            _build_sorted_runs(sample_df, score_fn, {}), n_slices
        )

    slices_df = map_groups(
        _build_sorted_runs(labelled_df, score_fn, edges),
        [COLUMN_NO, "slice_no"],
        _count_concordant_pairs,
        SLICE_SCHEMA,
    )
    n_fraud_above = F.sum(N_FRAUD).over(
        Window.partitionBy(COLUMN_NO).orderBy(desc("slice_no"))
    ) - col(N_FRAUD)
    return (
        slices_df.withColumn(
            "pairs_won", col("pairs_won") + n_fraud_above.cast("double") * col(N_LEGIT)
        )
        .groupBy(COLUMN_NO)
        .agg(*group_size_aggs(), pair_fraction_agg(col("pairs_won")).alias("roc_auc"))
    )


def collect_column_aucs(
    df: DataFrame, n_rows: int, score_fn: ScoreColumnsFn, n_columns: int
) -> list[float | None]:
    """Collect the ROC-AUCs from ``compute_auc_per_column`` in column order, with None where a class is absent."""
    auc_by_column = dict(
        compute_auc_per_column(df, n_rows, score_fn, n_columns)
        .select(COLUMN_NO, "roc_auc")
        .collect()
    )
    return [auc_by_column.get(column_no) for column_no in range(n_columns)]


def _build_sorted_runs(
    df: DataFrame, score_fn: ScoreColumnsFn, edges: Mapping[int, np.ndarray]
) -> DataFrame:
    """Return the sorted distinct scores and their counts per chunk, column, slice and class."""

    def sort_and_split(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            labels = chunk[LABEL].to_numpy()
            for column_no, scores in enumerate(score_fn(chunk)):
                for label in (0, 1):
                    class_scores = scores.compress(
                        (labels == label) & ~np.isnan(scores)
                    )
                    yield _split_run_at_edges(
                        column_no, label, class_scores, edges.get(column_no, ())
                    )

    return map_batches(df, sort_and_split, SORTED_RUN_SCHEMA)


def _split_run_at_edges(
    column_no: int, label: int, scores: np.ndarray, edges: Iterable[float]
) -> pa.RecordBatch:
    distinct_scores, counts = np.unique(scores.astype(np.float64), return_counts=True)
    bounds = np.concatenate(
        ([0], distinct_scores.searchsorted(edges), [len(distinct_scores)])
    ).astype(np.int32)
    non_empty_slices = np.flatnonzero(np.diff(bounds))
    offsets = np.append(bounds[non_empty_slices], bounds[-1])
    return pa.record_batch(
        {
            COLUMN_NO: np.full(len(non_empty_slices), column_no, np.int32),
            "slice_no": non_empty_slices,
            LABEL: np.full(len(non_empty_slices), label),
            "scores": pa.ListArray.from_arrays(offsets, distinct_scores),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )


def _flatten_runs(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs into flat arrays of scores and counts."""
    return pc.list_flatten(runs["scores"]).to_numpy(), pc.list_flatten(
        runs["counts"]
    ).to_numpy().astype(np.int64)


def _compute_quantile_edges(
    sampled_runs_df: DataFrame, n_slices: int
) -> dict[int, np.ndarray]:
    """Return up to ``n_slices - 1`` evenly spaced quantiles of each column's distinct sampled scores."""

    def compute_column_edges(runs: pa.Table) -> pa.Table:
        distinct_scores = np.unique(_flatten_runs(runs)[0])
        quantiles = distinct_scores[
            np.unique(np.arange(1, n_slices) * len(distinct_scores) // n_slices)
        ]
        return (
            runs.select([COLUMN_NO])
            .slice(0, 1)
            .append_column("edges", pa.array([quantiles]))
        )

    edges_table = map_groups(
        sampled_runs_df,
        [COLUMN_NO],
        compute_column_edges,
        f"{COLUMN_NO} int, edges array<double>",
    ).toArrow()
    return {
        column_no.as_py(): edges.values.to_numpy()
        for column_no, edges in zip(edges_table[COLUMN_NO], edges_table["edges"])
    }


def _count_concordant_pairs(runs: pa.Table) -> pa.Table:
    """Return one slice's class totals and its number of pairs where the fraud scores higher. Ties count as half."""
    (legit_scores, legit_counts), (fraud_scores, fraud_counts) = (
        _flatten_runs(runs.filter(pc.equal(runs[LABEL], k))) for k in (0, 1)
    )
    order = np.argsort(fraud_scores)
    sorted_fraud_scores = fraud_scores[order]
    cum_fraud = np.append(0, np.cumsum(fraud_counts[order]))
    n_discordant = (
        sum(
            cum_fraud[sorted_fraud_scores.searchsorted(legit_scores, side)]
            for side in ("left", "right")
        )
        / 2
    )
    totals = {
        N_FRAUD: fraud_counts.sum(),
        N_LEGIT: legit_counts.sum(),
        "pairs_won": np.sum(legit_counts * (fraud_counts.sum() - n_discordant)),
    }
    keys = {name: runs[name].slice(0, 1) for name in (COLUMN_NO, "slice_no")}
    return pa.table(keys | {name: [total] for name, total in totals.items()})
