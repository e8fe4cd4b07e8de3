"""Distributed running totals over arbitrarily large groups.

A regular ordered window processes each group in a single task. This module range-partitions the sort column
into slices of roughly equal size instead. Each slice of a group is scanned independently, starting from an
extra offset row that holds the totals of the preceding slices. Slice boundaries only affect load balancing,
never the result, and are computed up front so that a retried task sees the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    asc_nulls_first,
    coalesce,
    col,
    desc,
    desc_nulls_first,
    first,
    get,
    lead,
    lit,
    max_by,
    min_by,
    transform,
    when,
)

from riskspark.functions.sql_text import collection_literal
from riskspark.workspace import get_shuffle_partitions

SLICE = "_slice"
MIN_SLICE_ROWS = 2_000
FULL_SLICE_ROWS = 1_000_000
MAX_SLICES = 16_384
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SlicedOrder:
    """A range partitioning of a non-null sort column, with slice boundaries in ascending order."""

    column: str
    data_type: str
    edges: tuple[Any, ...]

    @classmethod
    def sampled(cls, df: DataFrame, column: str) -> SlicedOrder:
        """Place boundaries at the quantiles of a sample whose size is bounded by ``MAX_SLICES``."""
        values_df = df.select(column)
        data_type = values_df.dtypes[0][1]
        n_rows = values_df.count()
        target_slices = max(
            SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
            n_rows // FULL_SLICE_ROWS,
        )
        n_slices = min(target_slices, n_rows // MIN_SLICE_ROWS, MAX_SLICES)
        if n_slices < 2:
            return cls(column, data_type, ())
        fraction = min(1.0, n_slices * SAMPLES_PER_SLICE / n_rows)
        sample = sorted(row[0] for row in values_df.sample(fraction, seed=0).collect())
        return cls(
            column,
            data_type,
            tuple(dict.fromkeys(sample[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE])),
        )

    @classmethod
    def finest(cls, df: DataFrame, column: str) -> SlicedOrder:
        """Use every value as a boundary, or a sample of about ``MAX_SLICES`` values if there are more."""
        values_df = df.select(column)
        sample = values_df.sample(
            min(1.0, MAX_SLICES / max(values_df.count(), 1)), seed=0
        ).collect()
        return cls(
            column, values_df.dtypes[0][1], tuple(sorted({row[0] for row in sample}))
        )

    @property
    def n_slices(self) -> int:
        return len(self.edges) + 1

    def slice_of(self, value: Column) -> Column:
        """Return the slice index (the number of edges at or below ``value``) using binary search."""
        edges = collection_literal(self.edges, f"array<{self.data_type}>")
        strides = collection_literal(
            [1 << bit for bit in reversed(range(len(self.edges).bit_length()))],
            "array<int>",
        )

        def binary_search(target: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return when(
                    get(edges, index + stride - 1) <= target, index + stride
                ).otherwise(index)

            return aggregate(strides, lit(0), advance)

        # Pass the value as a lambda argument: early in a session, Spark 4.1 can miss a column reference inside a
        # lambda and infer a filter on the wrong side of a join. The coalesce makes the result non-nullable, so
        # joins do not repeat the search for a null check.
        return coalesce(transform(array(value), binary_search)[0], lit(0))

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add a column with each row's slice index."""
        return df.withColumn(SLICE, self.slice_of(col(self.column)))

    def scan(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        count_cols: Sequence[str],
        descending: bool = False,
    ) -> DataFrame:
        """Compute running totals per group. ``df`` must have one row per group and sort column value.

        For each column ``c`` in ``count_cols``, adds ``c_so_far`` (running total including the current row),
        ``c_total`` (group total) and ``c_next`` (the next row's value, null for the last row). The optimizer
        prunes any that are unused.
        """
        sort_fn, first_by = (desc, max_by) if descending else (asc, min_by)
        sliced_df = self.with_slice(df)

        slice_totals_df = sliced_df.groupBy(*group_cols, SLICE).agg(
            *(F.sum(name).alias(name) for name in count_cols),
            *(
                first_by(name, self.column).alias(f"{name}_opening")
                for name in count_cols
            ),
        )
        group_window = Window.partitionBy(*group_cols).orderBy(sort_fn(SLICE))
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        unbounded_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offsets_df = slice_totals_df.select(
            *group_cols,
            SLICE,
            *(F.sum(name).over(preceding_window).alias(name) for name in count_cols),
            *(
                F.sum(name).over(unbounded_window).alias(f"{name}_total")
                for name in count_cols
            ),
            *(
                lead(f"{name}_opening").over(group_window).alias(f"{name}_next")
                for name in count_cols
            ),
        )

        # Offset rows have a null sort column, so they sort first within their slice.
        sort_order = (
            desc_nulls_first(self.column)
            if descending
            else asc_nulls_first(self.column)
        )
        slice_window = Window.partitionBy(*group_cols, SLICE).orderBy(sort_order)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        output_cols = {}
        for name in count_cols:
            output_cols[f"{name}_so_far"] = F.sum(name).over(running_window)
            output_cols[f"{name}_total"] = first(f"{name}_total").over(running_window)
            output_cols[f"{name}_next"] = coalesce(
                lead(name).over(slice_window),
                first(f"{name}_next").over(running_window),
            )
        result_df = sliced_df.unionByName(
            offsets_df, allowMissingColumns=True
        ).withColumns(output_cols)
        return result_df.filter(col(self.column).isNotNull())
