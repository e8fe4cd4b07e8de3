"""Find exact rank cutoffs in a global ordering without sorting or shuffling the input rows.

Separating the first k rows from the rest only requires the key of row k, which is found by histogram refinement:

1. The first pass counts rows in logarithmic slices of the first key, so its range need not be known in advance.
2. While the slice in which the cumulative count exceeds k is large, another pass subdivides it evenly. Once the
   first key has narrowed to a single value, however many rows share it, the next key is subdivided.
3. The last pass collects the keys in that slice, which has at most ``SMALL_SLICE_ROWS`` rows.

Each pass reads only the key columns, and every pass after the first pushes its range filter down to the scan.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

SLICES_PER_LOG_UNIT = 256
FANOUT_BITS = 13
SMALL_SLICE_ROWS = 1 << FANOUT_BITS
# The grid has about 22,000 slices per stratum, but real keys populate only a small fraction of them.
MAX_GRID_SLICES = 200_000


class _Slice(NamedTuple):
    """A contiguous range of rows within one stratum, described by per-key bounds and a row count."""

    stratum: int
    lows: tuple[int, ...]
    highs: tuple[int, ...]
    n_rows: int

    def holds(self, other: _Slice) -> bool:
        bounds = zip(self.lows, other.lows, self.highs)
        return self.stratum == other.stratum and all(
            low <= key <= high for low, key, high in bounds
        )

    def member_sql(self) -> str:
        predicates = (
            f"key{i} BETWEEN {low}L AND {high}L"
            for i, (low, high) in enumerate(zip(self.lows, self.highs))
        )
        return f"(stratum = {self.stratum}L AND {' AND '.join(predicates)})"

    def finer_slice_sql(self) -> str:
        """Return SQL that splits the first non-constant key into about 2 ** ``FANOUT_BITS`` sub-slices."""
        i, width = next(
            (i, high - low)
            for i, (low, high) in enumerate(zip(self.lows, self.highs))
            if low < high
        )
        return f"shiftright(key{i}, {max(0, width.bit_length() - FANOUT_BITS)})"


@dataclass
class _RankSearch:
    """Search state for one cutoff: the target row is at offset ``skip`` in the slice ``within``."""

    cut_no: int
    skip: int
    slack: float
    within: _Slice | None = None

    @property
    def is_done(self) -> bool:
        return self.skip <= self.slack or self.within.lows == self.within.highs

    def descend(self, slices: Sequence[_Slice]) -> _RankSearch:
        for key_slice in slices:
            if self.skip < key_slice.n_rows:
                self.within = key_slice
                return self
            self.skip -= key_slice.n_rows
        raise RuntimeError("the input changed between two passes over it")


def find_rank_cutoffs(
    df: DataFrame,
    keys: Sequence[Column],
    get_positions: Callable[[int], Sequence[int]],
    stratum: Column | None = None,
    tolerance: float = 0.0,
    few_rows: int = SMALL_SLICE_ROWS,
) -> list[Column]:
    """Return one predicate per cutoff, true for all but the first ``get_positions(n)[i]`` of the n rows in key order.

    The keys must be integers that form a unique composite key; tied rows fall on the same side of a cutoff.
    ``stratum`` is a low-cardinality integer column, such as the label, whose groups are ranked and split
    independently. Rows with a null key or stratum are not counted and fail every predicate. ``tolerance`` lets a
    cutoff fall early by up to that fraction of n, which reduces the number of passes.
    """
    stratum = (lit(0) if stratum is None else stratum).cast("bigint")
    keys = [key.cast("bigint") for key in keys]
    is_rankable = reduce(
        operator.and_, (column.isNotNull() for column in (stratum, *keys))
    )
    keys_df = (
        df.filter(is_rankable)
        .select(stratum, *keys)
        .toDF("stratum", *(f"key{i}" for i in range(len(keys))))
    )

    searches, grid = [], _build_grid_slices(keys_df)
    for stratum_value in sorted({key_slice.stratum for key_slice in grid}):
        slices = [key_slice for key_slice in grid if key_slice.stratum == stratum_value]
        n_rows = sum(key_slice.n_rows for key_slice in slices)
        for cutoff_index, position in enumerate(get_positions(n_rows)):
            if position < n_rows:
                searches.append(
                    _RankSearch(cutoff_index, position, tolerance * n_rows).descend(
                        slices
                    )
                )

    while pending := [search for search in searches if not search.is_done]:
        slices = _refine_slices(
            keys_df, sorted({search.within for search in pending}), few_rows
        )
        for search in pending:
            search.descend(
                [key_slice for key_slice in slices if search.within.holds(key_slice)]
            )

    predicates = [lit(False) for _ in get_positions(0)]
    for search in searches:
        predicates[search.cut_no] |= (
            stratum == search.within.stratum
        ) & _keys_at_or_after(keys, search.within.lows)
    return [is_rankable & predicate for predicate in predicates]


def _build_grid_slices(keys_df: DataFrame) -> list[_Slice]:
    slice_sql = (
        f"floor(signum(key0) * log1p(abs(double(key0))) * {SLICES_PER_LOG_UNIT})"
    )
    slices = _collect_slices(
        _count_by_slice(keys_df, slice_sql).limit(MAX_GRID_SLICES + 1)
    )
    if len(slices) > MAX_GRID_SLICES:
        raise ValueError("too many strata to cut")
    return slices


def _refine_slices(
    keys_df: DataFrame, parents: Sequence[_Slice], few_rows: int
) -> list[_Slice]:
    """Subdivide disjoint slices in a single pass. If all of them are small, return one slice per row."""
    candidates = keys_df.filter(" OR ".join(parent.member_sql() for parent in parents))

    def case_by_parent_sql(values: Iterable[object]) -> str:
        cases = (
            f"WHEN {parent.member_sql()} THEN {value}"
            for parent, value in zip(parents, values)
        )
        return f"CASE {' '.join(cases)} END"

    if all(parent.n_rows <= few_rows for parent in parents):
        return sorted(
            _Slice(row[0], row[1:], row[1:], 1) for row in _collect_tuples(candidates)
        )
    subslice_sql = case_by_parent_sql(parent.finer_slice_sql() for parent in parents)
    return _collect_slices(
        _count_by_slice(
            candidates, case_by_parent_sql(range(len(parents))), subslice_sql
        )
    )


def _count_by_slice(keys_df: DataFrame, *slice_sql: str) -> DataFrame:
    keys = keys_df.columns[1:]
    slice_counts = keys_df.groupBy("stratum", *map(expr, slice_sql)).agg(
        array(*map(F.min, keys)).alias("lows"),
        array(*map(F.max, keys)).alias("highs"),
        count("*").alias("n_rows"),
    )
    return slice_counts.select(*_Slice._fields)


def _collect_tuples(df: DataFrame) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in df.toArrow().columns))


def _collect_slices(slice_counts: DataFrame) -> list[_Slice]:
    """Collect the slices to the driver, sorted in key order."""
    return sorted(
        _Slice(stratum, tuple(lows), tuple(highs), n)
        for stratum, lows, highs, n in _collect_tuples(slice_counts)
    )


def _keys_at_or_after(keys: Sequence[Column], bounds: Sequence[int]) -> Column:
    """Build a lexicographic keys >= bounds predicate, expanded per column so that Parquet can skip row groups."""
    if len(keys) == 1:
        return keys[0] >= bounds[0]
    return (keys[0] > bounds[0]) | (
        (keys[0] == bounds[0]) & _keys_at_or_after(keys[1:], bounds[1:])
    )


def limit_by_key(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest keys. Uses a filter, so even a huge limit stays distributed."""
    if limit < 0:
        raise ValueError("a row limit must not be negative")
    (is_past_limit,) = find_rank_cutoffs(df, [col(key)], lambda n_rows: [limit])
    return df.filter(col(key).isNotNull() & ~is_past_limit)
