"""Range partitioning on an integer key, so that a batch only touches the partitions containing its keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr

from riskspark.functions.features import period_sql
from riskspark.workspace import broadcast_if_small, materialize

KEY_RANGE = "key_range"
ROWS_PER_RANGE = 1_000_000
MAX_RANGE_WIDTH = 1 << 62


def compute_range_width(
    df: DataFrame, key: str, range_rows: int = ROWS_PER_RANGE
) -> int:
    """Compute the width of a key range that holds ``range_rows`` rows on average."""
    n_rows, min_key, max_key = df.agg(count(key), F.min(key), F.max(key)).first()
    return (
        min(range_rows * max((max_key - min_key + 1) // n_rows, 1), MAX_RANGE_WIDTH)
        if n_rows
        else range_rows
    )


def key_range_expr(key: str, width: int) -> Column:
    """Return the index of the range containing a row's key."""
    return expr(period_sql(key, width))


def collect_key_ranges(df: DataFrame, key: str, width: int) -> set[int]:
    """Collect the distinct key ranges in ``df``. The result has one entry per table partition, not per row."""
    return set(df.agg(collect_set(key_range_expr(key, width))).first()[0])


def repartition_by_key_range(df: DataFrame, key: str, width: int) -> DataFrame:
    """Add ``key_range`` and rebalance on it, so that each range is written as a few large files."""
    return df.withColumn(KEY_RANGE, key_range_expr(key, width)).hint(
        "rebalance", KEY_RANGE
    )


def semi_join_on_key(df: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``batch``. Avoids shuffling ``df`` unless the batch is large."""
    return df.join(broadcast_if_small(batch.select(key).distinct()), key, "semi")


@dataclass(frozen=True)
class RangePartitionedTable:
    """A static lookup table that a stream queries in every micro-batch."""

    rows: DataFrame
    key: str
    width: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, range_rows: int = ROWS_PER_RANGE
    ) -> RangePartitionedTable:
        """Materialize a copy of ``df`` partitioned by key range."""
        width = compute_range_width(df, key, range_rows)
        return cls(
            materialize(repartition_by_key_range(df, key, width), [KEY_RANGE]),
            key,
            width,
        )

    def look_up(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose key appears in ``batch``, using partition pruning to skip other ranges."""
        pruned = self.rows.filter(
            col(KEY_RANGE).isin(collect_key_ranges(batch, self.key, self.width))
        )
        return semi_join_on_key(pruned.drop(KEY_RANGE), batch, self.key)
