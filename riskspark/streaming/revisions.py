"""Incremental aggregation with retractions, for deliveries that revise earlier ones.

Spark's streaming aggregations cannot retract rows, so a keyed table stores each transaction's current contribution.
When a batch changes it, the old contribution is applied to the totals with sign -1 and the new one with sign +1.
Each batch reads only the ID ranges that contain its transactions and appends only the rows that changed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from riskspark.schema import ID
from riskspark.sinks.keyed_table import MAX_PENDING_BATCHES, KeyedTable
from riskspark.sinks.stored_table import StoredTable
from riskspark.workspace import materialized

SIGN_COLUMN = "sign"
REVISION_BATCH_COLUMN = "revised_in"


class Fact(NamedTuple):
    """A per-transaction fact, defined as the non-null ``value`` struct with the highest ``rank``."""

    value: Column
    rank: Column

    def claim(self) -> Column:
        """Return a ``(rank, value)`` struct, null if ``value`` is null, so that ``max`` selects the highest-ranked value."""
        return when(
            self.value.isNotNull(),
            struct(self.rank.alias("rank"), self.value.alias("value")),
        )


class FactStore:
    """State table that holds the current facts for each transaction."""

    def __init__(
        self, spark: SparkSession, path: str, facts: Mapping[str, Fact]
    ) -> None:
        self.table = KeyedTable(spark, path, key=ID, version=REVISION_BATCH_COLUMN)
        self.facts = facts

    @contextmanager
    def revise(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield a changelog of ``transactionid``, ``sign`` and one struct per fact for the transactions the batch changes.

        The state table is updated only after the ``with`` block has persisted the changes, so an interruption loses no data.
        """
        fact_names = list(self.facts)
        candidates = batch.select(
            ID, *(fact.claim().alias(name) for name, fact in self.facts.items())
        )
        rows = candidates.withColumn(REVISION_BATCH_COLUMN, lit(None).cast("bigint"))
        if self.table.exists():
            rows = rows.unionByName(self.table.look_up(batch))
        is_stored = col(REVISION_BATCH_COLUMN).isNotNull()
        old_facts = struct(
            *(F.max(when(is_stored, col(name))).alias(name) for name in fact_names)
        )
        new_facts = struct(*(F.max(name).alias(name) for name in fact_names))
        old_and_new = rows.groupBy(ID).agg(
            when(bool_or(is_stored), old_facts).alias("old"), new_facts.alias("new")
        )
        with materialized(old_and_new.filter("NOT old <=> new")) as changed:

            def select_changes(struct_column: str, sign: int) -> DataFrame:
                values = (
                    col(struct_column)[name]["value"].alias(name) for name in fact_names
                )
                return changed.filter(col(struct_column).isNotNull()).select(
                    ID, lit(sign).alias(SIGN_COLUMN), *values
                )

            yield select_changes("old", -1).union(select_changes("new", 1))
            self.table.upsert(
                changed.select(
                    ID,
                    "new.*",
                    lit(batch_id).cast("bigint").alias(REVISION_BATCH_COLUMN),
                ),
                batch_id,
            )


@dataclass(frozen=True)
class RunningTotals:
    """Running sums grouped by ``keys``. Each batch appends partial sums, which are compacted every ``max_pending`` batches."""

    table: StoredTable
    keys: Sequence[str]
    max_pending: int = MAX_PENDING_BATCHES

    def start_from(self, totals: DataFrame) -> None:
        """Write the initial totals, unless the table already exists from a previous run."""
        if not self.table.exists():
            self.table.replace(totals)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a changelog consisting of the keys, ``sign`` and the measures to sum. Replaying a batch is a no-op."""
        measures = [
            name for name in changes.columns if name not in (*self.keys, SIGN_COLUMN)
        ]
        deltas = changes.select(
            *self.keys, *(_apply_sign(name).alias(name) for name in measures)
        )
        self.table.append(self._summed(deltas), batch_id)
        if len(self.table.current()) > self.max_pending:
            self.table.replace(self.read())

    def read(self) -> DataFrame:
        """Return the current totals. Keys whose contributions were all retracted remain, with zero totals."""
        return self._summed(self.table.read())

    def _summed(self, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.columns if name not in self.keys)
        return df.groupBy(*self.keys).agg(*sums)


def _apply_sign(measure: str) -> Column:
    """Negate ``measure`` for retractions. Multiplying by the sign instead would lose decimal precision."""
    return when(col(SIGN_COLUMN) < 0, -col(measure)).otherwise(col(measure))
