"""Access to the standard tables in a data directory, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskspark import files
from riskspark.operators.joins import (
    join_identities,
    build_column_parts,
    get_latest_identities,
    get_latest_deliveries,
)
from riskspark.operators.ranking import probabilities
from riskspark.operators.splits import Split, split_by_time
from riskspark.schema import ID
from riskspark.workspace import repartition_small_scan

TABLE_NAMES = (
    "train_transaction",
    "train_identity",
    "feed_transaction",
    "feed_identity",
    "export_line",
    "holdout_score",
    "run_log",
    "tuning_trial",
    "saved_tree",
    "saved_net",
)
# Computing statistics costs little more per row than a shuffle, so repartitioning only pays off from this input size.
STATISTICS_REPARTITION_BYTES = 8 << 20


class DataFolder:
    """Provides the standard tables and the derived views shared by many queries."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        return self.spark.read.parquet(self.path(name))

    @cached_property
    def transactions(self) -> DataFrame:
        """The labelled history, one row per transaction."""
        return self.table("train_transaction")

    @cached_property
    def identities(self) -> DataFrame | None:
        """The identity records for the history, or None if this optional table is absent."""
        return (
            self.table("train_identity")
            if files.exists(self.spark, self.path("train_identity"))
            else None
        )

    @cached_property
    def time_split(self) -> Split:
        """The exact 60/20/20 chronological split of the history."""
        return split_by_time(self.transactions)

    def history(self) -> DataFrame:
        """Return the labelled transactions joined with their identity records."""
        return join_identities(
            repartition_small_scan(self.transactions, ID),
            self.identities,
            unique_ids=True,
        )

    def train_history(self) -> DataFrame:
        """Return the training split (the earliest 60% of ``history``), on which encoders are fitted."""
        return self.history().filter(self.time_split.is_train)

    def held_out_history(self) -> DataFrame:
        """Return the validation and test splits of ``history``, with a ``split_name`` column."""
        return self.time_split.assign(
            self.history().filter(self.time_split.is_held_out)
        )

    def history_parts(self) -> list[DataFrame]:
        """Return ``history`` as column subsets for per-column statistics; see ``build_column_parts``."""
        return build_column_parts(self._for_statistics(), self.identities)

    def train_transactions(self) -> DataFrame:
        """Return the rows of ``train_history`` without identity columns, for per-column statistics."""
        return self._for_statistics().filter(self.time_split.is_train)

    def train_parts(self) -> list[DataFrame]:
        """Return ``train_history`` as column subsets for per-column statistics."""
        return build_column_parts(self.train_transactions(), self.identities)

    def feed_identities(self) -> DataFrame:
        """Return the latest identity record for each incoming transaction."""
        return get_latest_identities(self.table("feed_identity"))

    def feed(self) -> DataFrame:
        """Return the latest delivery of each incoming transaction, joined with its latest identity record."""
        transactions_df = get_latest_deliveries(self.table("feed_transaction"))
        return join_identities(transactions_df, self.feed_identities(), unique_ids=True)

    def scores(self) -> DataFrame:
        """Return the holdout predictions of earlier models, filtered to valid probabilities."""
        return probabilities(self.table("holdout_score"))

    def _for_statistics(self) -> DataFrame:
        return repartition_small_scan(
            self.transactions, ID, min_bytes=STATISTICS_REPARTITION_BYTES
        )
