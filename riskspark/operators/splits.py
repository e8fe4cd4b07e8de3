"""Train/validation/test splits, cross-validation folds and class weights.

A split is represented as a pair of predicates rather than a ranked copy of the table. It is computed from the
ID, label and time columns only, and can be applied to any table with those columns without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from riskspark.operators.selection import find_rank_cutoffs
from riskspark.schema import ID, LABEL, SPLIT, TIME

SEED = 42
STRATEGIES = ("stratified", "time")


@dataclass(frozen=True)
class Shares:
    """Holdout fractions. ``valid`` is relative to all rows in a time-based split, otherwise to the non-test rows."""

    test: Fraction = Fraction(1, 5)
    valid: Fraction = Fraction(1, 5)

    def __post_init__(self) -> None:
        if min(self.test, self.valid) < 0 or self.test + self.valid >= 1:
            raise ValueError(
                "the test and valid shares must not be negative and must leave rows to train on"
            )


@dataclass(frozen=True, eq=False)
class Split:
    """Predicates that select the holdout rows and the test rows among them."""

    is_held_out: Column
    is_test: Column

    @property
    def is_train(self) -> Column:
        return ~self.is_held_out

    @property
    def is_valid(self) -> Column:
        return self.is_held_out & ~self.is_test

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``split_name`` column."""
        return df.withColumn(
            SPLIT,
            when(self.is_test, "test")
            .when(self.is_held_out, "valid")
            .otherwise("train"),
        )


def split_by_time(
    df: DataFrame, fractions: Shares = Shares(), tolerance: float = 0.0
) -> Split:
    """Assign the latest rows to test and the preceding rows to validation, breaking timestamp ties by ID.

    Split sizes are exact by default; ``tolerance`` is the allowed error as a fraction of the row count. Splits
    never overlap in time order. Rows with a null timestamp go to train because they are not known to be recent.
    """

    def get_cutoff_ranks(n_rows: int) -> list[int]:
        test_start = n_rows - int(n_rows * fractions.test)
        return [test_start - int(n_rows * fractions.valid), test_start]

    return Split(
        *find_rank_cutoffs(
            df, [col(TIME), col(ID)], get_cutoff_ranks, tolerance=tolerance
        )
    )


def split_stratified(
    df: DataFrame, fractions: Shares = Shares(), seed: int = SEED
) -> Split:
    """Randomly split each class into subsets of exact size so that all splits have the same fraud rate."""

    def get_cutoff_ranks(n_rows: int) -> list[int]:
        test_start = n_rows - round(n_rows * fractions.test)
        return [test_start - round(test_start * fractions.valid), test_start]

    return Split(
        *find_rank_cutoffs(
            df, _deterministic_random_order(seed), get_cutoff_ranks, stratum=col(LABEL)
        )
    )


def split_by_hash(fractions: Shares = Shares(), seed: int = SEED) -> Split:
    """Split by ID hash. Sizes are approximate, but assignments remain stable as the data grows."""
    uniform_hash = shiftrightunsigned(_id_hash(seed), 11) / float(1 << 53)
    test_start = 1 - fractions.test
    return Split(
        uniform_hash >= float(test_start * (1 - fractions.valid)),
        uniform_hash >= float(test_start),
    )


def resolve_split_strategy(df: DataFrame, strategy: str) -> str:
    """Validate and return ``strategy``, falling back to ``stratified`` if the table has no time column."""
    if strategy not in STRATEGIES:
        raise ValueError(
            f"unknown split strategy {strategy!r}; choose from {STRATEGIES}"
        )
    return strategy if TIME in df.columns else "stratified"


def split_by_strategy(
    df: DataFrame, strategy: str, fractions: Shares = Shares(), seed: int = SEED
) -> Split:
    """Split using the ``time`` or ``stratified`` strategy."""
    if resolve_split_strategy(df, strategy) == "time":
        return split_by_time(df, fractions)
    return split_stratified(df, fractions, seed)


def assign_stratified_folds(df: DataFrame, n_folds: int, seed: int = SEED) -> Column:
    """Return a random zero-based fold index. Within each class, fold sizes differ by at most one row."""

    def get_cutoff_ranks(n_rows: int) -> list[int]:
        return [n_rows * fold // n_folds for fold in range(1, n_folds)]

    cutoffs = find_rank_cutoffs(
        df, _deterministic_random_order(seed), get_cutoff_ranks, stratum=col(LABEL)
    )
    return sum((cutoff.cast("int") for cutoff in cutoffs), lit(0))


def permute_labels(df: DataFrame, n_fraud: int, seed: int) -> Column:
    """Return randomly permuted binary labels by marking ``n_fraud`` random rows as fraud."""
    (is_fraud,) = find_rank_cutoffs(
        df, _deterministic_random_order(seed), lambda n_rows: [n_rows - n_fraud]
    )
    return is_fraud.cast("tinyint")


def _id_hash(seed: int) -> Column:
    return xxhash64(lit(seed).cast("bigint"), col(ID).cast("bigint"))


def _deterministic_random_order(seed: int) -> list[Column]:
    """Return pseudorandom sort keys that, unlike ``rand``, are stable across retries and repartitioning."""
    return [_id_hash(seed), col(ID)]


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the fraud and legitimate classes."""

    n_fraud: int = 0
    n_legit: int = 0

    @classmethod
    def of(cls, df: DataFrame) -> ClassCounts:
        """Count the labelled rows in each class."""
        return cls(*df.agg(*class_count_aggs()).first())

    @property
    def n_rows(self) -> int:
        return self.n_fraud + self.n_legit

    @property
    def fraud_weight(self) -> float:
        """The positive class weight that balances fraud against legitimate rows."""
        return self.n_legit / max(self.n_fraud, 1)

    def row_weight(self) -> Column:
        """Return the sample weight: ``fraud_weight`` for fraud rows and 1 otherwise."""
        return when(col(LABEL) == 1, self.fraud_weight).otherwise(1.0)


def class_count_aggs() -> list[Column]:
    """Return the aggregate expressions for ``n_fraud`` and ``n_legit``."""
    return [
        count_if(col(LABEL) == 1).alias("n_fraud"),
        count_if(col(LABEL) == 0).alias("n_legit"),
    ]


def compute_class_balance(split_df: DataFrame) -> DataFrame:
    """Return each split's row counts, fraud rate, class weight and, if there is a time column, time range."""
    n_fraud, n_legit = class_count_aggs()
    time_range_aggs = (
        [F.min(TIME).alias("first_dt"), F.max(TIME).alias("last_dt")]
        if TIME in split_df.columns
        else []
    )
    return split_df.groupBy(SPLIT).agg(
        count("*").alias("n_rows"),
        n_fraud,
        n_legit,
        (n_fraud / count("*")).alias("fraud_rate"),
        (n_legit / greatest(n_fraud, lit(1))).alias("class_weight"),
        *time_range_aggs,
    )
