"""Skew-aware left joins and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from riskspark.functions.sql_text import quoted
from riskspark.schema import DELIVERY_ID, ID, LABEL, RECEIVED_TIME
from riskspark.workspace import (
    broadcast_if_small,
    is_broadcastable,
    get_shuffle_partitions,
)

HOT_KEY_ROWS = 1_000_000
SALTS_PER_PARTITION = 4


def disable_broadcast_if_large(df: DataFrame) -> DataFrame:
    """Prevent joins from broadcasting ``df``, or a projection of it, unless the full table is small.

    Spark estimates the size of a projection from its share of the row width. IDs compress far worse than sparse
    features, so Spark could otherwise broadcast hundreds of megabytes that it estimates at ten.
    """
    return df if is_broadcastable(df) else df.hint("merge")


def left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Left outer join that spreads each join key producing more than ``hot_rows`` rows across multiple tasks.

    For each hot key, the side with more rows is salted and the other side is replicated for every salt. Hot keys
    are detected with an exact count that shuffles only key hashes. A small right side with unique keys is simply
    broadcast.
    """
    on, right = list(on), right.dropna(subset=on)
    can_broadcast = is_broadcastable(right)
    if can_broadcast and right.groupBy(on).count().filter("count > 1").isEmpty():
        return left.join(right, on, "left")
    common_types = left.select(on).union(right.select(on)).dtypes
    key = xxhash64(*(col(name).cast(dtype) for name, dtype in common_types))
    hot_keys = _find_hot_keys(left, right, key, hot_rows)
    if hot_keys.isEmpty():
        return left.join(right if can_broadcast else right.hint("merge"), on, "left")

    salted_right = _add_salt(
        right.withColumn("_matched", lit(True)), on, key, hot_keys, ~col("_splits_left")
    )
    joined = _add_salt(left, on, key, hot_keys, col("_splits_left")).join(
        salted_right.drop("_splits_left").hint("merge"), [*on, "_salt"], "left"
    )
    # A key salted on the right always has a match, so drop replicated left rows that found none for their salt.
    return joined.filter("_matched OR _splits_left IS NOT FALSE").drop(
        "_salt", "_matched", "_splits_left"
    )


def _find_hot_keys(
    left: DataFrame, right: DataFrame, key: Column, hot_rows: int
) -> DataFrame:
    tagged_keys = left.select(key.alias("_hot_key"), lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    n_left = count_if("is_left")
    n_right = count_if(~col("is_left"))
    n_joined = n_left.cast("double") * greatest(n_right, lit(1))
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(left.sparkSession)
    counts = tagged_keys.groupBy("_hot_key").agg(
        ceil(least(n_joined / hot_rows, lit(max_salts))).alias("_n_salts"),
        (n_left >= n_right).alias("_splits_left"),
    )
    return broadcast_if_small(counts.filter("_n_salts > 1"))


def _add_salt(
    df: DataFrame,
    on: Sequence[str],
    key: Column,
    hot_keys: DataFrame,
    is_salted_side: Column,
) -> DataFrame:
    """Salt one side of a join by each row's position in its partition, which spreads even exact duplicates.

    Hot rows are sorted first, so that salts are deterministic across task retries. The partition count is also
    fixed, because Spark would otherwise coalesce partitions with small inputs regardless of their output size.
    """
    tagged = df.join(hot_keys, key == col("_hot_key"), "left")
    ordered = tagged.sortWithinPartitions(
        when(is_salted_side, xxhash64(*map(quoted, df.columns))).asc_nulls_last()
    )
    numbered = ordered.withColumn("_position", monotonically_increasing_id())
    salts = when(
        is_salted_side, array(pmod(xxhash64("_position"), "_n_salts"))
    ).otherwise(sequence(lit(0).cast("bigint"), coalesce("_n_salts", lit(1)) - 1))
    salted = numbered.withColumn("_salt", explode(salts)).drop(
        "_hot_key", "_n_salts", "_position"
    )
    return salted.repartition(get_shuffle_partitions(df.sparkSession), *on, "_salt")


def join_identities(
    transactions: DataFrame, identities: DataFrame | None, unique_ids: bool = False
) -> DataFrame:
    """Left-join the optional identity table to transactions.

    Duplicate IDs fan out rows, and non-key columns present in both tables get the suffixes ``_x`` and ``_y``.
    Set ``unique_ids`` to skip hot key detection when IDs are known to be unique on both sides.
    """
    if identities is None:
        return transactions
    shared_columns = (set(transactions.columns) & set(identities.columns)) - {ID}
    if shared_columns:
        transactions = transactions.withColumnsRenamed(
            {name: f"{name}_x" for name in shared_columns}
        )
        identities = identities.withColumnsRenamed(
            {name: f"{name}_y" for name in shared_columns}
        )
    if unique_ids:
        joined = transactions.join(disable_broadcast_if_large(identities), ID, "left")
    else:
        joined = left_join(transactions, identities, [ID])
    column_order = [
        *transactions.columns,
        *(name for name in identities.columns if name != ID),
    ]
    return (
        joined
        if joined.columns == column_order
        else joined.selectExpr(*map(quoted, column_order))
    )


def build_column_parts(
    transactions: DataFrame, identities: DataFrame | None
) -> list[DataFrame]:
    """Return the join of two tables with unique IDs as DataFrames with the same rows but different features.

    This is sufficient for per-column statistics. Only IDs and labels are joined, so the wide transaction rows,
    which make up most of the data, are never shuffled.
    """
    if identities is None:
        return [transactions]
    keys = transactions.select(
        *(name for name in (ID, LABEL) if name in transactions.columns)
    )
    return [transactions, join_identities(keys, identities, unique_ids=True)]


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit in each input task before the shuffle, so even a huge group shuffles few rows.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col(rank_column) <= limit)


def deduplicate_by_key(
    df: DataFrame, by: Sequence[str], *order_by: Column
) -> DataFrame:
    """Keep the first row per key in the given sort order."""
    return top_n_per_group(df, by, order_by, 1, "_rank").drop("_rank")


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the most recently delivered record for each transaction."""
    return deduplicate_by_key(feed, [ID], desc(DELIVERY_ID))


def get_latest_identities(identity_feed: DataFrame) -> DataFrame:
    """Return the latest identity record for each transaction, without the delivery metadata columns."""
    return get_latest_deliveries(identity_feed).drop(DELIVERY_ID, RECEIVED_TIME)


def build_join_report(transactions: DataFrame, identities: DataFrame) -> DataFrame:
    """Build a one-row summary of the identity join from per-ID counts, without running the join."""
    tagged_ids = transactions.select(ID, lit(True).alias("is_left")).union(
        identities.select(ID, lit(False))
    )
    id_counts = tagged_ids.groupBy(ID).agg(
        count_if("is_left").alias("n"), count_if(~col("is_left")).alias("k")
    )
    n_transactions = col("n")
    n_identities = col("k")
    metrics = {
        "transaction_rows": n_transactions,
        "identity_rows": n_identities,
        "merged_rows": n_transactions * greatest(n_identities, lit(1)),
        "repeated_transaction_ids": when(n_transactions > 1, 1),
        "repeated_identity_ids": when(n_identities > 1, 1),
        "rows_without_identity": when(n_identities == 0, n_transactions),
        "orphan_identity_rows": when(n_transactions == 0, n_identities),
    }
    return id_counts.agg(
        *(coalesce(F.sum(value), lit(0)).alias(name) for name, value in metrics.items())
    )
