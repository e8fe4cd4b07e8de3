"""Jobs for loading transactions with optional identity data and upserting into the history table."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskspark.functions.csv_text import canonical_name
from riskspark.functions.missing import replace_nan_with_null
from riskspark.operators.joins import join_identities
from riskspark.operators.narrowing import narrow, number_bytes
from riskspark.operators.selection import limit_by_key
from riskspark.schema import AMOUNT, DELIVERY_ID, ID, LABEL, RECEIVED_TIME, TIME
from riskspark.sinks.keyed_table import KeyedTable
from riskspark.sinks.stored_table import overwrite_table
from riskspark.sources.tables import open_table, require_table
from riskspark.workspace import repartition_small_scan

LAST_DELIVERY = "last_delivery_id"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Roles:
    """Input column names for the ID, label, time and amount columns that the jobs rely on."""

    id: str = ID
    label: str = LABEL
    time: str = TIME
    amount: str = AMOUNT

    def rename(self, df: DataFrame) -> DataFrame:
        """Rename the configured columns to their standard names, skipping any that are not in ``df``."""
        return df.withColumnsRenamed(
            dict(zip(map(canonical_name, astuple(self)), astuple(Roles())))
        )


def read_inputs(
    spark: SparkSession,
    transaction_source: str,
    identity_source: str | None = None,
    row_limit: int | None = None,
    roles: Roles = Roles(),
) -> tuple[DataFrame, DataFrame | None]:
    """Read transactions and optional identities, each from a CSV with a header or from a table.

    ``row_limit`` keeps only the transactions with the lowest IDs, for quick experiments. Identities are never limited.
    """
    transactions = roles.rename(require_table(spark, transaction_source))
    if ID not in transactions.columns:
        raise ValueError(f"the input {transaction_source} has no column {roles.id}")
    if row_limit is not None:
        transactions = limit_by_key(transactions, ID, row_limit)
    _log_shape("transactions", transactions)

    identities = open_table(spark, identity_source) if identity_source else None
    if identities is None:
        log.warning(
            "no identity input at %s; carrying on with the transactions alone",
            identity_source,
        )
    else:
        identities = roles.rename(identities)
        _log_shape("identities", identities)
    return transactions, identities


def write_merged_table(
    transactions: DataFrame,
    identities: DataFrame | None,
    path: str,
    narrow_types: bool = True,
) -> DataFrame:
    """Join the inputs, optionally downcast numeric types, overwrite the table at ``path`` and read it back."""
    merged = join_identities(repartition_small_scan(transactions, ID), identities)
    stored = overwrite_table(
        (
            narrow(merged, source=transactions)
            if narrow_types
            else replace_nan_with_null(merged)
        ),
        path,
    )
    _log_shape("merged", stored)
    log.info(
        "the numbers of a row take %d bytes instead of %d",
        number_bytes(stored),
        number_bytes(merged),
    )
    return stored


def _log_shape(step: str, df: DataFrame) -> None:
    log.info("%s: %d rows, %d columns", step, df.count(), len(df.columns))


def get_history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the history table, which holds each transaction's latest delivery, or its original row if it has none."""
    return KeyedTable(spark, path, key=ID, version=LAST_DELIVERY)


def upsert_deliveries(
    initial_df: DataFrame, batches: Iterable[DataFrame], path: str
) -> KeyedTable:
    """Upsert batches of deliveries into the history table at ``path``, initializing it from ``initial_df`` if needed.

    Idempotent: after an interruption, rerun with the same batches. Batches that were already merged have no effect.
    """
    history = get_history_table(initial_df.sparkSession, path)
    if not history.exists():
        history.start_from(
            replace_nan_with_null(initial_df).withColumn(
                LAST_DELIVERY, lit(None).cast("bigint")
            )
        )
    for batch in batches:
        history.upsert(
            replace_nan_with_null(batch)
            .withColumn(LAST_DELIVERY, col(DELIVERY_ID))
            .drop(DELIVERY_ID, RECEIVED_TIME)
        )
    return history


def split_by_arrival_time(deliveries: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split deliveries into at most ``n_batches`` batches using equal-length arrival time intervals."""
    min_time, max_time = deliveries.agg(
        F.min(RECEIVED_TIME), F.max(RECEIVED_TIME)
    ).first()
    if min_time is None:
        return []
    interval = (max_time - min_time) // n_batches + 1
    starts = range(min_time, max_time + 1, interval)
    return [
        deliveries.filter(
            col(RECEIVED_TIME).between(start, min(start + interval - 1, max_time))
        )
        for start in starts
    ]
