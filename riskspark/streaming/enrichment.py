"""Per-delivery streaming jobs: row-level features, the identity join and alerts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence
from pyspark.sql.streaming import StreamingQuery

from riskspark.functions.features import (
    BASIC_FEATURES,
    HOUR,
    period_sql,
    with_basic_features,
)
from riskspark.models.trees import score_with_model_parts, broadcast_model_parts
from riskspark.operators.decisions import DEFAULT_THRESHOLD
from riskspark.operators.id_ranges import RangePartitionedTable
from riskspark.operators.joins import join_identities
from riskspark.schema import DELIVERY_ID, ID, RECEIVED_TIME, SCORE
from riskspark.sinks.keyed_table import KeyedTable
from riskspark.sinks.stored_table import StoredTable
from riskspark.streaming.plumbing import (
    ARRIVAL_COLUMN,
    start_parquet_sink,
    deduplicate_deliveries,
    start_foreach_batch_sink,
)
from riskspark.workspace import materialize

IDENTITY_DELIVERY_ID = "identity_delivery_id"
MATCHED = "matched"
DEVICE_COLUMNS = ("devicetype", "deviceinfo")


def start_feature_stream(
    deliveries: DataFrame,
    output_dir: str,
    max_delay: int | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the row-level features of each delivery exactly once. See ``deduplicate_deliveries`` for ``max_delay``."""
    enriched = with_basic_features(deliveries)
    features = enriched.select(
        DELIVERY_ID,
        RECEIVED_TIME,
        ID,
        *(name for name in BASIC_FEATURES if name in enriched.columns),
    )
    return start_parquet_sink(
        deduplicate_deliveries(features, max_delay).drop(RECEIVED_TIME, ARRIVAL_COLUMN),
        output_dir,
        "features",
        trigger_interval,
    )


def read_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the features written so far."""
    return spark.read.parquet(f"{output_dir}/features")


def start_identity_join(
    transactions: DataFrame,
    identities: DataFrame,
    output_dir: str,
    identity_columns: Sequence[str] = DEVICE_COLUMNS,
    max_lag: int = HOUR,
    max_delay: int | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join each transaction delivery to the identity deliveries received within ``max_lag`` seconds of it.

    A stream-stream outer join only emits unmatched rows once the watermark passes, so the last ones would never appear.
    Instead, each match is appended to the ``joined`` table as soon as it is found, and a delivery stays in the
    ``waiting`` table from its arrival until its first match. Setting ``max_delay`` enables state eviction.
    """
    period = expr(period_sql(RECEIVED_TIME, max(max_lag, 1)))
    unique_transactions = deduplicate_deliveries(
        transactions.select(DELIVERY_ID, ID, RECEIVED_TIME), max_delay
    )
    unique_identities = deduplicate_deliveries(
        identities.select(DELIVERY_ID, ID, RECEIVED_TIME, *identity_columns), max_delay
    )
    # Adding the period to the join key reduces skew from hot transaction IDs and limits comparisons to adjacent periods.
    left = unique_transactions.withColumn("period", period).alias("t")
    right = unique_identities.withColumn(
        "period", explode(sequence(period - 1, period + 1))
    ).alias("i")

    lag = col(f"i.{RECEIVED_TIME}") - col(f"t.{RECEIVED_TIME}")
    if max_delay is None:
        is_within_lag = F.abs(lag) <= max_lag
    else:
        arrival = col(f"t.{ARRIVAL_COLUMN}")
        lag_interval = expr(f"INTERVAL {int(max_lag)} SECONDS")
        is_within_lag = col(f"i.{ARRIVAL_COLUMN}").between(
            arrival - lag_interval, arrival + lag_interval
        )
    matches = left.join(
        right, expr(f"t.{ID} = i.{ID} AND t.period = i.period") & is_within_lag
    ).select(
        f"t.{DELIVERY_ID}",
        f"t.{ID}",
        col(f"i.{DELIVERY_ID}").alias(IDENTITY_DELIVERY_ID),
        lag.alias("lag_seconds"),
        *identity_columns,
    )
    joined_table, unmatched_table = _open_join_tables(
        transactions.sparkSession, output_dir
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rows = materialize(batch)
        is_match = col(IDENTITY_DELIVERY_ID).isNotNull()
        joined_table.append(rows.filter(is_match), batch_id)
        unmatched_table.upsert(
            rows.select(DELIVERY_ID, ID, is_match.alias(MATCHED)), batch_id
        )

    arrivals_and_matches = matches.unionByName(
        unique_transactions.select(DELIVERY_ID, ID), allowMissingColumns=True
    )
    return start_foreach_batch_sink(
        arrivals_and_matches, process_batch, output_dir, trigger_interval
    )


def read_identity_join(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per match so far, plus one row with null identity columns per unmatched delivery."""
    joined_table, unmatched_table = _open_join_tables(spark, output_dir)
    return joined_table.read().unionByName(
        unmatched_table.read().drop(MATCHED), allowMissingColumns=True
    )


def _open_join_tables(
    spark: SparkSession, output_dir: str
) -> tuple[StoredTable, KeyedTable]:
    unmatched_table = KeyedTable(
        spark,
        f"{output_dir}/waiting",
        key=DELIVERY_ID,
        version=MATCHED,
        retired=col(MATCHED),
    )
    return StoredTable(spark, f"{output_dir}/joined"), unmatched_table


def make_batch_scorer(
    identities: DataFrame, model: DataFrame, keep_columns: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Load a tree model once and return a function that joins a batch to its identity records and scores it."""
    identity_table = RangePartitionedTable.of(identities, ID)
    model_parts = list(broadcast_model_parts(model))
    return lambda batch: score_with_model_parts(
        join_identities(batch, identity_table.look_up(batch)), model_parts, keep_columns
    )


def open_alert_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Open the alert table, which keeps the earliest flagged delivery of each transaction."""
    return KeyedTable(
        spark, f"{output_dir}/alerts", key=ID, version=DELIVERY_ID, keep_lowest=True
    )


def start_alert_stream(
    deliveries: DataFrame,
    identities: DataFrame,
    model: DataFrame,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score deliveries with a tree model and upsert those at or above ``threshold`` into the alert table."""
    alert_table = open_alert_table(deliveries.sparkSession, output_dir)
    score_batch = make_batch_scorer(identities, model, [ID, DELIVERY_ID, RECEIVED_TIME])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        alert_table.upsert(
            score_batch(batch)
            .filter(col(SCORE) >= threshold)
            .select(ID, DELIVERY_ID, RECEIVED_TIME, SCORE),
            batch_id,
        )

    return start_foreach_batch_sink(
        deliveries, process_batch, output_dir, trigger_interval
    )
