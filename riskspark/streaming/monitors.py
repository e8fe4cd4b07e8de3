"""Streaming aggregates for monitoring: hourly fraud rate, category frequencies and daily model performance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    expr,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from riskspark.functions import rates
from riskspark.functions.features import DAY, HOUR, period_sql
from riskspark.functions.missing import number_sql, to_string_sql
from riskspark.operators.cells import (
    COLUMN_NAME,
    VALUE,
    column_name,
    count_values,
    unpivot_strings_non_null,
)
from riskspark.operators.decisions import CONFUSION_CELLS, DEFAULT_THRESHOLD
from riskspark.operators.dictionaries import with_frequencies
from riskspark.operators.id_ranges import RangePartitionedTable
from riskspark.schema import AMOUNT, DELIVERY_ID, ID, LABEL, RECEIVED_TIME, SCORE, TIME
from riskspark.sinks.stored_table import StoredTable
from riskspark.streaming.enrichment import make_batch_scorer
from riskspark.streaming.plumbing import start_foreach_batch_sink
from riskspark.streaming.revisions import SIGN_COLUMN, Fact, FactStore, RunningTotals
from riskspark.workspace import broadcast_if_small, materialize

# Sum amounts as decimals so that retractions cancel exactly. Amounts that could overflow are summed separately as doubles.
EXACT_AMOUNT_TYPE = "decimal(38,14)"
EXACT_AMOUNT_LIMIT = 1e15


def _indicator(condition: Column) -> Column:
    return when(condition, 1).otherwise(0).cast("bigint")


def _earliest_delivery_version() -> Column:
    return bitwise_not(DELIVERY_ID)


def _open_running_totals(spark: SparkSession, path: str, *keys: str) -> RunningTotals:
    return RunningTotals(StoredTable(spark, path), keys)


def start_hourly_fraud_rate(
    deliveries: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain row counts, label counts and amounts per event-time hour, using each transaction's latest delivery."""
    hour_start = expr(f"{HOUR} * {period_sql(TIME, HOUR)}").alias("hour_start")
    latest_fact = Fact(
        struct(hour_start, LABEL, expr(number_sql(AMOUNT)).alias(AMOUNT)),
        col(DELIVERY_ID),
    )
    fact_store = FactStore(
        deliveries.sparkSession, f"{output_dir}/ledger", {"newest": latest_fact}
    )
    totals = _open_running_totals(
        deliveries.sparkSession, f"{output_dir}/hours", "hour_start"
    )
    amount = coalesce(AMOUNT, lit(0.0))
    exceeds_limit = F.abs(amount) >= EXACT_AMOUNT_LIMIT
    measures = [
        lit(1).alias("n_rows"),
        _indicator(col(LABEL).isNotNull()).alias("n_labelled"),
        _indicator(col(LABEL) == 1).alias("n_fraud"),
        when(exceeds_limit, 0.0)
        .otherwise(amount)
        .cast(EXACT_AMOUNT_TYPE)
        .alias("exact_amount"),
        when(exceeds_limit, amount).otherwise(0.0).alias("outsized_amount"),
        _indicator(exceeds_limit).alias("n_outsized"),
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with fact_store.revise(batch, batch_id) as changes:
            hourly_changes = changes.select(SIGN_COLUMN, "newest.*").filter(
                col("hour_start").isNotNull()
            )
            totals.add(
                hourly_changes.select("hour_start", SIGN_COLUMN, *measures), batch_id
            )

    return start_foreach_batch_sink(
        deliveries.select(ID, DELIVERY_ID, TIME, LABEL, AMOUNT),
        process_batch,
        output_dir,
        trigger_interval,
    )


def read_hourly_fraud_rate(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current counts, fraud rate and total amount for each hour."""
    hourly_totals = (
        _open_running_totals(spark, f"{output_dir}/hours", "hour_start")
        .read()
        .filter(col("n_rows") > 0)
    )
    outsized_amount = when(col("n_outsized") > 0, col("outsized_amount")).otherwise(0.0)
    return hourly_totals.select(
        "hour_start",
        "n_rows",
        "n_labelled",
        "n_fraud",
        try_divide("n_fraud", "n_labelled").alias("fraud_rate"),
        (col("exact_amount").cast("double") + outsized_amount).alias("total_amount"),
    )


def start_frequency_counts(
    deliveries: DataFrame,
    history: DataFrame,
    columns: Sequence[str],
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a frequency table seeded from ``history`` and updated with the first delivery of each new transaction."""
    dtypes = dict(deliveries.dtypes)
    values = struct(
        *(expr(to_string_sql(name, dtypes[name])).alias(name) for name in columns)
    )
    fact_store = FactStore(
        deliveries.sparkSession,
        f"{output_dir}/ledger",
        {"first": Fact(values, _earliest_delivery_version())},
    )
    totals = _open_running_totals(
        deliveries.sparkSession, f"{output_dir}/frequencies", COLUMN_NAME, VALUE
    )
    initial_counts = count_values(unpivot_strings_non_null(history, columns), columns)
    totals.start_from(initial_counts.withColumn("n_from_feed", lit(0).cast("bigint")))
    history_ids = RangePartitionedTable.of(history.select(ID), ID)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        existing_ids = broadcast_if_small(history_ids.look_up(batch))
        with fact_store.revise(
            batch.join(existing_ids, ID, "anti"), batch_id
        ) as changes:
            unpivoted = unpivot_strings_non_null(
                changes.select(SIGN_COLUMN, "first.*"), columns, [SIGN_COLUMN]
            )
            increments = (lit(1).alias(name) for name in ("n_rows", "n_from_feed"))
            totals.add(
                unpivoted.select(column_name(columns), VALUE, SIGN_COLUMN, *increments),
                batch_id,
            )

    return start_foreach_batch_sink(
        deliveries.select(ID, DELIVERY_ID, *columns),
        process_batch,
        output_dir,
        trigger_interval,
    )


def read_frequency_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current frequency table in the format that ``with_frequency_features`` expects."""
    counts = _open_running_totals(
        spark, f"{output_dir}/frequencies", COLUMN_NAME, VALUE
    ).read()
    return with_frequencies(counts.filter(col("n_rows") > 0))


def start_daily_outcomes(
    deliveries: DataFrame,
    identities: DataFrame,
    model: DataFrame,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain a confusion matrix per arrival day, comparing predictions on first deliveries with the latest labels."""
    is_labelled = col(LABEL).isNotNull()
    day = expr(period_sql(RECEIVED_TIME, DAY))
    is_flagged = col(SCORE) >= threshold
    facts = {
        "decision": Fact(
            struct(day.alias("day"), is_flagged.alias("is_flagged")),
            _earliest_delivery_version(),
        ),
        "truth": Fact(when(is_labelled, struct(LABEL)), col(DELIVERY_ID)),
    }
    fact_store = FactStore(deliveries.sparkSession, f"{output_dir}/ledger", facts)
    totals = _open_running_totals(deliveries.sparkSession, f"{output_dir}/days", "day")
    score_batch = make_batch_scorer(
        identities, model, [ID, DELIVERY_ID, RECEIVED_TIME, LABEL]
    )
    confusion_indicators = [
        _indicator(
            (col(LABEL) == actual) & (col("is_flagged") == bool(predicted))
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with fact_store.revise(materialize(score_batch(batch)), batch_id) as changes:
            predictions = changes.select(SIGN_COLUMN, "decision.*", "truth.*")
            totals.add(
                predictions.select(
                    "day",
                    SIGN_COLUMN,
                    *confusion_indicators,
                    _indicator(~is_labelled).alias("n_pending"),
                ),
                batch_id,
            )

    return start_foreach_batch_sink(
        deliveries, process_batch, output_dir, trigger_interval
    )


def read_daily_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current confusion matrix, unlabelled count, precision and recall for each day."""
    tp, fp, fn, tn, n_pending = map(col, ("tp", "fp", "fn", "tn", "n_pending"))
    non_empty_days = (
        _open_running_totals(spark, f"{output_dir}/days", "day")
        .read()
        .filter(tp + fp + fn + tn + n_pending > 0)
    )
    return non_empty_days.select(
        "day", tp, fp, fn, tn, n_pending, rates.precision(tp, fp), rates.recall(tp, fn)
    )
