"""Fraud rates, model metrics and review queues by transaction segment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    log1p,
    try_divide,
)

from riskspark.functions.features import WEEK, period_sql, provider_sql, time_features
from riskspark.functions.missing import number_sql, to_filled_string_sql
from riskspark.operators import ranking
from riskspark.operators.joins import disable_broadcast_if_large, top_n_per_group
from riskspark.operators.splits import ClassCounts
from riskspark.schema import AMOUNT, ID, LABEL, EMAIL_DOMAIN_COLUMNS, MODEL, SCORE, TIME
from riskspark.workspace import materialize

# Maps each segment kind to the SQL expression for a transaction's segment.
SEGMENTS = {
    "week": f"string({period_sql(TIME, WEEK)})",
    "productcd": to_filled_string_sql("productcd"),
    "card1": to_filled_string_sql("card1"),
}
REVIEW_QUEUE_SIZE = 20


def compute_fraud_rate_by_time(
    transactions: DataFrame, identities: DataFrame | None
) -> DataFrame:
    """Compute the fraud rate, identity coverage and mean log amount per day of week and hour."""
    identity_rows = (
        transactions.limit(0)
        if identities is None
        else disable_broadcast_if_large(identities)
    )
    joined = transactions.join(
        identity_rows.select(ID, lit(True).alias("has_identity")), ID, "left"
    )
    time_exprs = time_features()
    return joined.groupBy(
        *(expr(time_exprs[name]).alias(name) for name in ("dayofweek", "hour"))
    ).agg(
        *_fraud_rate_aggs(),
        (count("has_identity") / count("*")).alias("identity_share"),
        avg(log1p(expr(number_sql(AMOUNT)))).alias("mean_log_amount"),
    )


def compute_fraud_rate_by_provider(transactions: DataFrame) -> DataFrame:
    """Compute the fraud rate and its ``lift`` over the overall rate per payer and recipient email provider."""
    class_counts = ClassCounts.of(transactions)
    payer, recipient = (expr(provider_sql(domain)) for domain in EMAIL_DOMAIN_COLUMNS)
    provider_rates = transactions.groupBy(
        payer.alias("p_provider"), recipient.alias("r_provider")
    ).agg(*_fraud_rate_aggs())
    return provider_rates.withColumn(
        "lift",
        try_divide(
            "fraud_rate", lit(class_counts.n_fraud / max(class_counts.n_rows, 1))
        ),
    )


def _fraud_rate_aggs() -> list[Column]:
    n_rows = count("*")
    n_fraud = count_if(col(LABEL) == 1)
    return [
        n_rows.alias("n_rows"),
        n_fraud.alias("n_fraud"),
        (n_fraud / n_rows).alias("fraud_rate"),
    ]


def compute_segment_metrics(
    scores: DataFrame, transactions: DataFrame, segments: Mapping[str, str] = SEGMENTS
) -> DataFrame:
    """Compute exact ROC-AUC and average precision per model and segment, regardless of segment size."""
    by = [MODEL, "segment_kind", "segment"]
    # Aggregate duplicates before the join, and expand to one row per segment kind after it.
    outcomes = ranking.aggregate_outcomes(
        ranking.scores_to_outcomes(scores, [ID, MODEL]), [ID, MODEL]
    )
    stack_args = ", ".join(
        f"'{kind}', {segment_sql}" for kind, segment_sql in segments.items()
    )
    segmented = outcomes.join(disable_broadcast_if_large(transactions), ID).selectExpr(
        *outcomes.columns,
        f"stack({len(segments)}, {stack_args}) AS (segment_kind, segment)",
    )
    return ranking.compute_ranking_metrics(
        ranking.compute_curve_points(materialize(segmented.drop(ID)), by), by
    )


def build_review_queue(
    scores: DataFrame, transactions: DataFrame, queue_size: int = REVIEW_QUEUE_SIZE
) -> DataFrame:
    """Return the ``queue_size`` highest-scoring transactions per model and week, with the precision at each rank."""
    candidates = scores.select(MODEL, ID, SCORE, LABEL).distinct()
    weeks = disable_broadcast_if_large(transactions).selectExpr(
        ID, f"{period_sql(TIME, WEEK)} AS week"
    )
    queue = top_n_per_group(
        candidates.join(weeks, ID),
        [MODEL, "week"],
        [desc(SCORE), asc(ID)],
        queue_size,
        "queue_rank",
    )
    cumulative_frauds = count_if(col(LABEL) == 1).over(
        Window.partitionBy(MODEL, "week").orderBy("queue_rank")
    )
    precision = (cumulative_frauds / col("queue_rank")).alias("precision_so_far")
    return queue.select(MODEL, "week", "queue_rank", ID, SCORE, LABEL, precision)
