"""Measure drift between training data and incoming data in numeric features, categorical features and scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    log,
    stddev_samp,
    try_divide,
    when,
)

from riskspark.functions.rates import score_bin
from riskspark.functions.sql_text import collection_literal
from riskspark.operators.cells import (
    COLUMN_NAME,
    COLUMN_NO,
    VALUE,
    unpivot_numeric,
    reindex_by_column,
)
from riskspark.operators.scaling import Scaler
from riskspark.operators.vocabulary import INDEX, MAX_WORDS, most_frequent, word_counts
from riskspark.schema import get_categorical_features
from riskspark.workspace import create_local_dataframe, materialize


def compute_numeric_drift(scaler: Scaler, feed: DataFrame) -> DataFrame:
    """Compute each fitted column's missing rates, and the mean and stddev of ``feed`` after imputing and scaling."""

    def fitted_stat(field: str) -> Column:
        return collection_literal(
            [getattr(scale, field) for scale in scaler.scales], "array<double>"
        )[col(COLUMN_NO)]

    scaled = (
        coalesce(VALUE, fitted_stat("median")) - fitted_stat("mean")
    ) / fitted_stat("deviation")
    summary = (
        unpivot_numeric(feed, scaler.columns)
        .groupBy(COLUMN_NO)
        .agg(
            avg(col(VALUE).isNull().cast("int")).alias("feed_missing"),
            avg(scaled).alias("feed_mean"),
            stddev_samp(scaled).alias("feed_deviation"),
        )
    )
    n_missing = {
        scale.column_name: scaler.n_rows - scale.n_values for scale in scaler.scales
    }
    train_missing = try_divide(
        collection_literal(n_missing, "map<string,bigint>")[col(COLUMN_NAME)],
        lit(scaler.n_rows),
    )
    return reindex_by_column(summary, scaler.columns).select(
        COLUMN_NAME,
        train_missing.alias("train_missing"),
        "feed_missing",
        "feed_mean",
        "feed_deviation",
    )


def compute_category_drift(
    train_counts: DataFrame, feed: DataFrame, max_vocab_size: int = MAX_WORDS
) -> DataFrame:
    """Count the rows with in-vocabulary, rare (pruned) and unseen values for each string column of ``feed``.

    ``train_counts`` are the ``word_counts`` of the rows the vocabulary was fitted on. Only the vocabulary,
    at most ``max_vocab_size`` values per column, is broadcast.
    """
    columns = get_categorical_features(feed)
    feed_counts = word_counts(feed, columns).withColumnRenamed("n_rows", "n_feed")
    counts = materialize(
        train_counts.unionByName(feed_counts, allowMissingColumns=True)
        .groupBy(COLUMN_NAME, VALUE)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_feed").alias("n_feed"))
    )
    is_seen = col("n_rows").isNotNull()
    is_in_vocab = col(INDEX).isNotNull()
    vocab = most_frequent(counts.filter(is_seen), max_vocab_size).select(
        COLUMN_NAME, VALUE, INDEX
    )

    def count_feed_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("n_feed"))), lit(0))

    column_names_df = create_local_dataframe(
        feed.sparkSession, [(name,) for name in columns], f"{COLUMN_NAME} string"
    )
    return (
        counts.join(broadcast(vocab), [COLUMN_NAME, VALUE], "left")
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy(COLUMN_NAME)
        .agg(
            count_feed_rows(is_in_vocab).alias("n_known"),
            count_feed_rows(is_seen & ~is_in_vocab).alias("n_rare"),
            count_feed_rows(~is_seen).alias("n_unseen"),
            count(when(~is_seen, col(VALUE))).alias("n_new_values"),
        )
    )


def compute_score_drift(
    history: DataFrame, feed: DataFrame, n_bins: int = 10
) -> DataFrame:
    """Compute each score bin's row count and share in both tables, and its population stability index term ``psi``.

    Additive smoothing of 0.5 per bin keeps the index finite when a bin is empty.
    """
    binned = history.select(score_bin(n_bins), lit("history").alias("side")).union(
        feed.select(score_bin(n_bins), lit("feed"))
    )
    bins_sql = ", ".join(
        f"struct({bin_index} AS bin, count_if(bin = {bin_index} AND side = 'history') AS n_history, "
        f"count_if(bin = {bin_index} AND side = 'feed') AS n_feed)"
        for bin_index in range(n_bins)
    )
    total_exprs = (
        f"count_if(side = '{side}') AS all_{side}" for side in ("history", "feed")
    )
    bin_counts = binned.selectExpr(f"array({bins_sql}) AS bins", *total_exprs).select(
        "*", inline("bins")
    )
    history_share, feed_share = (
        (col(f"n_{side}") + 0.5) / (col(f"all_{side}") + n_bins / 2)
        for side in ("history", "feed")
    )
    metrics = {
        "history_share": history_share,
        "feed_share": feed_share,
        "psi": (feed_share - history_share) * log(feed_share / history_share),
    }
    return bin_counts.withColumns(metrics).select(
        "bin", "n_history", "n_feed", *metrics
    )
