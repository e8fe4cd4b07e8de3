"""Feature engineering, encoders and training tables. Encoders are fitted on the earliest 60% of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc

from riskspark.functions.features import with_basic_features
from riskspark.functions.packing import pack_column_families
from riskspark.jobs.training_tables import (
    DataOptions,
    TrainingRows,
    basic_feature_table,
    store_network_table,
    store_tree_table,
)
from riskspark.operators import dictionaries, vocabulary
from riskspark.operators.cells import union_part_reports
from riskspark.operators.joins import deduplicate_by_key
from riskspark.operators.scaling import Scaler
from riskspark.operators.vocabulary import Vocabulary
from riskspark.plans import sql_parts as sql
from riskspark.schema import DELIVERY_ID, ID, get_categorical_features
from riskspark.sources.data_folder import DataFolder
from riskspark.workspace import new_shared_path

HIGH_CARDINALITY = (
    "card1",
    "card2",
    "addr1",
    "p_emaildomain",
    "r_emaildomain",
    "deviceinfo",
)


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount, time, completeness and email provider features for each transaction."""
    data = DataFolder(spark, data_dir)
    return basic_feature_table(data.transactions, data.identities)


BASIC_FEATURES_SQL = f"WITH {sql.HISTORY_CTE} SELECT transactionid, {sql.feature_select_list(sql.MERGED_TYPES)} FROM history"


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each string column as consecutive integers in sorted value order, with -1 for null."""
    data = DataFolder(spark, data_dir)
    counts_df = union_part_reports(data.history_parts(), dictionaries.value_counts)
    history_df = data.history()
    columns = get_categorical_features(history_df)
    return dictionaries.apply_ordinal_encoding(
        history_df.selectExpr(ID, *columns),
        dictionaries.build_code_table(counts_df),
        columns,
    )


CATEGORY_CODES_SQL = f"""
WITH {sql.HISTORY_CTE}
SELECT transactionid, {sql.pivot_aggs(sql.STRING_COLUMNS, "if(value IS NULL, -1, place - 1)::INT")}
FROM (SELECT *, dense_rank() OVER (PARTITION BY column_name ORDER BY value NULLS LAST) AS place
      FROM {sql.unpivot_subquery("history", sql.STRING_COLUMNS, sql.as_text, ID)})
GROUP BY transactionid"""


def frequency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each value's relative frequency in the training set for the string columns and ``card1``."""
    parts = DataFolder(spark, data_dir).train_parts()
    return union_part_reports(
        parts,
        lambda part: dictionaries.build_frequency_table(
            part, get_categorical_features(part, ["card1"])
        ),
    )


FREQUENCIES_SQL = f"""
WITH {sql.HISTORY_CTE}
SELECT column_name, value, count(*) AS n_rows, n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS frequency
FROM {sql.unpivot_subquery("train", [*sql.STRING_COLUMNS, "card1"], sql.as_text)}
WHERE value IS NOT NULL GROUP BY column_name, value"""


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode the high-cardinality columns of all transactions using training set frequencies."""

    def get_high_cardinality_columns(df: DataFrame) -> list[str]:
        return [name for name in HIGH_CARDINALITY if name in df.columns]

    data = DataFolder(spark, data_dir)
    frequencies_df = union_part_reports(
        data.train_parts(),
        lambda part: dictionaries.build_frequency_table(
            part, get_high_cardinality_columns(part)
        ),
    )
    history_df = data.history()
    columns = get_high_cardinality_columns(history_df)
    return dictionaries.with_frequency_features(
        history_df.select(ID, *columns), frequencies_df, columns
    ).drop(*columns)


def _train_frequency_sql(name: str) -> str:
    value_sql = sql.known(name) if sql.MERGED_TYPES[name] == "double" else name
    train_count_sql = f"count({value_sql}) FILTER (split_name = 'train')"
    return f"({train_count_sql} OVER (PARTITION BY {value_sql}) / greatest({train_count_sql} OVER (), 1))::FLOAT AS {name}_freq"


FREQUENCY_FEATURES_SQL = f"""
WITH {sql.HISTORY_CTE} SELECT transactionid, {", ".join(map(_train_frequency_sql, HIGH_CARDINALITY))} FROM history"""


def numeric_state_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, mean and standard deviation used to impute and scale each numeric feature."""
    return union_part_reports(
        DataFolder(spark, data_dir).train_parts(),
        lambda part: Scaler.fit(part).table(spark),
    )


NUMERIC_STATE_SQL = f"""
WITH {sql.HISTORY_CTE}, {sql.scales("train", sql.NUMERIC_COLUMNS)}
SELECT column_name, n_values, median, mean, deviation FROM scales"""


def impute_and_scale_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the numeric columns of each delivery using training set statistics."""
    data = DataFolder(spark, data_dir)
    scaler = Scaler.fit(data.train_transactions())
    numeric_df = data.table("feed_transaction").selectExpr(
        DELIVERY_ID, ID, *scaler.columns
    )
    return deduplicate_by_key(
        pack_column_families(scaler.apply(numeric_df)), [DELIVERY_ID], asc(ID)
    )


SCALED_FEED_SQL = f"""
WITH {sql.HISTORY_CTE}, {sql.FEED_CTE}, {sql.scales("train", sql.TRANSACTION_NUMERIC_COLUMNS)}
SELECT delivery_id, transactionid, {sql.packed(sql.TRANSACTION_NUMERIC_COLUMNS, "scaled['{}']".format)}
FROM (SELECT delivery_id, transactionid,
             map(list(column_name), list(((coalesce(value, median) - mean) / deviation)::FLOAT)) AS scaled
      FROM {sql.unpivot_subquery("deliveries", sql.TRANSACTION_NUMERIC_COLUMNS, sql.known, "delivery_id, transactionid")}
      JOIN scales USING (column_name) GROUP BY ALL)"""


def vocabulary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each string column's most frequent training values and their vocabulary indices."""
    return vocabulary.most_frequent(
        union_part_reports(
            DataFolder(spark, data_dir).train_parts(), vocabulary.word_counts
        )
    )


VOCABULARY_SQL = f"WITH {sql.HISTORY_CTE}, {sql.vocabulary_cte('train', sql.STRING_COLUMNS)} FROM words WHERE vocab_index <= 199"


def vocabulary_encode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the string columns of incoming transactions as vocabulary indices, with 0 for rare and unseen values."""
    data = DataFolder(spark, data_dir)
    counts_df = union_part_reports(data.train_parts(), vocabulary.word_counts)
    feed_df = data.feed()
    vocab = Vocabulary.from_counts(counts_df, get_categorical_features(feed_df))
    return vocab.apply(feed_df.selectExpr(ID, *vocab.columns))


INDEXED_FEED_SQL = f"""
WITH {sql.HISTORY_CTE}, {sql.FEED_CTE}, {sql.vocabulary_cte("train", sql.STRING_COLUMNS)}
SELECT transactionid, {sql.pivot_aggs(sql.STRING_COLUMNS, "if(vocab_index <= 199, vocab_index, 0)")}
FROM {sql.unpivot_subquery("feed", sql.STRING_COLUMNS, sql.as_word, ID)} LEFT JOIN words USING (column_name, value)
GROUP BY transactionid"""


def embedding_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding table dimensions for each string feature, including the email provider features."""
    parts = [
        with_basic_features(part) for part in DataFolder(spark, data_dir).train_parts()
    ]
    return union_part_reports(
        parts,
        lambda part: vocabulary.embedding_table(part, get_categorical_features(part)),
    )


EMBEDDING_SIZES_SQL = f"""
WITH {sql.HISTORY_CTE}, featured AS (SELECT *, {sql.feature_select_list({})} FROM train)
SELECT column_name, count(DISTINCT value) AS n_distinct, (least(n_distinct, 199) + 1)::INT AS n_categories,
       least(round(1.6 * pow(n_categories, 0.56)), 50)::INT AS embedding_dim
FROM {sql.padded_unpivot_subquery("featured", sql.STRING_FEATURE_COLUMNS, sql.as_word)} GROUP BY column_name"""


def _build_time_split_rows(spark: SparkSession, data_dir: str) -> TrainingRows:
    data = DataFolder(spark, data_dir)
    return TrainingRows.build(
        data.transactions,
        data.identities,
        DataOptions(strategy="time"),
        unique_ids=True,
    )


def build_tree_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tree model's training table: joined columns, derived features, time-based split and class weights."""
    output_dir = output_dir or new_shared_path(spark, "training-table")
    return pack_column_families(
        store_tree_table(
            _build_time_split_rows(spark, data_dir), f"{output_dir}/tree_table"
        )
    )


TREE_TABLE_SQL = f"""
WITH {sql.HISTORY_CTE}
SELECT {sql.pack_stored_columns(sql.MERGED_TYPES, "FLOAT")}, {sql.feature_select_list(sql.MERGED_TYPES)}, split_name,
       if(isfraud = 1, (SELECT sum(1 - isfraud) / greatest(sum(isfraud), 1) FROM train), 1) AS weight
FROM history"""


def build_neural_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each transaction as a vector of scaled numeric features and a vector of vocabulary indices."""
    output_dir = output_dir or new_shared_path(spark, "training-table")
    return store_network_table(
        _build_time_split_rows(spark, data_dir).stored(), f"{output_dir}/network_table"
    )


def _cast_to_float_sql(name: str) -> str:
    return (
        f"{sql.known(name)}::FLOAT AS {name}"
        if sql.MERGED_TYPES[name] == "double"
        else name
    )


NETWORK_TABLE_SQL = f"""
WITH {sql.HISTORY_CTE},
featured AS (
    SELECT {", ".join(map(_cast_to_float_sql, sql.MERGED_TYPES))}, {sql.feature_select_list(sql.MERGED_TYPES)}, split_name
    FROM history),
fitted AS (FROM featured WHERE split_name = 'train'),
{sql.scales("fitted", sql.NUMERIC_FEATURE_COLUMNS)}, {sql.vocabulary_cte("fitted", sql.STRING_FEATURE_COLUMNS)},
numbers AS (
    SELECT transactionid, list(((coalesce(value, median) - mean) / deviation)::FLOAT
                               ORDER BY list_position({sql.NUMERIC_FEATURE_COLUMNS}, column_name)) AS x_num
    FROM {sql.unpivot_subquery("featured", sql.NUMERIC_FEATURE_COLUMNS, sql.known, ID)}
    JOIN scales USING (column_name) GROUP BY ALL),
codes AS (
    SELECT transactionid, list(if(vocab_index <= 199, vocab_index, 0)
                               ORDER BY list_position({sql.STRING_FEATURE_COLUMNS}, column_name)) AS x_cat
    FROM {sql.unpivot_subquery("featured", sql.STRING_FEATURE_COLUMNS, sql.as_word, ID)}
    LEFT JOIN words USING (column_name, value) GROUP BY ALL)
SELECT transactionid, isfraud, split_name, x_num, x_cat
FROM featured JOIN numbers USING (transactionid) JOIN codes USING (transactionid)"""
