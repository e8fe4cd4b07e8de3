"""Loading and merging the transaction and identity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskspark.functions.missing import replace_nan_with_null
from riskspark.functions.packing import pack_column_families
from riskspark.functions.sql_text import project
from riskspark.jobs.loading import (
    split_by_arrival_time,
    upsert_deliveries,
    read_inputs,
    write_merged_table,
)
from riskspark.operators.cells import union_part_reports
from riskspark.operators.joins import join_identities, build_join_report
from riskspark.operators.narrowing import INTEGER_BITS, narrow_fractions, type_plan
from riskspark.operators.selection import limit_by_key
from riskspark.plans import sql_parts as sql
from riskspark.schema import ID, IDENTITY_TYPES, LABEL, TRANSACTION_TYPES
from riskspark.sources.data_folder import DataFolder
from riskspark.workspace import new_shared_path


def load_merged_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the merged table with downcast types, then read it back with integers cast to their declared types."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_shared_path(spark, "load")
    inputs = read_inputs(
        spark, data.path("train_transaction"), data.path("train_identity")
    )
    merged_df = write_merged_table(*inputs, f"{output_dir}/merged")
    integer_types = {
        name: dtype
        for name, dtype in TRANSACTION_TYPES.items()
        if dtype in INTEGER_BITS
    }
    upcast_exprs = {
        name: f"{dtype}({name})"
        for name, dtype in integer_types.items()
        if name in merged_df.columns
    }
    return pack_column_families(project(merged_df, upcast_exprs))


MERGED_TABLE_SQL = f"WITH {sql.HISTORY_CTE} SELECT {sql.pack_stored_columns(sql.MERGED_TYPES, 'FLOAT')} FROM history"


def load_first_rows(spark: SparkSession, data_dir: str, limit: int = 5000) -> DataFrame:
    """Load the ``limit`` transactions with the lowest IDs, joined with identities, for quick experiments."""
    data = DataFolder(spark, data_dir)
    merged_df = join_identities(
        limit_by_key(data.transactions, ID, limit), data.identities, unique_ids=True
    )
    return pack_column_families(narrow_fractions(merged_df))


FIRST_ROWS_SQL = f"{MERGED_TABLE_SQL} ORDER BY transactionid LIMIT 5000"


def join_feed_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw feed tables as the loader does: duplicate keys fan out and overlapping columns get suffixes."""
    data = DataFolder(spark, data_dir)
    return pack_column_families(
        replace_nan_with_null(
            join_identities(data.table("feed_transaction"), data.table("feed_identity"))
        )
    )


JOINED_DELIVERIES_SQL = f"""
SELECT t.delivery_id AS delivery_id_x, t.received_dt AS received_dt_x, {sql.pack_stored_columns(TRANSACTION_TYPES)},
       i.delivery_id AS delivery_id_y, i.received_dt AS received_dt_y,
       {sql.pack_stored_columns({name: dtype for name, dtype in IDENTITY_TYPES.items() if name != ID})}
FROM feed_transaction t LEFT JOIN feed_identity i USING (transactionid)"""


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, duplicate keys and unmatched rows in the identity join, for the history and the feed."""
    data = DataFolder(spark, data_dir)

    def build_source_report(source: str) -> DataFrame:
        report_df = build_join_report(
            data.table(f"{source}_transaction"), data.table(f"{source}_identity")
        )
        return report_df.select(lit(source).alias("source"), "*")

    return build_source_report("train").union(build_source_report("feed"))


LOAD_REPORT_SQL = " UNION ALL ".join(
    f"""
(WITH t AS (SELECT transactionid FROM {source}_transaction), i AS (SELECT transactionid FROM {source}_identity)
 SELECT '{source}' AS source,
        (SELECT count(*) FROM t) AS transaction_rows,
        (SELECT count(*) FROM i) AS identity_rows,
        (SELECT count(*) FROM t LEFT JOIN i USING (transactionid)) AS merged_rows,
        (SELECT count(*) FROM (FROM t GROUP BY ALL HAVING count(*) > 1)) AS repeated_transaction_ids,
        (SELECT count(*) FROM (FROM i GROUP BY ALL HAVING count(*) > 1)) AS repeated_identity_ids,
        (SELECT count(*) FROM t ANTI JOIN i USING (transactionid)) AS rows_without_identity,
        (SELECT count(*) FROM i ANTI JOIN t USING (transactionid)) AS orphan_identity_rows)"""
    for source in ("train", "feed")
)


def narrow_type_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value range and narrowest storage type of each numeric column in the merged table."""
    transactions, *identities = DataFolder(spark, data_dir).history_parts()
    return union_part_reports(
        [transactions, *(df.drop(ID, LABEL) for df in identities)], type_plan
    )


TYPE_PLAN_SQL = f"""
WITH {sql.HISTORY_CTE}
SELECT column_name, min(value) AS min_value, max(value) AS max_value,
       CASE WHEN column_name NOT IN ('transactionid', 'isfraud', 'transactiondt', 'card1') THEN 'float'
            WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
            WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
            WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS target_type
FROM {sql.padded_unpivot_subquery("history", [ID, LABEL, *sql.NUMERIC_COLUMNS], sql.known)} GROUP BY column_name"""


def upsert_feed_into_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Upsert the feed into the history table in batches, then compact the table and read it back."""
    data = DataFolder(spark, data_dir)
    output_dir = output_dir or new_shared_path(spark, "upsert")
    batches = split_by_arrival_time(data.table("feed_transaction"), n_batches)
    history_table = upsert_deliveries(
        data.transactions, batches, f"{output_dir}/history"
    )
    history_table.compact()
    return pack_column_families(history_table.read())


CURRENT_HISTORY_SQL = f"""
SELECT {sql.pack_stored_columns(TRANSACTION_TYPES)}, delivery_id AS last_delivery_id
FROM (FROM train_transaction UNION ALL BY NAME FROM feed_transaction)
QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY delivery_id DESC NULLS LAST) = 1"""
