"""Single-pass approximate column statistics for tables where exact statistics are too expensive."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, posexplode, spark_partition_id

from riskspark.batches import Batches, chunks, map_batches
from riskspark.functions.missing import (
    FLOAT_TYPES,
    MISSING_PLACEHOLDER,
    number_sql,
    to_string_sql,
)
from riskspark.functions.sql_text import quoted
from riskspark.operators.cells import COLUMN_NO, VALUE, column_name, reindex_by_column

# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
# A KLL sketch of this size has a normalized rank error of at most 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8_192
TASKS_PER_MERGE = 64


def estimate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``n_values`` and an approximate ``median`` with a rank error of at most 0.1%."""
    sketches_df = _build_merged_sketches(
        df,
        map(number_sql, columns),
        build=f"kll_sketch_agg_double({{0}}, {QUANTILE_SKETCH_SIZE})",
        merge=f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})",
    )
    summary_df = sketches_df.selectExpr(
        COLUMN_NO, "n_values", "kll_sketch_get_quantile_double(sketch, 0.5D) AS median"
    )
    return reindex_by_column(summary_df, columns, zero=["n_values", "median"])


def estimate_cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``n_values`` and approximate distinct count."""
    dtypes = dict(df.dtypes)
    sketches_df = _build_merged_sketches(
        df,
        (
            number_sql(name) if dtypes[name] in FLOAT_TYPES else quoted(name)
            for name in columns
        ),
        # Hash the values first because the HLL sketch does not support doubles and ignores empty strings.
        build=f"hll_sketch_agg(if({{0}} IS NULL, NULL, xxhash64({{0}})), {DISTINCT_SKETCH_BITS})",
        merge="hll_union_agg(sketch)",
    )
    summary_df = sketches_df.selectExpr(
        COLUMN_NO, "n_values", "hll_sketch_estimate(sketch) AS approx_distinct"
    )
    return reindex_by_column(summary_df, columns, zero=["n_values", "approx_distinct"])


def _build_merged_sketches(
    df: DataFrame, value_exprs: Iterable[str], build: str, merge: str
) -> DataFrame:
    """Return ``n_values`` and ``sketch`` for each SQL expression with at least one non-null value.

    Sketches are merged in two stages, first across adjacent partitions and then by column, so that no single
    task receives all of them.
    """
    agg_structs = ", ".join(
        f"struct(count({expr}), {build.format(expr)})" for expr in value_exprs
    )
    agg_array = F.expr(
        f"CAST(array({agg_structs}) AS array<struct<n_values: bigint, sketch: binary>>)"
    )
    return (
        df.withColumn("_team", floor(spark_partition_id() / TASKS_PER_MERGE))
        .groupBy("_team")
        .agg(agg_array.alias("figures"))
        .select(posexplode("figures").alias(COLUMN_NO, "figures"))
        .select(COLUMN_NO, "figures.*")
        .filter(col("n_values") > 0)
        .groupBy(COLUMN_NO)
        .agg(F.sum("n_values").alias("n_values"), F.expr(merge).alias("sketch"))
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], n_rows: int, support: float = 1 / 200
) -> DataFrame:
    """Return all values that occur at least ``support * n_rows`` times, and none that occur under half as often.

    Each chunk emits only the values whose frequency within it exceeds ``support / 4``. This avoids shuffling
    the long tail and undercounts by at most ``support / 4 * n_rows``. Nulls are counted as the string
    ``missing``.
    """
    dtypes = dict(df.dtypes)
    epsilon = support / 4

    def count_frequent_values(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            for column_no, column in enumerate(chunk.columns):
                value_counts = pc.value_counts(column.fill_null(MISSING_PLACEHOLDER))
                values, counts = value_counts.filter(
                    pc.greater(value_counts.field("counts"), epsilon * len(column))
                ).flatten()
                column_indices = pa.repeat(
                    pa.scalar(column_no, pa.int32()), len(values)
                )
                yield pa.record_batch(
                    [column_indices, values, counts], names=[COLUMN_NO, VALUE, "n_rows"]
                )

    strings_df = df.selectExpr(
        *(f"{to_string_sql(name, dtypes[name])} AS {quoted(name)}" for name in columns)
    )
    return (
        map_batches(
            strings_df,
            count_frequent_values,
            f"{COLUMN_NO} int, {VALUE} string, n_rows bigint",
        )
        .groupBy(COLUMN_NO, VALUE)
        .agg(F.sum("n_rows").alias("approx_count"))
        .filter(col("approx_count") >= (support - epsilon) * n_rows)
        .select(column_name(columns), VALUE, "approx_count")
    )
