"""Categorical encoders with no cardinality limit. Their lookup tables grow with the data, so they stay DataFrames.

A lookup table has one row per ``column_name`` and ``value``, with numeric values stored as strings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from riskspark.functions.missing import to_string_sql
from riskspark.functions.sql_text import collection_literal
from riskspark.operators.cells import (
    COLUMN_NAME,
    VALUE,
    count_values,
    unpivot_strings_non_null,
)
from riskspark.operators.joins import left_join
from riskspark.operators.sliced_order import SlicedOrder
from riskspark.schema import get_categorical_features
from riskspark.workspace import BROADCAST_MAX_BYTES, materialize

ENTRY_OVERHEAD_BYTES = 48
MAX_INLINE_BYTES = 8 << 10


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count each non-missing value as ``n_rows``. Defaults to all categorical features."""
    columns = get_categorical_features(df) if columns is None else columns
    return count_values(unpivot_strings_non_null(df, columns), columns)


def build_frequency_table(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each value's count and its relative frequency among the column's non-missing values."""
    return with_frequencies(value_counts(train, columns))


def with_frequencies(counts: DataFrame) -> DataFrame:
    """Add ``frequency``: ``n_rows`` divided by the column total. The totals, one row per column, are broadcast."""
    totals = counts.groupBy(col(COLUMN_NAME).alias("_column")).agg(
        F.sum("n_rows").alias("_total")
    )
    joined = counts.join(broadcast(totals), col(COLUMN_NAME).eqNullSafe(col("_column")))
    return joined.select(
        *counts.columns, (col("n_rows") / col("_total")).alias("frequency")
    )


def with_frequency_features(
    df: DataFrame, frequencies: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_freq`` from the output of ``build_frequency_table``, with 0 for missing and unseen values."""
    lookup_table = frequencies.select(
        COLUMN_NAME, VALUE, col("frequency").cast("float")
    )
    return look_up(
        df,
        lookup_table,
        "frequency",
        {name: f"{name}_freq" for name in columns},
        default=0,
    )


def build_code_table(counts: DataFrame) -> DataFrame:
    """Assign each value from ``value_counts`` a zero-based ``code`` within its column, in code point order."""
    values = materialize(counts.select(COLUMN_NAME, VALUE))
    ranked = SlicedOrder.sampled(values, VALUE).scan(
        values.withColumn("one", lit(1)), [COLUMN_NAME], ["one"]
    )
    return ranked.select(
        COLUMN_NAME, VALUE, (col("one_so_far") - 1).cast("int").alias("code")
    )


def apply_ordinal_encoding(
    df: DataFrame, codes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace values with their codes from ``build_code_table``, with -1 for missing and unseen values."""
    return look_up(df, codes, "code", {name: name for name in columns}, default=-1)


def estimate_bytes_per_column(lookup_table: DataFrame) -> dict[str, int]:
    """Estimate the in-memory size of each column's entries in a lookup table."""
    entry_bytes = octet_length(VALUE) + ENTRY_OVERHEAD_BYTES
    return dict(lookup_table.groupBy(COLUMN_NAME).agg(F.sum(entry_bytes)).collect())


def look_up(
    df: DataFrame,
    lookup_table: DataFrame,
    result_column: str,
    output_columns: Mapping[str, str],
    default: float,
    max_inline_bytes: int = MAX_INLINE_BYTES,
    max_broadcast_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Look up each input column in ``output_columns`` and write ``result_column`` to its mapped output column.

    The strategy depends on the estimated size of each column's entries. Tiny lookups are inlined as map literals,
    small ones are broadcast, and large ones use a shuffle join that salts hot keys and nulls.
    """
    lookup_table = materialize(lookup_table)
    result_type = dict(lookup_table.dtypes)[result_column]
    sizes = estimate_bytes_per_column(lookup_table)

    inline_maps = {
        name: {} for name in output_columns if sizes.get(name, 0) <= max_inline_bytes
    }
    for row in lookup_table.filter(col(COLUMN_NAME).isin(list(inline_maps))).collect():
        inline_maps[row[COLUMN_NAME]][row[VALUE]] = row[result_column]

    dtypes = dict(df.dtypes)
    lookup_exprs = {}
    temp_columns = []
    for name, output_column in output_columns.items():
        lookup_key = F.expr(to_string_sql(name, dtypes[name]))
        if name in inline_maps:
            lookup_exprs[output_column] = collection_literal(
                inline_maps[name], f"map<string,{result_type}>"
            )[lookup_key]
            continue
        temp_column = f"_found_{len(temp_columns)}"
        entries = (
            lookup_table.filter(col(COLUMN_NAME) == name)
            .select(VALUE, result_column)
            .toDF("_key", temp_column)
        )
        keyed = df.withColumn("_key", lookup_key)
        if sizes[name] <= max_broadcast_bytes:
            df = keyed.join(broadcast(entries), "_key", "left")
        else:
            df = left_join(keyed, entries, ["_key"])
        lookup_exprs[output_column] = col(temp_column)
        temp_columns.append(temp_column)
    fallback = lit(default).cast(result_type)
    return df.withColumns(
        {
            output_column: coalesce(expr, fallback)
            for output_column, expr in lookup_exprs.items()
        }
    ).drop("_key", *temp_columns)
