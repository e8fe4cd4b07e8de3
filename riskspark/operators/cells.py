"""Unpivot wide tables to long format so that one aggregation covers all columns in a single scan.

Values are cleaned after unpivoting. One expression per column would make the generated method too large for the
JVM to compile, and several times slower.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from riskspark.functions.missing import MISSING_PLACEHOLDER, number_sql, to_string_sql
from riskspark.functions.sql_text import collection_literal, quoted
from riskspark.workspace import run_concurrently

COLUMN_NO = "column_no"
COLUMN_NAME = "column_name"
VALUE = "value"


def unpivot_columns(
    df: DataFrame,
    value_exprs: Iterable[str],
    data_type: str,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per input row and SQL expression, with ``keep_cols``, ``column_no`` and ``value``."""
    array_expr = f"CAST(array({', '.join(value_exprs)}) AS array<{data_type}>)"
    return df.selectExpr(*keep_cols, f"{array_expr} AS _row").selectExpr(
        *keep_cols, f"posexplode(_row) AS ({COLUMN_NO}, {VALUE})"
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, with missing values as null."""
    long_df = unpivot_columns(
        df, (f"double({quoted(name)})" for name in columns), "double", keep_cols
    )
    return long_df.withColumn(VALUE, expr(number_sql(VALUE)))


def unpivot_numeric_non_null(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles, dropping missing values."""
    return unpivot_numeric(df, columns, keep_cols).filter(col(VALUE).isNotNull())


def unpivot_strings(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns as strings, with missing values as null."""
    dtypes = dict(df.dtypes)
    return unpivot_columns(
        df, (to_string_sql(name, dtypes[name]) for name in columns), "string", keep_cols
    )


def unpivot_strings_non_null(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns as strings, dropping missing values."""
    return unpivot_strings(df, columns, keep_cols).filter(col(VALUE).isNotNull())


def unpivot_strings_filled(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns as strings, filling missing values with the placeholder ``missing``."""
    return unpivot_strings(df, columns, keep_cols).fillna(MISSING_PLACEHOLDER, [VALUE])


def select_as_doubles(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` as doubles, then ``keep_cols``, keeping the wide format for column-wise processing."""
    return df.selectExpr(
        *(f"double({quoted(name)}) AS {quoted(name)}" for name in columns), *keep_cols
    )


def count_values(long_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and ``value``. Map-side aggregation avoids skew from frequent values."""
    counts_df = long_df.groupBy(COLUMN_NO, VALUE).agg(count("*").alias("n_rows"))
    return counts_df.select(column_name(columns), VALUE, "n_rows")


def column_name(columns: Sequence[str]) -> Column:
    """Return an expression that maps ``column_no`` to its column name."""
    return collection_literal(list(columns), "array<string>")[col(COLUMN_NO)].alias(
        COLUMN_NAME
    )


def reindex_by_column(
    summary_df: DataFrame, columns: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Replace ``column_no`` with the column name and add a row for each column missing from the summary.

    ``summary_df`` must have at most one row per column. Nulls in the columns listed in ``zero`` are filled with 0.
    """
    index_df = summary_df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        f"int(id) AS {COLUMN_NO}"
    )
    metric_cols = [name for name in summary_df.columns if name != COLUMN_NO]
    reindexed_df = index_df.join(broadcast(summary_df), COLUMN_NO, "left").select(
        column_name(columns), *metric_cols
    )
    return reindexed_df.fillna(0, list(zero))


def union_part_reports(
    parts: Sequence[DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a per-column report concurrently on each part of a vertically partitioned table and union the results."""
    reports = run_concurrently(
        parts[0].sparkSession, [partial(report_fn, part) for part in parts]
    )
    return reduce(DataFrame.union, reports)
