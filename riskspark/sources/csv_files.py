"""Reader for well-formed CSV files, with pandas-style NA tokens and type inference.

Use ``export_lines`` for exports that may contain malformed lines or inconsistent headers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    bool_and,
    col,
    count,
    count_if,
    format_string,
    lower,
    raise_error,
    when,
)

from riskspark.functions.csv_text import (
    NUMBER_PATTERN,
    canonical_name,
    field_value_sql,
    parse_integer,
    split_fields,
)
from riskspark.functions.sql_text import project, quoted
from riskspark.operators.cells import COLUMN_NO, VALUE, unpivot_columns

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CORRUPT_RECORD_COLUMN = "_uneven_line"


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    types: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that share a header. Inferring types for columns not in ``types`` takes one extra pass.

    Short lines are padded with nulls. A line with more fields than the header raises an error, because its values may
    be misaligned. ``multi_line`` allows line breaks inside quoted fields, but makes the files non-splittable.
    """
    raw_df = _read_checked_fields(
        spark, paths, {"multiLine": True, "lineSep": "\n"} if multi_line else {}
    )
    string_df = raw_df.selectExpr(
        *(
            f"{field_value_sql(quoted(c))} AS {quoted(canonical_name(c))}"
            for c in raw_df.columns
        )
    )
    declared_types = {
        name: data_type
        for name, data_type in (types or {}).items()
        if name in string_df.columns
    }
    column_types = declared_types | _infer_types(
        string_df, [name for name in string_df.columns if name not in declared_types]
    )
    return project(
        string_df,
        {
            name: f"CAST({quoted(name)} AS {data_type})"
            for name, data_type in column_types.items()
        },
    )


def _read_checked_fields(
    spark: SparkSession, paths: Sequence[str], options: Mapping[str, object]
) -> DataFrame:
    """Read all fields as strings, failing on lines with more fields than the header.

    Column pruning is disabled because Spark only reports a field count mismatch as a corrupt record when it parses
    every field.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, **options, enforceSchema=False, columnPruning=False
    )
    header_schema = reader.csv(list(paths)).schema
    df = reader.csv(
        list(paths),
        header_schema[:].add(CORRUPT_RECORD_COLUMN, "string"),
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    corrupt_record = col(CORRUPT_RECORD_COLUMN)
    first_field = col(quoted(header_schema.names[0]))
    error_message = format_string(
        "the CSV line that begins with %s has more fields than its header: %s",
        first_field,
        corrupt_record,
    )
    field_count_check = when(
        array_size(split_fields(corrupt_record)) > len(header_schema),
        raise_error(error_message),
    ).otherwise(True)
    return df.where(field_count_check).drop(CORRUPT_RECORD_COLUMN)


def _infer_types(string_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    types = dict.fromkeys(columns, "double")
    if columns:
        stats_df = (
            unpivot_columns(string_df, map(quoted, columns), "string")
            .groupBy(COLUMN_NO)
            .agg(
                *type_inference_aggs(col(VALUE)),
                bool_and(lower(VALUE).isin("true", "false")).alias("is_boolean"),
            )
        )
        inferred_df = stats_df.select(
            COLUMN_NO, when(col("is_boolean"), "boolean").otherwise(inferred_type())
        )
        types.update(
            {
                columns[column_no]: data_type
                for column_no, data_type in inferred_df.collect()
            }
        )
    return types


def type_inference_aggs(value: Column) -> list[Column]:
    """Return the aggregate expressions used by ``inferred_type``. Missing fields must be null in ``value``."""
    return [
        count(value).alias("n_values"),
        count_if(value.isNull()).alias("n_missing"),
        count_if(~value.rlike(NUMBER_PATTERN)).alias("n_not_numbers"),
        count(parse_integer(value)).alias("n_integers"),
    ]


def inferred_type() -> Column:
    """Infer ``string`` if any value is non-numeric, ``bigint`` if all are non-null integers, and otherwise ``double``."""
    is_integer = (
        (col("n_values") > 0)
        & (col("n_missing") == 0)
        & (col("n_integers") == col("n_values"))
    )
    data_type = (
        when(col("n_not_numbers") > 0, "string")
        .when(is_integer, "bigint")
        .otherwise("double")
    )
    return data_type.alias("inferred_type")
