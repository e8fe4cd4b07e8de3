"""Line-by-line parser for raw CSV exports with inconsistent headers or malformed lines.

The input has one row per line: ``file_name`` (``FOLDER/transaction.csv`` or ``FOLDER/identity.csv``),
a 1-based ``line_no``, and ``line_text``. Each line is joined to its file's header and parsed independently in
the JVM, so a file of any size is distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
    zip_with,
)

from riskspark import files
from riskspark.functions.csv_text import (
    field_value_sql,
    parse_header,
    parse_integer,
    parse_number,
    split_fields,
)
from riskspark.functions.sql_text import collection_literal
from riskspark.operators.joins import left_join
from riskspark.schema import ID, IDENTITY_TYPES, LABEL, TRANSACTION_TYPES
from riskspark.sources.csv_files import inferred_type, type_inference_aggs
from riskspark.workspace import broadcast_if_small, materialize

FILE_NAME = "file_name"
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"
DECLARED_TYPES = {"transaction": TRANSACTION_TYPES, "identity": IDENTITY_TYPES}
NUMERIC_TYPES = ("double", "bigint", "tinyint")
# Headers are broadcast for up to this many files. Above that, lines are shuffled, with large files split across tasks.
MAX_BROADCAST_HEADERS = 20_000


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of ``folder/*/*.csv``. Each block of a large file is read and numbered by its own task."""
    pattern = f"{folder.rstrip('/')}/*/*.csv"
    if not files.exists(spark, pattern):
        raise FileNotFoundError(f"there are no exports {pattern}")
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    lines_df = materialize(
        spark.read.text(pattern).select(
            substring_index(path, "/", -2).alias(FILE_NAME),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy(FILE_NAME, "block").agg(
        count("*").alias("n_lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy(FILE_NAME).orderBy("block"))
    offsets_df = blocks_df.select(
        FILE_NAME, "block", (last_line_no - col("last_serial")).alias("shift")
    )
    return lines_df.join(offsets_df, [FILE_NAME, "block"]).selectExpr(
        FILE_NAME, "serial + shift AS line_no", "line_text"
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file that has a header, with its ``file_kind`` and canonical column names in ``header``."""
    file_kind = regexp_replace(substring_index(FILE_NAME, "/", -1), r"\.csv\z", "")
    header_lines_df = lines_df.filter((col("line_no") == 1) & (col("line_text") != ""))
    return header_lines_df.select(
        FILE_NAME,
        file_kind.alias("file_kind"),
        parse_header(col("line_text")).alias("header"),
    )


def _parse_data_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Split the non-empty lines below each header into a ``fields`` string array, with NA tokens as null."""
    data_lines_df = lines_df.filter((col("line_no") > 1) & (col("line_text") != ""))
    return (
        left_join(
            data_lines_df,
            broadcast_if_small(headers_df, MAX_BROADCAST_HEADERS),
            [FILE_NAME],
        )
        .filter(col("file_kind").isNotNull())
        .withColumn("fields", split_fields(col("line_text")))
        .withColumn(
            "fields", expr(f"transform(fields, field -> {field_value_sql('field')})")
        )
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each data line against the declared schema for its ``file_kind``.

    ``reason`` is null for a valid line, and otherwise the first failed check: ``too_many_fields``, ``bad_number``
    (with ``bad_column``) or ``no_id``. ``values`` holds the string values in declared column order, and only
    rejected lines keep their ``line_text``.
    """
    columns_by_kind = collection_literal(
        {kind: list(types) for kind, types in DECLARED_TYPES.items()},
        "map<string,array<string>>",
    )
    declared_columns = columns_by_kind[col("file_kind")]
    fields = col("fields")
    positions = col("positions")
    layouts_df = (
        _parse_headers(lines_df)
        .filter(declared_columns.isNotNull())
        .select(
            FILE_NAME,
            "file_kind",
            transform("header", _type_code).alias("type_codes"),
            transform(
                declared_columns, lambda name: _position(col("header"), name)
            ).alias("positions"),
        )
    )
    first_invalid_index = _position(
        zip_with(fields, col("type_codes"), _is_invalid_value), lit(True)
    )
    parsed_df = _parse_data_lines(lines_df, layouts_df).withColumn(
        "first_broken", first_invalid_index
    )

    has_extra_fields = size(fields) > size("type_codes")
    has_bad_number = col("first_broken") >= 0
    bad_column = get(declared_columns, _position(positions, col("first_broken")))
    validation_result = struct(
        when(has_extra_fields, "too_many_fields")
        .when(has_bad_number, "bad_number")
        .when(
            get(fields, positions[_position(declared_columns, lit(ID))]).isNull(),
            "no_id",
        )
        .alias("reason"),
        when(has_bad_number & ~has_extra_fields, bad_column).alias("bad_column"),
        transform(positions, lambda position: get(fields, position)).alias("values"),
    )
    # The generator blocks predicate pushdown, which would otherwise split the line again for every reference.
    validated_df = parsed_df.select(
        FILE_NAME,
        "file_kind",
        "line_no",
        "line_text",
        inline(F.array(validation_result)),
    )
    return validated_df.withColumn(
        "line_text", when(col("reason").isNotNull(), col("line_text"))
    )


def _position(array: Column, element: Column) -> Column:
    """Return the 0-based index of ``element`` in ``array``, or -1 if it is not found."""
    return array_position(array, element).cast("int") - 1


def _type_code(name: Column) -> Column:
    """Return the index of a column's type in ``NUMERIC_TYPES``, null for strings. One-byte codes keep headers small."""
    type_codes = {
        kind: {
            column: NUMERIC_TYPES.index(data_type)
            for column, data_type in types.items()
            if data_type != "string"
        }
        for kind, types in DECLARED_TYPES.items()
    }
    return collection_literal(type_codes, "map<string,map<string,tinyint>>")[
        col("file_kind")
    ][name]


def _is_invalid_value(text: Column, type_code: Column) -> Column:
    is_invalid = when(text.isNull() | type_code.isNull(), False)
    for code, data_type in enumerate(NUMERIC_TYPES):
        parsed_value = (
            parse_number(text)
            if data_type == "double"
            else parse_integer(text, data_type)
        )
        is_invalid = is_invalid.when(type_code == code, parsed_value.isNull())
    return is_invalid


def get_accepted_rows(validated_df: DataFrame, file_kind: str) -> DataFrame:
    """Return the valid rows for ``file_kind``, with ``file_name`` and the declared columns cast to their types."""
    types = DECLARED_TYPES[file_kind]
    cast_exprs = (
        f"CAST(`values`[{position}] AS {types[name]}) AS {name}"
        for position, name in enumerate(types)
    )
    return validated_df.filter(
        col("reason").isNull() & (col("file_kind") == file_kind)
    ).selectExpr(FILE_NAME, *cast_exprs)


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their source file, line number and rejection reason."""
    return validated_df.filter(col("reason").isNotNull()).select(
        FILE_NAME, "line_no", "reason", "bad_column", "line_text"
    )


def compute_file_counts(validated_df: DataFrame) -> DataFrame:
    """Count accepted and rejected lines per file, plus the distinct IDs and fraud labels among the accepted lines."""
    is_accepted = col("reason").isNull()

    def get_accepted_integer(name: str) -> Column:
        positions = {
            kind: list(types).index(name)
            for kind, types in DECLARED_TYPES.items()
            if name in types
        }
        raw_value = get(
            "values", collection_literal(positions, "map<string,int>")[col("file_kind")]
        )
        return when(is_accepted, raw_value).cast("bigint")

    return validated_df.groupBy(FILE_NAME).agg(
        count_if(is_accepted).alias("n_accepted"),
        count("reason").alias("n_rejected"),
        count_distinct(get_accepted_integer(ID)).alias("n_ids"),
        count_if(get_accepted_integer(LABEL) == 1).alias("n_fraud"),
    )


def infer_types(lines_df: DataFrame) -> DataFrame:
    """Return field counts and the inferred type per file kind and column. Lines with too many fields are skipped."""
    headers_df = _parse_headers(lines_df)
    group_keys = ("file_kind", "column_name")
    fields_df = (
        _parse_data_lines(lines_df, headers_df)
        .select("file_kind", "header", explode(F.array("fields")).alias("fields"))
        .filter(size("fields") <= size("header"))
        .select(
            "file_kind",
            inline(arrays_zip("header", "fields")).alias("column_name", "text"),
        )
    )
    stats_df = fields_df.groupBy(*group_keys).agg(*type_inference_aggs(col("text")))
    count_columns = stats_df.columns[len(group_keys) :]
    zero_counts_df = headers_df.select(
        "file_kind",
        explode("header").alias("column_name"),
        *(lit(0).alias(c) for c in count_columns),
    )
    totals_df = (
        stats_df.unionByName(zero_counts_df)
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    return totals_df.select(
        *group_keys, "n_values", "n_missing", "n_not_numbers", inferred_type()
    )
