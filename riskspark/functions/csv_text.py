"""Column expressions for parsing CSV fields, missing-value tokens, numbers and headers.

Fields are comma-separated and may be enclosed in double quotes, with embedded quotes escaped by doubling.
Backslashes are literal and whitespace is not trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Tokens treated as null, matching the default NA values in pandas.read_csv.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

INTEGER_PATTERN = r"\A[+-]?\d++\z"
NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def canonical_name(header_name: str) -> str:
    """Normalize a header name by lowercasing it and replacing ``id-`` with ``id_``."""
    return header_name.lower().replace("id-", "id_")


def parse_header(line: Column) -> Column:
    """Parse a header line into an array of canonical column names."""
    return split_fields(replace(lower(line), lit("id-"), lit("id_")))


def split_fields(line: Column) -> Column:
    """Split a line into fields and unquote them. Lines without quotes use a plain comma split."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    inner = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def field_value_sql(field: str) -> str:
    """Return SQL for a field's value, with missing-value tokens mapped to null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return f"if({field} IN ({tokens}), NULL, {field})"


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or null. Stricter than a cast, which accepts ``12f`` or `` 12``."""
    value = text.try_cast("double")
    return when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < float("inf")), value)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer as ``data_type``, returning null if it is malformed or overflows."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
