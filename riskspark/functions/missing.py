"""Missing-value handling. NaN is normalized to null, and categorical nulls can be filled with a placeholder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskspark.functions.sql_text import project, quoted

MISSING_PLACEHOLDER = "missing"
FLOAT_TYPES = ("float", "double")


def number_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double, normalizing NaN to null and -0.0 to 0.0."""
    return f"(nanvl(double({quoted(name)}), NULL) + 0.0D)"


def to_string_sql(name: str, data_type: str) -> str:
    """Return SQL that casts a column to string, formatting equal numbers identically regardless of their type."""
    if data_type not in FLOAT_TYPES:
        return f"string({quoted(name)})"
    number = number_sql(name)
    return f"if({number} % 1 = 0 AND abs({number}) < 9e18, string(bigint({number})), string({number}))"


def to_filled_string_sql(name: str, data_type: str = "string") -> str:
    """Return SQL that casts a column to string and fills nulls with the placeholder ``missing``."""
    return f"coalesce({to_string_sql(name, data_type)}, '{MISSING_PLACEHOLDER}')"


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [(name, dtype) for name, dtype in df.dtypes if dtype in FLOAT_TYPES]
    return project(
        df,
        {
            name: f"nanvl({quoted(name)}, {dtype}(NULL))"
            for name, dtype in float_columns
        },
    )
