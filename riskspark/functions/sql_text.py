"""Helpers for wide projections.

Projections over hundreds of columns are built as SQL strings, because passing a string to the JVM is much faster
than building a tree of Column calls. Data values are never interpolated into SQL; see ``collection_literal``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, lit


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Return SQL for a double literal with no loss of precision."""
    return f"double('{float(value)!r}')"


def collection_literal(value: Any, data_type: str) -> Column:
    """Build an array or map literal, passed to the JVM as a single JSON string that the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def project(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns in a single projection, given a mapping of column names to SQL expressions."""
    columns = {name: quoted(name) for name in df.columns}
    columns.update(
        {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*columns.values())
