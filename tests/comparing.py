"""Helpers for comparing DataFrames with DuckDB results over the same files and for checking query plans."""

from __future__ import annotations

import io
import math
import re
import threading
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from riskspark.sources.data_folder import TABLE_NAMES

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}

_explain_lock = threading.Lock()


def run_sql(
    query: str, data_dir: str | Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(query)
        return [
            (name, _to_spark_type(str(dtype)))
            for name, dtype in zip(result.columns, result.types)
        ], result.fetchall()


def _to_spark_type(duckdb_type: str) -> str:
    return (
        f"array<{_to_spark_type(duckdb_type[:-2])}>"
        if duckdb_type.endswith("[]")
        else SPARK_TYPES.get(duckdb_type, duckdb_type.lower())
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert df.dtypes == expected_dtypes
    assert_same_rows(
        df.collect(),
        expected_rows,
        [1e-6 if "float" in dtype else 1e-9 for _, dtype in expected_dtypes],
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with _explain_lock, redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_scalable_plan(df: DataFrame, earlier_plans: Iterable[str] = ()) -> None:
    """Reject Cartesian and nested loop joins, row-at-a-time UDFs, and single-partition shuffles without partial aggregation."""
    plan = "\n\n".join([*earlier_plans, get_physical_plan(df)])
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    nodes = plan.split("\n\n")
    for previous_node, node in zip(nodes, nodes[1:]):
        assert "SinglePartition" not in node or "partial_" in previous_node, node


def assert_same_rows(
    actual: Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerances: Sequence[float] | None = None,
) -> None:
    """Assert that the rows match in any order, comparing floats with a per-column relative and absolute tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        cells = zip(
            actual_row,
            expected_row,
            tolerances or [1e-9] * len(expected_row),
            strict=True,
        )
        mismatches = [
            (index, a, b)
            for index, (a, b, tolerance) in enumerate(cells)
            if not _is_close(a, b, tolerance)
        ]
        assert (
            not mismatches
        ), f"row {tuple(expected_row)[:4]} differs in (column, got, wanted): {mismatches}"


def _is_close(a: Any, b: Any, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(value: Any) -> tuple:
    if isinstance(value, list | tuple):
        return (2, tuple(map(_sort_key, value)))
    return (0,) if value is None else (1, value)
