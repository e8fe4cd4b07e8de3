"""Packing of numbered column groups into arrays to make wide results more compact."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskspark.functions.sql_text import quoted
from riskspark.schema import COLUMN_GROUPS


def pack_column_families(df: DataFrame) -> DataFrame:
    """Replace each complete numbered column group with an array, e.g. ``c1_to_c14``, at its first column's position."""
    columns = {name: quoted(name) for name in df.columns}
    for group in COLUMN_GROUPS:
        if all(name in columns for name in group):
            columns[group[0]] = (
                f"array({', '.join(group)}) AS {group[0]}_to_{group[-1]}"
            )
            for name in group[1:]:
                del columns[name]
    return df.selectExpr(*columns.values())
