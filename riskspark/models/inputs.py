"""Load saved models and prepare their input columns for scoring tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, struct, to_json

from riskspark.batches import as_numbers, pack_binary_rows, unpack_binary_rows
from riskspark.functions.missing import MISSING_PLACEHOLDER, to_string_sql
from riskspark.functions.sql_text import quoted

UNKNOWN_CODE = 0
MISSING_CODE = -1
NUMBER_PREFIX = "_number_"
TEXT_PREFIX = "_text_"
PACKED_COLUMNS = ("_numbers", "_lengths", "_texts")

CategoryLookups = Mapping[str, Callable[[pa.Array], np.ndarray]]


@dataclass(frozen=True)
class ModelInputs:
    """A model's numeric features, and its categorical features with their vocabularies."""

    numeric: Sequence[str]
    categorical: Sequence[tuple[str, Sequence[str]]]

    @property
    def features(self) -> list[str]:
        """All feature names, numeric first and then categorical."""
        return [*self.numeric, *(name for name, _ in self.categorical)]

    @property
    def column_names(self) -> list[str]:
        """The column names of ``features`` in a task's record batches."""
        prefixes = [NUMBER_PREFIX] * len(self.numeric) + [TEXT_PREFIX] * len(
            self.categorical
        )
        return [prefix + name for prefix, name in zip(prefixes, self.features)]

    def before(self, look_ups: CategoryLookups) -> ModelInputs:
        """Return the raw inputs a task needs when it derives the numeric features in ``look_ups`` from strings."""
        lookup_inputs = [(name, ()) for name in self.numeric if name in look_ups]
        return ModelInputs(
            [name for name in self.numeric if name not in look_ups],
            [*self.categorical, *lookup_inputs],
        )

    def looked_up(
        self, batch: pa.RecordBatch, look_ups: CategoryLookups
    ) -> pa.RecordBatch:
        """Append the numeric features derived by ``look_ups`` to a batch of the raw inputs listed by ``before``."""
        for name in look_ups.keys() & self.numeric:
            batch = batch.append_column(
                NUMBER_PREFIX + name,
                pa.array(look_ups[name](batch[TEXT_PREFIX + name])),
            )
        return batch

    def numbers(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Return one array per numeric feature, with NaN for missing values."""
        return [as_numbers(batch[NUMBER_PREFIX + name]) for name in self.numeric]

    def codes(self, batch: pa.RecordBatch, null_as_word: bool) -> list[np.ndarray]:
        """Encode each categorical feature as 1-based vocabulary indices, with ``UNKNOWN_CODE`` for unseen values.

        Nulls are looked up as ``MISSING_PLACEHOLDER`` if ``null_as_word`` is set, else encoded as ``MISSING_CODE``.
        """
        columns = []
        for name, vocabulary in self.categorical:
            values = batch[TEXT_PREFIX + name]
            values = values.fill_null(MISSING_PLACEHOLDER) if null_as_word else values
            indices = pc.add(
                pc.index_in(values, pa.array(vocabulary, values.type)), 1
            ).fill_null(UNKNOWN_CODE)
            columns.append(
                pc.if_else(values.is_null(), MISSING_CODE, indices)
                .to_numpy()
                .astype(np.intp)
            )
        return columns

    def pack(self, batch: pa.RecordBatch) -> list[pa.Array]:
        """Serialize each row into ``PACKED_COLUMNS``: numeric values, string lengths and concatenated strings."""
        texts = [
            batch[TEXT_PREFIX + name].cast(pa.binary()) for name, _ in self.categorical
        ]
        lengths = [
            pc.binary_length(column).fill_null(MISSING_CODE).to_numpy()
            for column in texts
        ]
        non_null_texts = [
            pa.repeat(b"", batch.num_rows),
            *(column.fill_null(b"") for column in texts),
        ]
        return [
            pack_binary_rows(self.numbers(batch), batch.num_rows),
            pack_binary_rows(lengths, batch.num_rows, np.int32),
            pc.binary_join_element_wise(*non_null_texts, b""),
        ]

    def unpack(self, batch: pa.RecordBatch, prefix: str = "") -> dict[str, pa.Array]:
        """Deserialize the packed columns whose names start with ``prefix``. This is the inverse of ``pack``."""
        numbers, lengths, texts = (batch[prefix + name] for name in PACKED_COLUMNS)
        lengths = unpack_binary_rows(lengths, len(self.categorical), np.int32)
        offsets = np.append(0, lengths.clip(0).cumsum())
        content = b"".join(texts.to_numpy(zero_copy_only=False))
        flat_strings = pa.LargeStringArray.from_buffers(
            lengths.size, pa.py_buffer(offsets), pa.py_buffer(content)
        )
        flat_indices = np.arange(lengths.size).reshape(lengths.shape)
        columns = [
            pa.array(column)
            for column in unpack_binary_rows(numbers, len(self.numeric)).T.copy()
        ]
        columns += [
            flat_strings.take(pa.array(idx, mask=length == MISSING_CODE))
            for idx, length in zip(flat_indices.T, lengths.T)
        ]
        return dict(zip(self.column_names, columns))


def select_inputs(
    df: DataFrame, models: Sequence[ModelInputs], keep: Sequence[str]
) -> DataFrame:
    """Select the columns in ``keep`` and the models' input columns."""
    return df.selectExpr(*map(quoted, keep), *input_sql(df, models))


def input_sql(
    df: DataFrame, models: Sequence[ModelInputs], prefix: str = ""
) -> list[str]:
    """Build SQL expressions that read each model input from column ``prefix + feature``, or null if it is absent."""
    dtypes, exprs = dict(df.dtypes), {}

    def numeric_sql(column: str) -> str:
        return (
            f"try_cast({quoted(column)} AS double)"
            if column in dtypes
            else "double(NULL)"
        )

    def string_sql(column: str) -> str:
        return (
            to_string_sql(column, dtypes[column])
            if column in dtypes
            else "string(NULL)"
        )

    for model in models:
        exprs.update(
            {NUMBER_PREFIX + name: numeric_sql(prefix + name) for name in model.numeric}
        )
        exprs.update(
            {
                TEXT_PREFIX + name: string_sql(prefix + name)
                for name, _ in model.categorical
            }
        )
    return [f"{sql} AS {quoted(name)}" for name, sql in exprs.items()]


def load_in_parts(
    model: DataFrame, key: str, part_bytes: int
) -> Iterator[list[Mapping[str, Any]]]:
    """Yield a model table's rows, ordered by their unique ``key``, in parts of at most roughly ``part_bytes``."""
    row_sizes = sorted(model.select(key, octet_length(to_json(struct("*")))).collect())
    parts, current_bytes = [], 0
    for row_key, size in row_sizes:
        if not parts or current_bytes + size > part_bytes:
            parts.append([])
            current_bytes = 0
        parts[-1].append(row_key)
        current_bytes += size
    for part_keys in parts:
        yield model.filter(
            col(key).between(part_keys[0], part_keys[-1])
        ).toArrow().sort_by(key).to_pylist()
