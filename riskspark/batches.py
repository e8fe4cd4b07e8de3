"""Helpers for processing Arrow batches with NumPy inside Spark tasks."""

from __future__ import annotations

import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

CHUNK_BYTES = 32 << 20

Batches = Iterator[pa.RecordBatch]

_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it does not have to be installed on them."""
    package_dir = Path(__file__).parent
    # Spark serves added files from this directory for the application's lifetime, including to new executors.
    zip_path = Path(SparkFiles.getRootDirectory(), f"{package_dir.name}-modules.zip")
    with _SHIP_LOCK:
        # If the package is not a directory, it was imported from an archive that --py-files already distributed.
        if zip_path.exists() or not package_dir.is_dir():
            return
        with zipfile.ZipFile(zip_path, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        spark.sparkContext.addPyFile(zip_path.resolve().as_uri())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with this package available on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Run ``applyInArrow`` with this package available on the executors. The caller must bound the group size."""
    ship_package(df.sparkSession)
    return df.groupBy(*group_cols).applyInArrow(func, schema)


def chunks(batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES) -> Batches:
    """Concatenate batches into chunks of about ``max_bytes``, for operations whose output grows with batch count."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= max_bytes:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def as_numbers(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column of doubles to a NumPy array, with nulls as NaN."""
    return column.to_numpy(zero_copy_only=False)


def list_array_to_matrix(column: pa.ListArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = column.flatten().to_numpy()
    return values.reshape(len(column), len(values) // max(len(column), 1))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column of lists. Inverse of ``list_array_to_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def pack_binary_rows(
    columns: Sequence[np.ndarray], n_rows: int, dtype: type = np.float64
) -> pa.Array:
    """Pack each row into a single binary value, which Spark copies in bulk rather than element by element."""
    rows = np.array(columns, dtype).reshape(len(columns), n_rows).T.copy()
    return pa.array([row.tobytes() for row in rows], pa.binary())


def unpack_binary_rows(
    packed: pa.Array, n_columns: int, dtype: type = np.float64
) -> np.ndarray:
    """Unpack the output of ``pack_binary_rows`` into a matrix with one row per binary value."""
    return np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(packed), n_columns)
