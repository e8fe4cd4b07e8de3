"""Storage for intermediate results that tolerates executor loss.

Lineage is only ever truncated by writing a table to the directory set in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from riskspark import files

BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_BYTES = 32 << 20
REPARTITION_MIN_BYTES = 1 << 20
REPARTITION_MAX_BYTES = 512 << 20
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

Result = TypeVar("Result")

_scoped_folders: ContextVar[list[files.ManagedDirectory] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="riskspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared scratch directory that is removed when the enclosing ``scratch_scope`` ends, or else at exit."""
    scratch_dir = files.ManagedDirectory(spark, new_shared_path(spark, "scratch"))
    scoped_dirs = _scoped_folders.get()
    if scoped_dirs is None:
        scratch_dir.remove_at_exit()
    else:
        scoped_dirs.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch directories this thread creates inside the block, so they do not accumulate in long-running jobs."""
    scoped_dirs = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch table and read it back. Unlike a checkpoint, the result supports column pruning."""
    return _write_and_read(df, create_scratch_dir(df.sparkSession), partition_by)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but remove the scratch table when the block exits."""
    scratch_dir = files.ManagedDirectory(
        df.sparkSession, new_shared_path(df.sparkSession, "scratch")
    )
    try:
        yield _write_and_read(df, scratch_dir.path, ())
    finally:
        scratch_dir.remove()


def _write_and_read(df: DataFrame, path: str, partition_by: Sequence[str]) -> DataFrame:
    df.write.mode("append").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def open_writers(spark: SparkSession, n_partitions: int) -> Iterator[None]:
    """Temporarily let each task write up to ``n_partitions`` partitions concurrently instead of sorting by partition."""
    previous_limit = spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)
    # Add one because Spark falls back to sorting as soon as it reaches the limit.
    spark.conf.set(
        MAX_CONCURRENT_WRITERS_KEY, max(int(previous_limit), n_partitions + 1)
    )
    try:
        yield
    finally:
        spark.conf.set(MAX_CONCURRENT_WRITERS_KEY, previous_limit)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Evaluate a DataFrame that is expected to be small and prepare it for a join.

    The result is broadcast only if it is within the row and byte limits. Otherwise it is materialized as a scratch
    table and Spark chooses the join strategy.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > BROADCAST_MAX_BYTES:
        return materialize(df)
    local_df = df.sparkSession.createDataFrame(head, df.schema)
    # Skip the hint below the auto-broadcast threshold: it is redundant, and Spark warns about hints not used in a join.
    return local_df if is_broadcastable(local_df) else broadcast(local_df)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow from a small number of tuples, such as fitted statistics."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark also uses to choose broadcast joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_small_scan(
    df: DataFrame, *keys: str, min_bytes: int = REPARTITION_MIN_BYTES
) -> DataFrame:
    """Repartition a small scan whose few row groups would leave most cores idle. Return other scans unchanged."""
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    n_cores = spark.sparkContext.defaultParallelism
    if not min_bytes <= size_bytes <= REPARTITION_MAX_BYTES:
        return df
    n_tasks = 0
    for uri in df.inputFiles():
        n_tasks += files.count_row_groups(spark, uri) if uri.endswith(".parquet") else 1
        if 3 * n_tasks > n_cores:
            return df
    return df.repartition(n_cores, *keys)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
