"""Tables with atomic overwrite and append, built only on Spark's file writer.

Each write goes to a new numbered subdirectory, such as ``0000000003-full-5f0c1d2e``, and is committed once Spark
writes its ``_SUCCESS`` marker. The table consists of the last ``full`` commit plus the ``part`` commits after it.
Unlike an in-place overwrite, a job that fails midway leaves the previous version readable, and files from earlier
runs are superseded rather than deleted. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskspark import files
from riskspark.functions.sql_text import quoted

FULL, PART = "full", "part"
SCHEMA_METADATA_KEY = "schema"
SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<path>.*/(?P<number>\d{10})-(?P<kind>full|part)(-batch(?P<batch>\d+))?-\w+)/_SUCCESS"
)


class Commit(NamedTuple):
    """A completed write. ``last_batch`` is the ID of the latest micro-batch in the table as of this commit."""

    number: int
    kind: str
    last_batch: int | None
    path: str

    @classmethod
    def of(cls, marker_match: re.Match) -> Commit:
        """Build a commit from a ``SUCCESS_MARKER_PATTERN`` match."""
        batch_id = marker_match["batch"]
        return cls(
            int(marker_match["number"]),
            marker_match["kind"],
            None if batch_id is None else int(batch_id),
            marker_match["path"],
        )


class StoredTable:
    """A Parquet table in ``folder``.

    Streaming jobs pass their ``batch_id`` with each write to make it idempotent: a micro-batch that is replayed
    after a restart is detected and skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.partition_by = partition_by
        self._own_current: list[files.ManagedDirectory] = []
        self._own_superseded: list[files.ManagedDirectory] = []

    def writes(self) -> list[Commit]:
        """Return all commits, oldest first."""
        marker_matches = map(
            SUCCESS_MARKER_PATTERN.fullmatch,
            files.glob_paths(self.spark, f"{self.folder}/*-*-*/_SUCCESS"),
        )
        return [Commit.of(match) for match in marker_matches if match]

    def current(self) -> list[Commit]:
        """Return the commits that make up the current snapshot."""
        commits = self.writes()
        return commits[
            max(
                (i for i, commit in enumerate(commits) if commit.kind == FULL),
                default=0,
            ) :
        ]

    def folders_in_use(self) -> set[str]:
        """Return the names of the subdirectories still in use. Other numbered subdirectories can be deleted."""
        return {commit.path.rpartition("/")[2] for commit in self.current()}

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self.writes())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed. A stream can only replay its last batch."""
        last_batch_id = self._last_write().last_batch
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.folder} is ahead of the stream, whose checkpoint must have been lost"
            )
        return batch_id == last_batch_id

    def read(self) -> DataFrame:
        """Read the current snapshot; later writes do not change the returned DataFrame."""
        return self._scan(self.current())

    def note(self, name: str) -> Any:
        """Read a metadata entry stored with the last overwrite."""
        return files.read_json(self.spark, f"{self.current()[0].path}/_{name}.json")

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the table with ``df``. ``notes`` is metadata stored as JSON and committed atomically with the rows."""
        self._write(df, FULL, batch_id, notes or {})

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._write(df, PART, batch_id, {})

    def _last_write(self) -> Commit:
        commits = self.writes()
        return commits[-1] if commits else Commit(-1, FULL, None, self.folder)

    def _schema(self, commits: Sequence[Commit]) -> StructType:
        if not commits:
            raise FileNotFoundError(f"no completed write in {self.folder}")
        return StructType.fromJson(
            files.read_json(
                self.spark, f"{commits[0].path}/_{SCHEMA_METADATA_KEY}.json"
            )
        )

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        schema = self._schema(commits)
        df = self.spark.read.schema(schema).parquet(
            *(commit.path for commit in commits)
        )
        # Restore the column order, since Spark moves partition columns to the end.
        return (
            df
            if df.columns == schema.names
            else df.selectExpr(*map(quoted, schema.names))
        )

    def _write(
        self, df: DataFrame, kind: str, batch_id: int | None, notes: Mapping[str, Any]
    ) -> None:
        if batch_id is not None and self.has_batch(batch_id):
            return
        last_commit = self._last_write()
        last_batch_id = last_commit.last_batch if batch_id is None else batch_id
        label = kind if last_batch_id is None else f"{kind}-batch{last_batch_id}"
        commit_dir = files.ManagedDirectory(
            self.spark,
            f"{self.folder}/{last_commit.number + 1:010d}-{label}-{uuid.uuid4().hex[:8]}",
        )
        for name, content in {
            **notes,
            SCHEMA_METADATA_KEY: df.schema.jsonValue(),
        }.items():
            files.write_json(self.spark, f"{commit_dir.path}/_{name}.json", content)
        writer = df.write.partitionBy(
            *(name for name in self.partition_by if name in df.columns)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).mode(
            "append"
        ).parquet(commit_dir.path)
        if kind == FULL:
            self._retire_own_writes()
        self._own_current.append(commit_dir)

    def _retire_own_writes(self) -> None:
        """Delete this instance's superseded commits so they do not accumulate in a long-running job.

        Deletion is deferred by one overwrite to give active readers time to finish.
        """
        for directory in self._own_superseded:
            directory.remove()
        in_use = self.folders_in_use()
        owned_dirs = self._own_current
        self._own_current = [
            directory
            for directory in owned_dirs
            if directory.path.rpartition("/")[2] in in_use
        ]
        self._own_superseded = [
            directory for directory in owned_dirs if directory not in self._own_current
        ]


def overwrite_table(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and read it back."""
    table = StoredTable(df.sparkSession, folder, partition_by)
    table.replace(df)
    return table.read()
