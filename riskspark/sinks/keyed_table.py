"""A merge-on-read table with one row per key, maintained by upserts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from riskspark import files
from riskspark.functions.sql_text import quoted
from riskspark.operators.id_ranges import (
    KEY_RANGE,
    ROWS_PER_RANGE,
    repartition_by_key_range,
    compute_range_width,
    collect_key_ranges,
    semi_join_on_key,
)
from riskspark.operators.joins import deduplicate_by_key, disable_broadcast_if_large
from riskspark.sinks.stored_table import FULL, PART, StoredTable, Commit
from riskspark.workspace import broadcast_if_small, materialize, scratch_scope

MAX_PENDING_BATCHES = 16
LAYOUT_METADATA_KEY = "layout"


class KeyedTable(StoredTable):
    """Keeps the row with the highest ``version`` per integer ``key`` (lowest with ``keep_lowest``); nulls rank last.

    Upserts are idempotent and order-independent. Each upsert writes only its own rows. Pending batches are merged on
    read and compacted every ``max_pending`` batches. The table is partitioned by key range, and compaction rewrites
    only the partitions that changed, referencing the directories of earlier commits for the rest. A top-ranked row that
    matches ``retired`` is a tombstone: it deletes its key and is itself dropped during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str,
        version: str,
        keep_lowest: bool = False,
        retired: Column | None = None,
        max_pending: int = MAX_PENDING_BATCHES,
        range_rows: int = ROWS_PER_RANGE,
    ) -> None:
        super().__init__(spark, folder, [KEY_RANGE])
        self.key = key
        self.version = version
        self.keep_lowest = keep_lowest
        self.is_live = lit(True) if retired is None else ~retired
        self.max_pending = max_pending
        self.range_rows = range_rows

    def start_from(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self._store_ranges(
            df, compute_range_width(df, self.key, self.range_rows), kept=[]
        )

    def upsert(self, updates_df: DataFrame, batch_id: int | None = None) -> None:
        """Insert new keys and fully replace rows superseded by ``updates_df``, whose versions must be non-null."""
        self.append(self._winners(updates_df), batch_id)
        if len(self._pending()) >= self.max_pending:
            self.compact()

    def compact(self) -> None:
        """Merge pending batches into the affected partitions, so that reading the table is a plain scan."""
        if not self._pending():
            return
        updates_df = self._scan(self._pending())
        range_dirs = self.range_folders()
        width = (
            self.note(LAYOUT_METADATA_KEY)["width"]
            if range_dirs
            else compute_range_width(updates_df, self.key, self.range_rows)
        )
        affected_ranges = collect_key_ranges(updates_df, self.key, width)
        with scratch_scope():
            merged_df = self._merged(
                range_dirs[range_id] for range_id in affected_ranges & range_dirs.keys()
            )
            self._store_ranges(
                merged_df,
                width,
                [
                    range_dirs[range_id]
                    for range_id in range_dirs.keys() - affected_ranges
                ],
            )

    def read(self) -> DataFrame:
        """Return the current row for each key, including pending batches."""
        return self._merged(self.range_folders().values())

    def look_up(self, batch_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``batch_df``, pruning unrelated partitions."""
        range_dirs = self.range_folders()
        batch_ranges = (
            collect_key_ranges(
                batch_df, self.key, self.note(LAYOUT_METADATA_KEY)["width"]
            )
            if range_dirs
            else set()
        )
        candidates_df = self._scan_ranges(
            range_dirs[range_id] for range_id in batch_ranges & range_dirs.keys()
        )
        if self._pending():
            candidates_df = candidates_df.unionByName(self._scan(self._pending()))
        return self._winners(
            semi_join_on_key(candidates_df, batch_df, self.key)
        ).filter(self.is_live)

    def range_folders(self) -> dict[int, str]:
        """Map each key range to its partition directory as of the last compaction, relative to the table root."""
        commits = self.current()
        if not commits or commits[0].kind != FULL:
            return {}
        written_dirs = (
            "/".join(path.split("/")[-2:])
            for path in files.glob_paths(self.spark, f"{commits[0].path}/{KEY_RANGE}=*")
        )
        return {
            int(path.rpartition("=")[2]): path
            for path in (*self.note(LAYOUT_METADATA_KEY)["kept"], *written_dirs)
        }

    def folders_in_use(self) -> set[str]:
        """Return the directory names of current commits and of earlier commits that still hold a referenced partition."""
        return super().folders_in_use() | {
            path.partition("/")[0] for path in self.range_folders().values()
        }

    def _pending(self) -> list[Commit]:
        return [commit for commit in self.current() if commit.kind == PART]

    def _store_ranges(self, df: DataFrame, width: int, kept: Sequence[str]) -> None:
        self.replace(
            repartition_by_key_range(df, self.key, width),
            notes={LAYOUT_METADATA_KEY: {"width": width, "kept": sorted(kept)}},
        )

    def _scan_ranges(self, range_dirs: Iterable[str]) -> DataFrame:
        paths = [f"{self.folder}/{name}" for name in range_dirs]
        return (
            self.spark.read.schema(self._schema(self.current()))
            .parquet(*paths)
            .drop(KEY_RANGE)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        sort_order = asc_nulls_last if self.keep_lowest else desc_nulls_last
        return deduplicate_by_key(df, [self.key], sort_order(self.version))

    def _merged(self, range_dirs: Iterable[str]) -> DataFrame:
        """Apply pending batches to the given partitions. A small set of changed keys is broadcast to avoid a shuffle."""
        base_df = self._scan_ranges(range_dirs)
        if not self._pending():
            return base_df
        stored_versions_df = disable_broadcast_if_large(base_df).select(
            col(self.key).alias("_key"), col(self.version).alias("_held")
        )
        version = col(self.version)
        is_stale = (
            col("_held") <= version if self.keep_lowest else col("_held") >= version
        )
        updates_df = self._winners(self._scan(self._pending()))
        upserts_df = materialize(
            updates_df.join(
                stored_versions_df, (col("_key") == col(self.key)) & is_stale, "anti"
            )
        )
        unchanged_df = base_df.join(
            broadcast_if_small(upserts_df.select(self.key)), self.key, "anti"
        )
        return unchanged_df.selectExpr(*map(quoted, base_df.columns)).unionByName(
            upserts_df.filter(self.is_live)
        )
