"""CSV exports that any CSV reader can load directly from the output directory."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskspark import files
from riskspark.sources.csv_files import CSV_OPTIONS, read_csv
from riskspark.workspace import run_concurrently

TYPES_FILE = "_types.json"


class CsvTable:
    """A directory of CSV part files, one per task and each with a header, plus a JSON file of column types.

    A new export is written to a staging directory and replaces the previous one only once it is complete. The previous
    files are archived in ``_replaced``, which Spark's readers skip.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def exists(self) -> bool:
        """Return whether the directory contains a complete export."""
        return files.exists(self.spark, f"{self.folder}/{TYPES_FILE}")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the export with ``df``, creating the directory if needed."""
        write_id = uuid.uuid4().hex
        staging_dir = files.ManagedDirectory(
            self.spark, f"{self.folder}/_incoming_{write_id}"
        )
        try:
            df.write.mode("append").options(**CSV_OPTIONS).csv(staging_dir.path)
            # Move the types file out first and write it last, so an interrupted swap never looks like a complete export.
            self._move(
                f"{self.folder}/{TYPES_FILE}", f"{self.folder}/_replaced/{write_id}"
            )
            self._move(
                f"{self.folder}/part-*.csv", f"{self.folder}/_replaced/{write_id}"
            )
            self._move(f"{staging_dir.path}/part-*.csv", self.folder)
            files.write_json(self.spark, f"{self.folder}/{TYPES_FILE}", dict(df.dtypes))
        finally:
            staging_dir.remove()

    def read(self) -> DataFrame:
        """Read the export with its original types. No file needs splitting, so multiline mode preserves newlines."""
        column_types = files.read_json(self.spark, f"{self.folder}/{TYPES_FILE}")
        return read_csv(
            self.spark, [f"{self.folder}/part-*.csv"], column_types, multi_line=True
        )

    def _move(self, pattern: str, target_dir: str) -> None:
        paths = files.glob_paths(self.spark, pattern)
        move_tasks = [
            partial(
                files.rename,
                self.spark,
                path,
                f"{target_dir}/{path.rpartition('/')[2]}",
            )
            for path in paths
        ]
        run_concurrently(self.spark, move_tasks)
