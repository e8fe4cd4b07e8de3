"""Tests for stored tables, upserts and the shared workspace."""

from itertools import permutations
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from riskspark import files, workspace
from riskspark.operators.id_ranges import RangePartitionedTable
from riskspark.plans import loading
from riskspark.sinks.keyed_table import KeyedTable
from riskspark.sinks.stored_table import StoredTable, overwrite_table
from tests.comparing import assert_matches_sql, get_physical_plan

VERSIONED_SCHEMA = "key bigint, version bigint, text string"


def ids(table):
    return sorted(row.id for row in table.read().collect())


def test_replace_and_append(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2))
    table.replace(spark.range(5, 7), notes={"origin": {"rows": 2}})
    table.append(spark.range(9, 10))
    reopened = StoredTable(spark, str(tmp_path))
    assert ids(reopened) == [5, 6, 9]
    assert reopened.note("origin") == {"rows": 2}


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(50).select(
                when(col("id") < 49, col("id")).otherwise(raise_error("stop"))
            )
        )
    assert ids(table) == [0, 1, 2]
    table.replace(spark.range(1))
    assert ids(StoredTable(spark, str(tmp_path))) == [0]


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    for batch_id in (0, 1, 1):
        StoredTable(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    assert ids(StoredTable(spark, str(tmp_path))) == [0, 1]
    with pytest.raises(RuntimeError, match="ahead of the stream"):
        StoredTable(spark, str(tmp_path)).append(spark.range(1), 0)


def test_compaction_between_batches_preserves_both(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key", "version")
    table.upsert(spark.createDataFrame([(1, 1, "a")], VERSIONED_SCHEMA), batch_id=0)
    table.compact()
    assert table.has_batch(0)
    table.upsert(spark.createDataFrame([(2, 1, "b")], VERSIONED_SCHEMA), batch_id=1)
    assert sorted(table.read().collect()) == [(1, 1, "a"), (2, 1, "b")]


def test_job_removes_only_its_own_superseded_writes(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    overwrite_table(spark.range(1), str(tmp_path))
    table = StoredTable(spark, str(tmp_path))
    for _ in range(4):
        table.replace(spark.range(2))
    assert [write.number for write in table.writes()] == [0, 3, 4]
    assert (tmp_path / "notes.txt").exists()
    with pytest.raises(FileExistsError):
        files.ManagedDirectory(spark, str(tmp_path))


@pytest.mark.parametrize("max_pending", [1, 16])
def test_upserts_are_commutative_and_idempotent(spark, tmp_path, max_pending):
    batches = [
        [(1, 5, "old"), (3, 1, "a"), (3, 2, "b")],
        [(1, 9, None), (4, -7, "new")],
    ]
    for i, order in enumerate(permutations(batches)):
        table = KeyedTable(
            spark, str(tmp_path / str(i)), "key", "version", max_pending=max_pending
        )
        table.start_from(
            spark.createDataFrame(
                [(1, None, "first"), (2, None, "first")], VERSIONED_SCHEMA
            )
        )
        for batch in (*order, order[0]):
            table.upsert(spark.createDataFrame(batch, VERSIONED_SCHEMA))
        assert sorted(table.read().collect()) == [
            (1, 9, None),
            (2, None, "first"),
            (3, 2, "b"),
            (4, -7, "new"),
        ]


def test_small_upserts_rewrite_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key", "version", max_pending=1, range_rows=10
    )
    table.start_from(
        spark.range(-20, 30).selectExpr("id AS key", "0L AS version", "'first' AS text")
    )
    initial_files = set(table.read().inputFiles())
    for version in range(1, 5):
        table.upsert(
            spark.createDataFrame(
                [(-1, version, "changed"), (99, version, "new")], VERSIONED_SCHEMA
            )
        )
    df = KeyedTable(spark, str(tmp_path), "key", "version").read()
    assert {path.split("/")[-2] for path in initial_files ^ set(df.inputFiles())} == {
        "key_range=-1",
        "key_range=9",
    }
    assert df.count() == 51 and sorted(df.filter("version > 0").collect()) == [
        (-1, 4, "changed"),
        (99, 4, "new"),
    ]
    assert len(table.folders_in_use()) == 2 and len(table.writes()) <= 4


def test_key_lookup_prunes_partitions(spark, tmp_path):
    df = spark.range(0, 5000, 100).selectExpr("id AS key", "0L AS version")
    keys_df = spark.createDataFrame([(100,), (101,), (4900,), (-7,)], "key bigint")
    keyed_table = KeyedTable(spark, str(tmp_path), "key", "version", range_rows=10)
    keyed_table.start_from(df)
    static_table = RangePartitionedTable.of(df, "key", range_rows=10)
    results = [table.look_up(keys_df) for table in (keyed_table, static_table)]
    assert all(sorted(result.collect()) == [(100, 0), (4900, 0)] for result in results)
    assert len(
        results[0].inputFiles()
    ) == 2 and "PartitionFilters: [key_range" in get_physical_plan(results[1])


def test_tombstoned_key_is_absent_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key", "version", retired=col("text") == "gone"
    )
    table.start_from(
        spark.createDataFrame([(1, 0, "a"), (2, 0, "b")], VERSIONED_SCHEMA)
    )
    table.upsert(
        spark.createDataFrame([(1, 1, "gone"), (3, 1, "gone")], VERSIONED_SCHEMA)
    )
    assert table.read().collect() == [(2, 0, "b")]
    table.compact()
    assert table.read().collect() == [(2, 0, "b")]


def test_upsert_job_can_be_rerun_with_different_batch_count(spark, odd_dir, tmp_path):
    loading.upsert_feed_into_history(spark, odd_dir, str(tmp_path), n_batches=3)
    merged = loading.upsert_feed_into_history(
        spark, odd_dir, str(tmp_path), n_batches=2
    )
    assert_matches_sql(merged, loading.CURRENT_HISTORY_SQL, odd_dir)


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    (file,) = workspace.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_scratch_scope_removes_only_dirs_created_inside_it(spark):
    outer_dir = Path(workspace.create_scratch_dir(spark))
    with workspace.scratch_scope():
        inner_dir = Path(workspace.create_scratch_dir(spark))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()


@pytest.mark.parametrize(
    ("max_rows", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_limit(spark, configure, max_rows, join):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined = spark.range(100).join(
        workspace.broadcast_if_small(spark.range(10), max_rows), "id"
    )
    assert join in get_physical_plan(joined) and joined.count() == 10


def test_concurrent_actions_preserve_order_and_propagate_errors(spark):
    assert workspace.run_concurrently(
        spark, [spark.range(size).count for size in (3, 1, 2)]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
