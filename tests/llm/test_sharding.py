"""Tests for sharding, checked against a reference extendible hash that splits one bucket at a time."""

import random

from riskspark.llm import queries
from riskspark.llm.directory import ADDRESS_BITS, HashDirectory
from riskspark.llm.sharding import assign_shards, write_shards
from riskspark.workspace import create_local_dataframe
from tests.brute_force import group_by
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, to_multiset
from tests.odd_tables import read_records


def reference_shard_assignment(entries, capacity, bucket=1):
    if (
        sum(load for _, load in entries) <= capacity
        or len({address for address, _ in entries}) == 1
    ):
        return {address: bucket for address, _ in entries}
    entries_by_bit = group_by(
        entries, lambda entry: entry[0] >> (ADDRESS_BITS - bucket.bit_length()) & 1
    )
    assignments = (
        reference_shard_assignment(child_entries, capacity, 2 * bucket + bit)
        for bit, child_entries in entries_by_bit.items()
    )
    return {
        address: bucket_id
        for assignment in assignments
        for address, bucket_id in assignment.items()
    }


def test_directory_buckets_match_reference(spark):
    rng = random.Random(0)
    skewed_entries = [
        (2**59 + 2**38, 90),
        (2**59 + 2**39, 90),
        (5, 300),
        (5, 1),
        (2**60 - 1, 0),
    ]
    entries = [
        (rng.getrandbits(ADDRESS_BITS), rng.randint(0, 30)) for _ in range(300)
    ] + skewed_entries
    df = create_local_dataframe(spark, entries, "address long, load long")
    located_rows = HashDirectory.plan(df, 100).locate(df, df.address, "place").collect()
    assert len(located_rows) == len(entries)
    assert {
        row.address: row.place.bucket for row in located_rows
    } == reference_shard_assignment(entries, 100)
    assert len({row.place.page_depth for row in located_rows}) > 1


def test_edge_case_rows_round_trip_and_only_unsplittable_shards_are_oversized(
    spark, tmp_path
):
    docs = documents(spark, make_edge_case_rows())
    sharded_df = write_shards(docs, str(tmp_path / "shards"), max_bytes=2000)
    assert to_multiset(sharded_df.select(docs.columns).collect()) == to_multiset(
        docs.collect()
    )
    shards = group_by(sharded_df.collect(), lambda row: row.shard_id)
    assert {path.name for path in tmp_path.glob("shards/shard_id=*")} == {
        f"shard_id={shard_id}" for shard_id in shards
    }
    for shard_id, rows in shards.items():
        n_bytes = sum(len((row.text or "").encode()) for row in rows)
        assert {(row.shard_prefix, row.shard_bytes, row.oversized) for row in rows} == {
            (f"{shard_id:b}"[1:], n_bytes, n_bytes > 2000)
        }
        assert n_bytes <= 2000 or len({row[:2] for row in rows}) == 1


def test_adding_documents_only_splits_existing_shards(spark):
    rows = [(doc_id, generate_text(doc_id, 10)) for doc_id in range(600)]
    before, after = (
        dict(
            assign_shards(documents(spark, input_rows, n_partitions), 3000)
            .select("doc_id", "shard_prefix")
            .collect()
        )
        for input_rows, n_partitions in ((rows[:500], 2), (rows, 5))
    )
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before.items())
    assert 0 < sum(after[doc_id] != prefix for doc_id, prefix in before.items()) < 400


def test_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).collect() == []


def test_query_returns_each_document_once(spark, small_dir):
    rows = queries.hash_sharding(spark, small_dir).collect()
    assert (
        len({row.doc_id for row in rows})
        == len(rows)
        == len(read_records(small_dir, "documents"))
    )
    for shard in group_by(rows, lambda row: row.shard_id).values():
        assert sum(row.n_bytes for row in shard) == shard[0].shard_bytes
