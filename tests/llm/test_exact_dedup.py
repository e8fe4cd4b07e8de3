"""Tests for exact deduplication and its hash index, checked against a dict-based reference."""

import hashlib
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from riskspark.llm import queries
from riskspark.llm.directory import ADDRESS_BITS
from riskspark.llm.exact_dedup import TextIndex, drop_exact_copies, find_exact_copies
from tests.brute_force import group_by
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    rank,
    run_reference_sql,
    to_multiset,
)


def normalised(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def reference_exact_dedup(rows):
    for text, group in group_by(rows, lambda row: normalised(row[1])).items():
        keep_id = min((doc_id for doc_id, _ in group), key=rank)
        for doc_id, _ in group:
            yield doc_id, keep_id, len(group), doc_id == keep_id, hashlib.sha256(
                text.encode()
            ).hexdigest()


def test_query_matches_reference_sql(spark, medium_dir):
    assert to_multiset(
        queries.exact_dedup(spark, medium_dir).collect()
    ) == run_reference_sql(queries.EXACT_DEDUP_SQL, medium_dir)


def test_edge_case_rows_match_reference(spark):
    assert to_multiset(
        find_exact_copies(documents(spark, make_edge_case_rows())).collect()
    ) == to_multiset(reference_exact_dedup(make_edge_case_rows()))


def test_hash_collisions_are_chained_and_resolved_by_byte_comparison(spark):
    corpus = documents(spark, make_edge_case_rows())
    index = TextIndex.build(corpus, bucket_bytes=500, hash_bits=2)
    assert to_multiset(index.documents().drop("text_hash").collect()) == to_multiset(
        reference_exact_dedup(make_edge_case_rows())
    )
    assert index.table("buckets").agg(F.max("link")).first()[0] >= 4
    new_docs = documents(
        spark, [(100, "two \t words"), (101, "three words"), (102, None)]
    )
    assert sorted(index.look_up(new_docs, corpus).collect()) == [(100, 7), (102, 0)]


def test_overflowing_buckets_split_and_files_are_range_partitioned(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 3 else "hot", 8))
        for doc_id in range(1500)
    ]
    index = TextIndex.build(documents(spark, rows), str(tmp_path), bucket_bytes=2000)
    assert to_multiset(index.documents().drop("text_hash").collect()) == to_multiset(
        reference_exact_dedup(rows)
    )

    directory = {row.bucket: row for row in index.table("directory").collect()}
    assert len({row.local_depth for row in directory.values()}) > 1
    assert all(row.load <= 2000 for row in directory.values())
    entries = index.table("buckets").withColumn("file", input_file_name()).collect()
    for entry in entries:
        assert (
            entry.bucket in directory
            and f"1{entry.address:0{ADDRESS_BITS}b}".startswith(f"{entry.bucket:b}")
        )
    files_by_key = [
        entry.file for entry in sorted(entries, key=lambda entry: entry.address)
    ]
    assert len(set(files_by_key)) > 1 and files_by_key == sorted(
        files_by_key, key=files_by_key.index
    )
    (hot_entry,) = (entry for entry in entries if entry.group_size == 500)
    assert len(hot_entry.arrivals) <= 3


@pytest.mark.parametrize("hash_bits", [3, ADDRESS_BITS])
def test_incremental_index_matches_full_build(spark, hash_bits):
    rows = make_edge_case_rows()
    index = TextIndex.build(documents(spark, []), hash_bits=hash_bits)
    indexed_rows = []
    for batch in (rows[1::2], rows[::2], []):
        index = index.extend(documents(spark, batch), documents(spark, indexed_rows))
        indexed_rows = indexed_rows + batch
        assert to_multiset(
            index.documents().drop("text_hash").collect()
        ) == to_multiset(reference_exact_dedup(indexed_rows))


def test_extend_splits_only_overflowing_buckets(spark):
    rows = [(doc_id, generate_text(doc_id % 700, 8)) for doc_id in range(800)]
    corpus = documents(spark, rows[:600])
    index = TextIndex.build(corpus, bucket_bytes=2500)
    extended_index = index.extend(documents(spark, rows[600:]), corpus)
    assert to_multiset(
        extended_index.documents().drop("text_hash").collect()
    ) == to_multiset(reference_exact_dedup(rows))

    new_loads = {
        f"{row.bucket:b}": row.load
        for row in extended_index.table("directory").collect()
    }
    old_prefixes = [f"{row.bucket:b}" for row in index.table("directory").collect()]
    split_loads = [
        [load for prefix, load in new_loads.items() if prefix.startswith(old_prefix)]
        for old_prefix in old_prefixes
    ]
    assert (
        sum(map(len, split_loads)) == len(new_loads) and max(new_loads.values()) <= 2500
    )
    assert {(len(loads) > 1, sum(loads) > 2500) for loads in split_loads} == {
        (False, False),
        (True, True),
    }


def test_extend_raises_if_indexed_text_is_missing_from_corpus(spark):
    index = TextIndex.build(documents(spark, [(1, "first words")]))
    with pytest.raises(PySparkException, match="the corpus lacks a text"):
        index.extend(
            documents(spark, [(2, "first words")]),
            documents(spark, [(1, "rewritten words")]),
        )


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_rows())
    deduped_df = drop_exact_copies(docs)
    assert deduped_df.columns == docs.columns
    expected = {
        (doc_id, digest)
        for doc_id, _, _, is_kept, digest in reference_exact_dedup(
            make_edge_case_rows()
        )
        if is_kept
    }
    actual = [
        (row.doc_id, hashlib.sha256(normalised(row.text).encode()).hexdigest())
        for row in deduped_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("operator", [find_exact_copies, drop_exact_copies])
def test_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []
