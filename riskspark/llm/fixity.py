"""Fixity checks between two replicas of a WARC collection, using Merkle trees.

The leaves hash the stored bytes of each record and of any corrupt data between records. Above them are progressively
wider offset ranges, then files, file groups ("shelves") and a single root. Ranges are based on byte offset rather than
record number, so corruption that merges or splits records does not affect later branches.

Each tree is a table that can be built where its replica is stored, and persisted. The audit only descends into nodes
that differ, so two identical replicas need just one comparison.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    max_by,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskspark.batches import Batches
from riskspark.llm.arrays import rows_to_batches
from riskspark.llm.frames import map_text_batches
from riskspark.llm.warc import iter_file_contents, read_files, iter_segments
from riskspark.workspace import broadcast_if_small, create_scratch_dir

FILE_GROUP_DIGITS = 3
RANGE_BITS = (24, 20, 16)
ROOT_LEVEL, SHELF_LEVEL, FILE_LEVEL = range(3)
LEAF_LEVEL = FILE_LEVEL + len(RANGE_BITS) + 1

_NODE_SCHEMA = pa.schema(
    {
        "parent": pa.string(),
        "node": pa.string(),
        "digest": pa.binary(),
        "segment": pa.struct(
            {
                "file": pa.string(),
                "offset": pa.int64(),
                "length": pa.int64(),
                "record_id": pa.string(),
                "target_uri": pa.string(),
                "intact": pa.bool_(),
            }
        ),
        "level": pa.int32(),
    }
)


class _MerkleNode(NamedTuple):
    path: tuple
    digest: bytes
    segment: tuple | None = None


def build_merkle_tree(
    spark: SparkSession, warc_dir: str, tree_dir: str | None = None
) -> DataFrame:
    """Hash the files in ``warc_dir`` in one pass and write the nodes to a new ``tree_dir``, partitioned by ``level``."""
    tree_dir = tree_dir or f"{create_scratch_dir(spark)}/tree"
    schema = from_arrow_schema(_NODE_SCHEMA)
    map_text_batches(
        read_files(spark, warc_dir), _hash_files, schema
    ).write.partitionBy("level").parquet(tree_dir)
    file_roots = (
        spark.read.schema(schema).parquet(tree_dir).where(col("level") == FILE_LEVEL)
    )
    file_groups = _build_parent_level(file_roots, SHELF_LEVEL)
    file_groups.union(_build_parent_level(file_groups, ROOT_LEVEL)).write.mode(
        "append"
    ).partitionBy("level").parquet(tree_dir)
    return spark.read.schema(schema).parquet(tree_dir)


def descend(primary: DataFrame, replica: DataFrame) -> Iterator[DataFrame]:
    """Yield the mismatched nodes of both trees level by level from the root, stopping at the first level with none."""
    all_nodes = primary.withColumn("in_primary", lit(True)).unionByName(
        replica.withColumn("in_primary", lit(False))
    )
    parents = None
    for level in range(LEAF_LEVEL + 1):
        nodes = all_nodes.where(col("level") == level)
        if parents is not None:
            nodes = nodes.join(parents, "parent", "left_semi")
        unmatched = nodes.groupBy("node").agg(collect_list("digest").alias("digests"))
        unmatched = broadcast_if_small(
            unmatched.where("NOT digests[0] <=> get(digests, 1)").select("node")
        )
        if unmatched.isEmpty():
            return
        yield nodes.join(unmatched, "node", "left_semi")
        parents = unmatched.toDF("parent")


def compare_merkle_trees(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Return one row per file offset at which the two replicas start different records or corrupt segments.

    Each row has ``file``, ``offset``, ``length``, ``record_id`` and ``target_uri``. ``primary_state`` and
    ``replica_state`` show which side to repair: ``intact``, ``corrupt``, ``absent``, or ``moved`` for a record that the
    other side has at a different offset in the same file.
    """
    levels = list(descend(primary, replica))
    leaves = (
        levels[-1] if levels else primary.withColumn("in_primary", lit(True)).limit(0)
    )
    leaves = leaves.select("in_primary", "digest", "segment.*")
    digest_window = Window.partitionBy("file", "digest")
    on_both_sides = F.min("in_primary").over(digest_window) != F.max("in_primary").over(
        digest_window
    )
    state = (
        when(~col("intact"), "corrupt").when(on_both_sides, "moved").otherwise("intact")
    )

    def aggregate_state(side_filter: Column) -> Column:
        return coalesce(F.max(when(side_filter, col("state"))), lit("absent"))

    mismatches = (
        leaves.withColumn("state", state)
        .groupBy("file", "offset")
        .agg(
            max_by(
                struct("length", "record_id", "target_uri"),
                struct("intact", "in_primary"),
            ).alias("sounder"),
            aggregate_state(col("in_primary")).alias("primary_state"),
            aggregate_state(~col("in_primary")).alias("replica_state"),
        )
    )
    return mismatches.select(
        "file", "offset", "sounder.*", "primary_state", "replica_state"
    )


def audit_replicas(
    spark: SparkSession, primary_dir: str, replica_dir: str
) -> DataFrame:
    """Build a Merkle tree for each folder and compare them with ``compare_merkle_trees``.

    Identical or empty folders return no rows. For a missing file, all of its records are reported.
    """
    return compare_merkle_trees(
        build_merkle_tree(spark, primary_dir), build_merkle_tree(spark, replica_dir)
    )


def _build_parent_level(nodes: DataFrame, level: int) -> DataFrame:
    """Hash nodes into their parents. The root has at most 4,096 file groups, each with about 1/4,096 of the files."""
    child_hashes = array_join(
        sort_array(collect_list(concat(sha2("node", 256), F.hex("digest")))), ""
    )
    parents = nodes.groupBy(col("parent").alias("above")).agg(
        unhex(sha2(child_hashes, 256)).alias("digest")
    )
    return parents.select(
        lit("").alias("parent"),
        col("above").alias("node"),
        "digest",
        lit(level).alias("level"),
    )


def _hash_files(batches: Batches) -> Batches:
    nodes = (
        node
        for file_name, content in iter_file_contents(batches)
        for node in _build_file_tree(file_name, content)
    )
    rows = (
        (
            _format_node_path(path[:-1]),
            _format_node_path(path),
            digest,
            segment,
            len(path),
        )
        for path, digest, segment in nodes
    )
    return rows_to_batches(rows, _NODE_SCHEMA)


def _format_node_path(path: tuple) -> str:
    return "/".join(map(str, path))


def _build_file_tree(file_name: str, content: memoryview) -> Iterator[_MerkleNode]:
    """Yield the Merkle nodes of one file, bottom up.

    Hash inputs are prefixed with 0x00 for leaves and 0x01 for internal nodes, so neither can be mistaken for the other.
    """
    file_group = hashlib.sha256(file_name.encode()).hexdigest()[:FILE_GROUP_DIGITS]
    nodes = []
    for segment in iter_segments(content):
        offset, length, headers, _ = segment
        path = (file_group, file_name, *(offset >> bits for bits in RANGE_BITS), offset)
        metadata = (
            file_name,
            offset,
            length,
            headers.get("warc-record-id"),
            headers.get("warc-target-uri"),
            segment.intact,
        )
        nodes.append(
            _MerkleNode(
                path,
                hashlib.sha256(b"\0" + content[offset : offset + length]).digest(),
                metadata,
            )
        )
    yield from nodes
    for _ in range(LEAF_LEVEL - FILE_LEVEL):
        nodes = [
            _build_parent_node(path, children)
            for path, children in groupby(nodes, lambda node: node.path[:-1])
        ]
        yield from nodes


def _build_parent_node(path: tuple, children: Iterator[_MerkleNode]) -> _MerkleNode:
    payload = b"".join(child.path[-1].to_bytes(8) + child.digest for child in children)
    return _MerkleNode(path, hashlib.sha256(b"\1" + payload).digest())
