"""Exact deduplication using an extendible hash index in a shared folder.

The index has one entry per distinct text, pointing to the document to keep. Its directory doubles until no bucket
overflows, and each reduce task writes the buckets of one key range. Entries with the same address form a collision
chain, in which equality is decided by comparing text bytes, never by hash. Only those texts are shuffled to the
reducers: a document with a unique address needs no comparison.

The index can be extended incrementally. The reducers then merge existing entries with the new rows, and each bucket is
either retained or split.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    conv,
    explode,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    raise_error,
    regexp_replace,
    sha2,
    shiftleft,
    shiftright,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskspark import files
from riskspark.batches import Batches
from riskspark.llm.arrays import rows_to_batches, slice_batches
from riskspark.llm.directory import ADDRESS_BITS, HashDirectory, bucket_start_address
from riskspark.llm.frames import (
    MAX_ID,
    broadcast_if_fits,
    id_rank,
    select_id_and_text,
    join_to_documents,
    prepare_join_side,
    map_text_batches,
    materialize_result,
    unique_column_name,
    text_hash,
    text_or_empty,
)
from riskspark.workspace import materialize, create_scratch_dir

BUCKET_BYTES = 256 << 10
ENTRY_BYTES = 64
COMBINE_BUFFER_BYTES = 16 << 20

# Schemas of the incoming rows, pre-aggregated by text, and of the index entries that the reducers merge them into.
_INCOMING_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "sha256": pa.binary(),
        "text": pa.binary(),
        "first_id": pa.int64(),
        "n_rows": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "text_hashes": pa.list_(pa.int64()),
    }
)
_ENTRY_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "address": pa.int64(),
        "link": pa.int64(),
        "sha256": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "load": pa.int64(),
        "arrivals": pa.list_(pa.int64()),
    }
)
_MEMBER_COLUMNS = ["arrival", "doc_ids", "text_hashes"]


def normalised_text() -> Column:
    """Return the text with each run of ASCII whitespace collapsed to one space. The pattern skips single spaces."""
    return regexp_replace(text_or_empty(), r"\s{2,}|[\x09-\x0D]", " ")


@dataclass(frozen=True)
class TextIndex:
    """A persisted index: ``settings.json`` and the ``directory``, ``buckets`` and ``members`` tables."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        hash_bits: int = ADDRESS_BITS,
    ) -> TextIndex:
        """Index all documents in a new folder (scratch by default). Fewer ``hash_bits`` only cause more collisions."""
        spark = docs.sparkSession
        index = cls(spark, folder or create_scratch_dir(spark))
        incoming = materialize_result(
            spark, lambda: _prepare_incoming_rows(select_id_and_text(docs), hash_bits)
        )
        settings = {"hash_bits": hash_bits, "bucket_bytes": bucket_bytes}
        index._store(
            incoming.select(_MEMBER_COLUMNS), _new_candidates(incoming), settings
        )
        return index

    def extend(
        self, docs: DataFrame, corpus: DataFrame, folder: str | None = None
    ) -> TextIndex:
        """Write an index of the already indexed ``corpus`` plus ``docs`` to a new folder, leaving this one unchanged.

        Its ``documents`` match a full rebuild over both inputs, so a new row with a smaller id becomes the kept row of
        its group. Texts in ``corpus`` are rehashed and compared only if they share an address with a new row; an error
        is raised if one of those texts is missing.
        """
        spark, settings = self.spark, self._settings()
        index = TextIndex(spark, folder or create_scratch_dir(spark))
        hash_bits = settings["hash_bits"]
        entries = self.table("buckets")
        members = self.table("members")
        existing_addresses = entries.where("link = 0").select("address")
        next_arrival_id = members.agg(F.max("arrival") + 1).first()[0] or 0
        incoming = materialize_result(
            spark,
            lambda: _prepare_incoming_rows(
                select_id_and_text(docs), hash_bits, existing_addresses
            ),
        )
        incoming = incoming.withColumn("arrival", col("arrival") + next_arrival_id)
        existing = materialize_result(
            spark, lambda: _existing_candidates(entries, incoming, corpus, hash_bits)
        )
        index._store(
            members.union(incoming.select(_MEMBER_COLUMNS)),
            existing.unionByName(_new_candidates(incoming)),
            settings,
        )
        return index

    def _settings(self) -> dict[str, int]:
        return files.read_json(self.spark, f"{self.folder}/settings.json")

    def _store(
        self, members: DataFrame, candidates: DataFrame, settings: dict[str, int]
    ) -> None:
        """Plan the directory, deduplicate the candidate entries within each key range, and write the index."""
        members.write.parquet(f"{self.folder}/members")
        candidates = candidates.withColumn(
            "load", greatest("load", ENTRY_BYTES + octet_length("text").cast("long"))
        )
        directory = HashDirectory.plan(
            candidates.select("address", "load"), settings["bucket_bytes"]
        )
        directory.buckets.write.parquet(f"{self.folder}/directory")

        located = directory.locate(candidates, col("address"), "place")
        partitioned = (
            located.withColumns(
                {
                    "bucket": col("place.bucket"),
                    "key_range": bucket_start_address(col("place")),
                }
            )
            .drop("place")
            .repartitionByRange("key_range")
            .sortWithinPartitions("address", "first_id")
        )
        map_text_batches(
            partitioned, _deduplicate_partition, from_arrow_schema(_ENTRY_SCHEMA)
        ).write.parquet(f"{self.folder}/buckets")
        files.write_json(self.spark, f"{self.folder}/settings.json", settings)

    def table(self, name: str) -> DataFrame:
        """Read one of the index tables."""
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash`` per indexed row."""
        entries = self.table("buckets").withColumn("arrival", explode("arrivals"))
        joined = self.table("members").join(entries, "arrival")
        member = inline(arrays_zip("doc_ids", "text_hashes")).alias(
            "doc_id", "text_hash"
        )
        return joined.select("keep_id", "group_size", "sha256", member).select(
            "doc_id",
            nullif("keep_id", lit(MAX_ID)).alias("keep_id"),
            "group_size",
            (id_rank() == col("keep_id")).alias("kept"),
            lower(F.hex("sha256")).alias("text_sha256"),
            "text_hash",
        )

    def look_up(self, docs: DataFrame, corpus: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``keep_id`` for each new document whose text is already in the indexed ``corpus``."""
        hash_bits = self._settings()["hash_bits"]
        probes = HashDirectory(self.table("directory")).locate(
            _with_hash_address(select_id_and_text(docs), hash_bits),
            col("address"),
            "place",
        )
        address_matches = probes.select(
            "doc_id", "text", "address", "place.bucket"
        ).join(
            self.table("buckets").select("bucket", "address", "keep_id"),
            ["bucket", "address"],
        )
        hits = materialize(address_matches.select("doc_id", "text", "keep_id"))
        referenced_ids = broadcast_if_fits(hits.select("keep_id"))
        referenced_docs = (
            select_id_and_text(corpus)
            .withColumn("keep_id", id_rank())
            .join(referenced_ids, "keep_id", "left_semi")
        )
        texts = referenced_docs.select(
            "keep_id", normalised_text().cast("binary").alias("text")
        )
        exact_matches = hits.join(texts, ["keep_id", "text"], "left_semi")
        return exact_matches.select(
            "doc_id", nullif("keep_id", lit(MAX_ID)).alias("keep_id")
        )


def find_exact_copies(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared after ``normalised_text``, and the smallest id in each group is kept. A null text is treated as
    empty, and texts are compared in full regardless of length. Null ids sort last. Repeated rows each count towards
    ``group_size`` and get the same result. Other columns are ignored, and an empty input returns no rows.
    """
    return TextIndex.build(docs, folder).documents().drop("text_hash")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Return exactly one row per distinct text, with all its columns, even if the kept row is itself repeated."""
    dedup_results = materialize_result(
        docs.sparkSession, lambda: TextIndex.build(docs).documents()
    )
    dedup_results = dedup_results.withColumn("id_rank", id_rank())
    representatives = dedup_results.where("kept AND group_size > 1")
    ties = representatives.groupBy("id_rank", "text_sha256").count().where("count > 1")
    tied_keys = materialize(
        representatives.join(ties, ["id_rank", "text_sha256"]).select(
            "id_rank", "text_hash"
        )
    )
    duplicate_keys = dedup_results.where("NOT kept").select("id_rank", "text_hash")
    unique_docs = join_to_documents(
        docs, broadcast_if_fits(duplicate_keys.unionByName(tied_keys)), "left_anti"
    )
    if tied_keys.isEmpty():
        return unique_docs
    dedup_col = unique_column_name(docs, "normalised")
    tied_docs = join_to_documents(
        docs, broadcast_if_fits(tied_keys), "left_semi"
    ).withColumn(dedup_col, normalised_text())
    return unique_docs.union(tied_docs.dropDuplicates([dedup_col]).drop(dedup_col))


def _with_hash_address(docs: DataFrame, hash_bits: int) -> DataFrame:
    texts = docs.select(
        "doc_id",
        text_hash().alias("text_hash"),
        normalised_text().cast("binary").alias("text"),
    )
    digests = texts.withColumn("sha256", sha2("text", 256))
    hash_prefix = conv(substring("sha256", 1, ADDRESS_BITS // 4), 16, 10).cast("long")
    unused_bits = ADDRESS_BITS - hash_bits
    address = shiftleft(shiftright(hash_prefix, unused_bits), unused_bits)
    return digests.withColumns(
        {"id_rank": id_rank(), "address": address, "sha256": unhex("sha256")}
    )


def _prepare_incoming_rows(
    docs: DataFrame, hash_bits: int, existing_addresses: DataFrame | None = None
) -> DataFrame:
    """Build the reducer input, omitting the text of rows whose address is unique and not in ``existing_addresses``."""
    keys = materialize(_with_hash_address(docs, hash_bits).drop("text"))
    addresses = (
        keys.select("address")
        if existing_addresses is None
        else keys.select("address").union(existing_addresses)
    )
    colliding_addresses = prepare_join_side(
        addresses.groupBy("address").count().where("count > 1").select("address")
    )
    unique_rows = keys.join(colliding_addresses, "address", "left_anti").select(
        "address",
        "sha256",
        lit(None).cast("binary").alias("text"),
        col("id_rank").alias("first_id"),
        lit(1).cast("long").alias("n_rows"),
        array("doc_id").alias("doc_ids"),
        array("text_hash").alias("text_hashes"),
    )
    colliding_keys = prepare_join_side(
        keys.join(colliding_addresses, "address", "left_semi").select(
            "id_rank", "text_hash"
        )
    )
    colliding_rows = _with_hash_address(
        join_to_documents(docs, colliding_keys, "left_semi"), hash_bits
    )
    combined = map_text_batches(
        colliding_rows, _combine_duplicate_texts, from_arrow_schema(_INCOMING_SCHEMA)
    )
    return unique_rows.unionByName(combined).withColumn(
        "arrival", monotonically_increasing_id()
    )


def _new_candidates(incoming: DataFrame) -> DataFrame:
    candidates = incoming.withColumns(
        {"load": lit(ENTRY_BYTES).cast("long"), "arrivals": array("arrival")}
    )
    return candidates.drop(*_MEMBER_COLUMNS)


def _existing_candidates(
    entries: DataFrame, incoming: DataFrame, corpus: DataFrame, hash_bits: int
) -> DataFrame:
    """Convert index entries to candidates, fetching the text of those that share an address with an incoming row."""
    candidates = entries.drop("bucket", "link").withColumnsRenamed(
        {"keep_id": "first_id", "group_size": "n_rows"}
    )
    colliding_addresses = prepare_join_side(
        incoming.where("text IS NOT NULL").select("address").distinct()
    )
    colliding = materialize(
        candidates.join(colliding_addresses, "address", "left_semi")
    )
    referenced_ids = broadcast_if_fits(colliding.select("first_id"))
    referenced_docs = select_id_and_text(corpus).join(
        referenced_ids, id_rank() == col("first_id"), "left_semi"
    )
    texts = (
        _with_hash_address(referenced_docs, hash_bits)
        .select(col("id_rank").alias("first_id"), "sha256", "text")
        .distinct()
    )
    required_text = coalesce(
        "text", raise_error("the corpus lacks a text that the index points to")
    )
    with_text = colliding.join(texts, ["first_id", "sha256"], "left").withColumn(
        "text", required_text
    )
    return with_text.unionByName(
        candidates.join(colliding_addresses, "address", "left_anti"),
        allowMissingColumns=True,
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in slice_batches(batches) for row in batch.to_pylist())


def _combine_duplicate_texts(batches: Batches) -> Batches:
    """Combine identical texts map-side so that a very large duplicate group does not overload one reducer."""
    rows = _iter_rows(batches)
    for first_row in rows:
        groups, n_bytes = defaultdict(list), 0
        for row in chain([first_row], rows):
            members = groups[row["address"], row["sha256"], row["text"]]
            n_bytes += ENTRY_BYTES + (0 if members else len(row["text"]))
            members.append((row["id_rank"], row["doc_id"], row["text_hash"]))
            if n_bytes >= COMBINE_BUFFER_BYTES:
                break
        columns = ((key, *zip(*members)) for key, members in groups.items())
        yield from rows_to_batches(
            ((*key, min(ranks), len(ranks), *lists) for key, ranks, *lists in columns),
            _INCOMING_SCHEMA,
        )


def _deduplicate_partition(batches: Batches) -> Batches:
    return rows_to_batches(_resolve_hash_chains(_iter_rows(batches)), _ENTRY_SCHEMA)


def _resolve_hash_chains(candidates: Iterator[dict]) -> Iterator[tuple]:
    """Merge candidates with equal text into index entries, comparing each with the entries of its collision chain.

    The input is sorted by address, so only one chain is in memory at a time. A candidate without text is already known
    to be unique.
    """
    for (bucket, address), colliding in groupby(
        candidates, itemgetter("bucket", "address")
    ):
        texts, entries = [], []
        for candidate in colliding:
            text = candidate["text"]
            chain_index = (
                texts.index(text)
                if text is not None and text in texts
                else len(entries)
            )
            if chain_index == len(entries):
                texts.append(text)
                entries.append((candidate["sha256"], []))
            _, members = entries[chain_index]
            members.append(
                (
                    candidate["first_id"],
                    candidate["n_rows"],
                    candidate["load"],
                    candidate["arrivals"],
                )
            )
        for chain_index, (sha256, members) in enumerate(entries):
            first_ids, sizes, loads, arrival_ids = zip(*members)
            yield bucket, address, chain_index, sha256, min(first_ids), sum(sizes), sum(
                loads
            ), list(chain(*arrival_ids))
