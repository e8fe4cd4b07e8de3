"""Near-duplicate clustering using circulant MinHash, LSH banding and exact Jaccard verification.

Only the connected components are needed, so an LSH bucket is never expanded into all of its pairs:

1. Documents with identical shingle sets are collapsed to one representative.
2. Each bucket member is verified against the bucket's minimum ID. This connects most clusters, regardless of size.
3. If a bucket still spans several components, members outside the largest are screened against all other members in
   bounded-size tiles, and the pairs that pass are verified too. Candidates are never dropped because of bucket size.

Boilerplate shared by many unrelated documents creates oversized buckets. Before such a bucket is tiled, a single
shingle count removes members that have too many unique shingles to be a near duplicate of any other member.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from riskspark.batches import Batches
from riskspark.llm.arrays import slice_batches, expand_segments, align_batches_to_groups
from riskspark.llm.components import connected_components
from riskspark.llm.frames import (
    broadcast_if_fits,
    select_id_and_text,
    prepare_join_side,
    map_text_batches,
    materialize_result,
    unique_column_name,
)
from riskspark.llm.minhash import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    hash_shingles,
    screen_candidate_pairs,
    sketch,
)
from riskspark.workspace import materialize

TILE_ROWS = 256
PAIRS_PER_STEP = 1 << 15

_EDGE_SCHEMA = "doc_id long, partner long"
_SCREENING_COLUMNS = ["n_shingles", "signature", "parity"]


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per input row.

    The output has ``doc_id``, ``n_shingles``, ``component_id`` (the minimum ID in the component) and ``kept``.

    Null or blank texts have no shingles and match nothing. Rows with a null ID also match nothing and are kept. Rows
    that share an ID form a single node with the edges of all their texts. Texts are never truncated, other columns are
    ignored, and empty input produces no rows. ``tile_rows`` bounds the group size in a task and never affects results.
    """
    return materialize_result(
        docs.sparkSession,
        lambda: _assign_components(select_id_and_text(docs), likeness, tile_rows),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving all columns."""
    duplicate_id_col = unique_column_name(docs, "dropped")
    duplicates_df = (
        find_near_duplicates(docs, likeness)
        .filter("NOT kept")
        .select(col("doc_id").alias(duplicate_id_col))
    )
    return docs.join(
        broadcast_if_fits(duplicates_df),
        col("doc_id") == col(duplicate_id_col),
        "left_anti",
    )


def _assign_components(
    docs: DataFrame, likeness: SimilarityConfig, tile_rows: int
) -> DataFrame:
    sketches_df = materialize(
        map_text_batches(
            docs, partial(_sketch_batches, likeness=likeness), SKETCH_SCHEMA
        )
    )
    eligible_df = sketches_df.filter("doc_id IS NOT NULL AND n_shingles > 0")
    digests_df = eligible_df.groupBy("set_digest").agg(
        F.min("doc_id").alias("partner"), count("*").alias("n_rows")
    )
    with_partner_df = eligible_df.join(
        prepare_join_side(digests_df.filter("n_rows > 1").drop("n_rows")),
        "set_digest",
        "left",
    )
    exact_edges_df = with_partner_df.filter("doc_id > partner").select(
        "doc_id", "partner"
    )
    distinct_df = with_partner_df.filter("partner IS NULL OR doc_id = partner")

    members_df = _find_shared_buckets(distinct_df)
    candidate_ids_df = prepare_join_side(members_df.select("doc_id").distinct())
    candidates_df = materialize(
        eligible_df.select("doc_id", *_SCREENING_COLUMNS)
        .join(candidate_ids_df, "doc_id")
        .distinct()
    )
    texts_df = materialize(docs.join(candidate_ids_df, "doc_id").distinct())

    pairs_df = _screen_against_representatives(members_df, candidates_df, likeness)
    components_df = connected_components(_verify_pairs(pairs_df, texts_df, likeness))
    unresolved_df = _find_unresolved_members(members_df, components_df)
    oversized_df = unresolved_df.filter(col("n_outsiders") > tile_rows)
    if not oversized_df.isEmpty():
        isolated_df = prepare_join_side(
            _find_isolated_docs(
                texts_df.join(
                    prepare_join_side(oversized_df.select("doc_id").distinct()),
                    "doc_id",
                ),
                likeness,
            )
        )
        within_limit_df = unresolved_df.filter(col("n_outsiders") <= tile_rows)
        unresolved_df = within_limit_df.unionByName(
            _find_unresolved_members(
                oversized_df.join(isolated_df, "doc_id", "left_anti"), components_df
            )
        )
    pairs_df = _screen_in_tiles(
        unresolved_df.join(candidates_df, "doc_id"), likeness, tile_rows
    )
    components_df = connected_components(
        components_df.union(_verify_pairs(pairs_df, texts_df, likeness)).union(
            exact_edges_df
        )
    )

    assigned_df = _with_components(
        sketches_df.select("doc_id", "n_shingles"), components_df
    )
    return assigned_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _sketch_batches(batches: Batches, likeness: SimilarityConfig) -> Batches:
    return (sketch(batch, likeness) for batch in slice_batches(batches))


def _with_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = df.join(broadcast_if_fits(components_df), "doc_id", "left")
    return joined_df.withColumn("component_id", coalesce("component_id", "doc_id"))


def _find_shared_buckets(sketches_df: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``partner`` (the bucket's minimum ID) for buckets with multiple documents."""
    banded_df = sketches_df.select("doc_id", explode("bands").alias("bucket"))
    id_ranges_df = banded_df.groupBy("bucket").agg(
        F.min("doc_id").alias("partner"), F.max("doc_id").alias("last")
    )
    return materialize(
        banded_df.join(
            materialize(id_ranges_df.filter("partner < last").drop("last")), "bucket"
        )
    )


def _screen_against_representatives(
    members_df: DataFrame, candidates_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    def screen_batches(batches: Batches) -> Batches:
        for batch in batches:
            sketches = pa.RecordBatch.from_struct_array(
                pa.concat_arrays([batch["one"], batch["other"]])
            )
            indices = np.arange(batch.num_rows)
            yield batch.select(["doc_id", "partner"]).filter(
                screen_candidate_pairs(
                    sketches, indices, indices + len(indices), likeness
                )
            )

    sketches_df = candidates_df.select("doc_id", struct(*_SCREENING_COLUMNS))
    pairs_df = (
        members_df.filter("doc_id > partner").select("doc_id", "partner").distinct()
    )
    joined_df = pairs_df.join(sketches_df.toDF("doc_id", "one"), "doc_id").join(
        sketches_df.toDF("partner", "other"), "partner"
    )
    return map_text_batches(joined_df, screen_batches, _EDGE_SCHEMA)


def _verify_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold.

    Each side's texts are materialized first so Spark can split skewed partitions when a partner has a huge cluster.
    """

    def verify_batches(batches: Batches) -> Batches:
        get_shingles = lru_cache(maxsize=4)(likeness.shingles)
        for batch in slice_batches(batches, "one"):
            text_pairs = zip(batch["one"].to_pylist(), batch["other"].to_pylist())
            is_similar = [
                likeness.holds(get_shingles(left), get_shingles(right))
                for left, right in text_pairs
            ]
            yield batch.select(["doc_id", "partner"]).filter(is_similar)

    pairs_df = materialize(pairs_df)

    def materialize_texts(join_key: str, text_col: str) -> DataFrame:
        renamed_df = texts_df.select(
            col("doc_id").alias(join_key), col("text").cast("binary").alias(text_col)
        )
        return materialize(
            renamed_df.join(
                prepare_join_side(pairs_df.select(join_key).distinct()), join_key
            )
        )

    joined_df = pairs_df.join(materialize_texts("doc_id", "one"), "doc_id").join(
        materialize_texts("partner", "other"), "partner"
    )
    return map_text_batches(joined_df, verify_batches, _EDGE_SCHEMA)


def _find_unresolved_members(
    members_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components.

    ``n_outsiders`` counts the members outside the bucket's largest component.
    """
    assigned_df = _with_components(members_df.select("bucket", "doc_id"), components_df)
    bucket_stats_df = (
        assigned_df.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            max_by("component_id", "count").alias("largest"),
            F.sum("count").alias("n_members"),
            (F.sum("count") - F.max("count")).alias("n_outsiders"),
        )
    )
    return materialize(
        assigned_df.join(
            prepare_join_side(bucket_stats_df.filter("n_outsiders > 0")), "bucket"
        )
    )


def _find_isolated_docs(texts_df: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the IDs of texts that share too few shingles with all others combined to be a near duplicate of any."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in hash_shingles(batch["text"], likeness.shingle_words)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
                }
            )

    shingles_df = map_text_batches(
        texts_df, shingle_batches, "doc_id long, shingles array<long>"
    )
    shingle_stats_df = (
        shingles_df.select(
            "doc_id",
            size("shingles").cast("long").alias("size"),
            explode("shingles").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("n_texts"),
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
        )
    )
    unique_counts_df = (
        shingle_stats_df.filter("n_texts = 1").groupBy("doc_id", "size").count()
    )
    isolated_df = unique_counts_df.filter(
        100 * (col("size") - col("count")) < likeness.min_percent * col("size")
    )
    multi_text_ids_df = texts_df.groupBy("doc_id").count().filter("count > 1")
    return isolated_df.select("doc_id").join(multi_text_ids_df, "doc_id", "left_anti")


def _screen_in_tiles(
    members_df: DataFrame, likeness: SimilarityConfig, tile_rows: int
) -> DataFrame:
    """Screen the candidate pairs in each bucket using bounded-size tiles.

    A tile pairs one block of the members outside the bucket's largest component with one block of all its members.
    """

    def assign_block(count_col: str) -> Column:
        return pmod(xxhash64("doc_id"), ceil(col(count_col) / tile_rows))

    def explode_blocks(count_col: str) -> Column:
        return explode(
            sequence(lit(0).cast("long"), ceil(col(count_col) / tile_rows) - 1)
        )

    outside_largest_df = members_df.filter("component_id != largest").withColumn(
        "column", explode_blocks("n_members")
    )
    probes_df = outside_largest_df.withColumns(
        {"row": assign_block("n_outsiders"), "probe": lit(True)}
    )
    targets_df = members_df.withColumn("row", explode_blocks("n_outsiders"))
    targets_df = targets_df.withColumns(
        {"column": assign_block("n_members"), "probe": lit(False)}
    )
    tiles_df = probes_df.unionByName(targets_df).select(
        xxhash64("bucket", "row", "column").alias("tile"),
        "probe",
        "doc_id",
        "component_id",
        *_SCREENING_COLUMNS,
    )
    partitioned_df = tiles_df.repartition("tile").sortWithinPartitions("tile")
    return map_text_batches(
        partitioned_df, partial(_screen_tiles, likeness=likeness), _EDGE_SCHEMA
    ).distinct()


def _screen_tiles(batches: Batches, likeness: SimilarityConfig) -> Batches:
    for batch in align_batches_to_groups(slice_batches(batches, "parity"), "tile"):
        tile_ids, doc_ids, component_ids = (
            batch[name].to_numpy() for name in ("tile", "doc_id", "component_id")
        )
        is_probe = batch["probe"].to_numpy(zero_copy_only=False)
        probes, targets = np.flatnonzero(is_probe), np.flatnonzero(~is_probe)
        starts, ends = (
            np.searchsorted(tile_ids[targets], tile_ids[probes], side)
            for side in ("left", "right")
        )
        probe_indices, target_offsets = expand_segments(ends - starts)
        for offset in range(0, len(probe_indices), PAIRS_PER_STEP):
            chunk = slice(offset, offset + PAIRS_PER_STEP)
            left = probes[probe_indices[chunk]]
            right = targets[starts[probe_indices[chunk]] + target_offsets[chunk]]
            is_cross_component = component_ids[left] != component_ids[right]
            left = left[is_cross_component]
            right = right[is_cross_component]
            is_candidate = screen_candidate_pairs(batch, left, right, likeness)
            left = doc_ids[left[is_candidate]]
            right = doc_ids[right[is_candidate]]
            yield pa.record_batch(
                {"doc_id": np.maximum(left, right), "partner": np.minimum(left, right)}
            )
