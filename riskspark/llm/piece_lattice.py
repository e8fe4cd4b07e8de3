"""SentencePiece encoding using a lattice built with DataFrame joins, and the corresponding decoding.

A corpus has far fewer distinct words than word occurrences, so only distinct words are segmented. Their substrings,
up to a maximum length, are joined to the piece table, the resulting edges are grouped by word, and a higher-order
``aggregate`` runs the Viterbi algorithm over them. The token ids match those of the SentencePiece library.

The ids of the most frequent words are looked up in a size-limited broadcast table. Those of any remaining words are
joined back to the documents.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    element_at,
    explode,
    flatten,
    get,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from riskspark.batches import Batches, chunks
from riskspark.functions.sql_text import collection_literal
from riskspark.llm.arrays import (
    concatenate_lists,
    lookup_word_ids,
    sizes_to_offsets,
    release_memory,
    resident,
    slice_batches,
)
from riskspark.llm.frames import (
    id_rank,
    select_id_and_text,
    map_text_batches,
    text_hash,
)
from riskspark.llm.piece_model import (
    MAX_WORD_BYTES,
    POSITION_BITS,
    UNKNOWN_PENALTY,
    Piece,
    PieceModel,
)
from riskspark.workspace import create_local_dataframe, materialize

FREQUENT_WORD_BYTES = 128 << 20
TEXT_BYTES_PER_STEP = 2 << 20
MAX_MERGE_RANK = 2**31 - 1
ID_BITS = 32

_ID_LIST_TYPE = pa.list_(pa.int32())


def encode(
    docs: DataFrame, model_path: str, broadcast_bytes: int = FREQUENT_WORD_BYTES
) -> DataFrame:
    """Tokenize each input row, returning ``doc_id``, the token ``ids`` and ``text_hash`` (the text's ``xxhash64``).

    Null or empty text produces no tokens. Ties between paths are broken as in SentencePiece: leftmost merge first, or
    longest final piece. Null and duplicate document ids pass through, other columns are ignored, and empty input
    returns no rows. ``broadcast_bytes`` limits the size of the frequent-word table and does not affect the result.
    """
    sc = docs.sparkSession.sparkContext
    model_proto = Path(model_path).read_bytes()
    model = PieceModel(model_proto)
    model_broadcast = sc.broadcast(model_proto)
    keyed_docs = select_id_and_text(docs).withColumns(
        {"id_rank": id_rank(), "text_hash": text_hash()}
    )

    word_counts = map_text_batches(
        keyed_docs.select("text"),
        partial(_count_words, model=model_broadcast),
        "word string, n_uses long",
    )
    encoded_words = materialize(
        segment_words(
            word_counts.groupBy("word").agg(F.sum("n_uses").alias("n_uses")), model
        )
    )

    compact_ids = col("ids").cast(
        "array<short>" if model.n_ids <= 1 << 15 else "array<int>"
    )
    min_count = _min_count_for_budget(
        encoded_words, broadcast_bytes, 2 if model.n_ids <= 1 << 15 else 4
    )
    frequent = sc.broadcast(
        encoded_words.filter(col("n_uses") >= min_count)
        .select("word", compact_ids)
        .toArrow()
    )
    release_memory()
    if min_count:
        extract_rare = partial(
            _extract_rare_words, model=model_broadcast, frequent=frequent
        )
        rare_words = map_text_batches(
            keyed_docs, extract_rare, "id_rank long, text_hash long, word string"
        )
        rare_word_ids = rare_words.join(
            encoded_words.filter(col("n_uses") < min_count), "word"
        )
        rare_by_doc = rare_word_ids.groupBy("id_rank", "text_hash").agg(
            collect_set(struct("word", "ids")).alias("rare")
        )
        keyed_docs = keyed_docs.join(rare_by_doc, ["id_rank", "text_hash"], "left")
    assemble = partial(_assemble_token_ids, model=model_broadcast, frequent=frequent)
    return map_text_batches(
        keyed_docs, assemble, "doc_id long, ids array<int>, text_hash long"
    )


def decode(ids: Column, model_path: str) -> Column:
    """Decode token ids to text. Control, null and out-of-range ids are skipped, and invalid UTF-8 becomes U+FFFD."""
    model = PieceModel(Path(model_path).read_bytes())
    surfaces = collection_literal(
        [surface.hex() for surface in model.surfaces()], "array<string>"
    )
    hex_text = array_join(transform(ids, lambda token_id: get(surfaces, token_id)), "")
    text = make_valid_utf8(unhex(hex_text).cast("string"))
    return regexp_replace(text, r"\A ", "") if model.adds_space else text


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return each distinct normalised ``word`` and its ``n_uses``, with the token ``ids`` of its lowest-cost path."""
    pieces = model.pieces()
    # The piece table is only as large as the model file, so it is safe to broadcast.
    piece_table = broadcast(
        create_local_dataframe(
            words.sparkSession, (piece[:2] for piece in pieces), "piece string, id long"
        )
    )
    max_piece_length = max(len(piece.piece) for piece in pieces)

    start = col("start")
    end = col("end")
    length = col("length")
    # Sort by word before exploding, so the edges are already in order when they are sorted for aggregation.
    substrings = (
        words.sortWithinPartitions("word")
        .withColumn("length", F.length("word"))
        .withColumn("end", explode(sequence(lit(1), length)))
        .withColumn(
            "start",
            explode(sequence(greatest(end - max_piece_length, lit(0)), end - 1)),
        )
        .withColumn("piece", substring("word", start + 1, end - start))
    )
    # Pack each edge's end, start and piece id into one long. Out-of-vocabulary characters get the first unused id.
    edges = substrings.join(piece_table, "piece", "left").filter(
        col("id").isNotNull() | (end == start + 1)
    )
    packed_edge = shiftleft(
        (end * MAX_WORD_BYTES + start).cast("long"), ID_BITS
    ) + coalesce("id", lit(model.n_ids))
    lattices = edges.groupBy("word", "n_uses").agg(
        sort_array(collect_list(packed_edge)).alias("edges")
    )
    return lattices.select(
        "word", "n_uses", _viterbi(col("edges"), model, pieces).alias("ids")
    )


def _viterbi(edges: Column, model: PieceModel, pieces: list[Piece]) -> Column:
    """Return the token ids of the lowest-cost path through ``word``, tracking the best cost and last edge per position."""
    cost_type = "float" if model.is_unigram else "array<int>"
    costs = [
        (
            max(piece.cost for piece in pieces) + UNKNOWN_PENALTY
            if model.is_unigram
            else []
        )
    ] * (model.n_ids + 1)
    for piece in pieces:
        costs[piece.id] = piece.cost

    def extend_path(best: Column, edge: Column) -> Column:
        prefix_cost = best[_edge_start(edge)]["cost"]
        piece_cost = collection_literal(costs, f"array<{cost_type}>")[
            _edge_piece_id(edge)
        ]
        if model.is_unigram:
            cost = prefix_cost + piece_cost
        else:
            merges = flatten(
                array(
                    prefix_cost,
                    transform(piece_cost, lambda merge: merge + _edge_start(edge)),
                )
            )
            cost = when(F.size(piece_cost) == 0, prefix_cost).otherwise(
                sort_array(merges)
            )
        return struct(cost.alias("cost"), edge.alias("edge"))

    def forward_step(best: Column, end: Column) -> Column:
        incoming_edges = F.filter(
            edges, lambda edge: shiftright(edge, ID_BITS + POSITION_BITS) == end
        )
        return array_append(
            best,
            array_min(transform(incoming_edges, lambda edge: extend_path(best, edge))),
        )

    def backtrack(best: Column) -> Column:
        def prepend_edge(path: Column, _: Column) -> Column:
            return when(
                _edge_start(path[0]) > 0,
                array_prepend(path, best[_edge_start(path[0])]["edge"]),
            ).otherwise(path)

        return flatten(
            transform(
                aggregate(best, array(element_at(best, -1)["edge"]), prepend_edge),
                edge_to_ids,
            )
        )

    def edge_to_ids(edge: Column) -> Column:
        fallback_ids = _fallback_ids(substring("word", _edge_start(edge) + 1, 1), model)
        return when(
            _edge_piece_id(edge) < model.n_ids, array(_edge_piece_id(edge))
        ).otherwise(fallback_ids)

    empty_path = {"cost": 0.0 if model.is_unigram else [MAX_MERGE_RANK]}
    initial_state = collection_literal(
        [empty_path], f"array<struct<cost: {cost_type}, edge: long>>"
    )
    return aggregate(
        sequence(lit(1).cast("long"), F.length("word")),
        initial_state,
        forward_step,
        backtrack,
    )


def _edge_start(edge: Column) -> Column:
    return shiftright(edge, ID_BITS).bitwiseAND(MAX_WORD_BYTES - 1).cast("int")


def _edge_piece_id(edge: Column) -> Column:
    return edge.bitwiseAND((1 << ID_BITS) - 1).cast("int")


def _fallback_ids(character: Column, model: PieceModel) -> Column:
    if model.first_byte_id is None:
        return array(lit(model.unknown_id))
    hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
    return transform(
        hex_bytes, lambda byte: conv(byte, 16, 10).cast("int") + model.first_byte_id
    )


def _min_count_for_budget(
    encoded_words: DataFrame, max_bytes: int, id_bytes: int
) -> int:
    """Return a power-of-two count such that words at least that frequent fit in ``max_bytes``, or 0 if all words fit."""
    n_bytes = octet_length("word") + id_bytes * F.size("ids") + 8
    size_by_bit_length = (
        encoded_words.groupBy(F.length(F.bin("n_uses"))).agg(F.sum(n_bytes)).collect()
    )
    for bit_length, size in sorted(size_by_bit_length, reverse=True):
        max_bytes -= size
        if max_bytes < 0:
            return 1 << bit_length
    return 0


def _count_words(batches: Batches, model: Broadcast) -> Batches:
    def count_per_batch() -> Batches:
        for batch in slice_batches(batches, max_bytes=TEXT_BYTES_PER_STEP):
            words, word_indices = resident(PieceModel, model.value).split(batch["text"])
            counts = pa.record_batch(
                {"word": words, "n_uses": np.bincount(word_indices.values.to_numpy())}
            )
            yield counts.filter(pc.less_equal(pc.binary_length(words), MAX_WORD_BYTES))

    for chunk in chunks(count_per_batch()):
        partial_counts = (
            pa.table(chunk)
            .group_by("word", use_threads=False)
            .aggregate([("n_uses", "sum")])
        )
        yield from partial_counts.rename_columns(["word", "n_uses"]).to_batches()


def _extract_rare_words(
    batches: Batches, model: Broadcast, frequent: Broadcast
) -> Batches:
    for batch in slice_batches(batches, max_bytes=TEXT_BYTES_PER_STEP):
        words, word_indices = resident(PieceModel, model.value).split(batch["text"])
        is_rare = pc.invert(
            pc.is_in(
                word_indices.values,
                pc.index_in(frequent.value["word"], words).drop_null(),
            )
        )
        keys = batch.select(["id_rank", "text_hash"]).take(
            word_indices.value_parent_indices().filter(is_rare)
        )
        yield keys.append_column(
            "word", words.take(word_indices.values.filter(is_rare))
        )


def _assemble_token_ids(
    batches: Batches, model: Broadcast, frequent: Broadcast
) -> Batches:
    piece_model = resident(PieceModel, model.value)
    release_memory()
    for batch in slice_batches(batches, max_bytes=TEXT_BYTES_PER_STEP):
        words, word_indices = piece_model.split(batch["text"])
        joined = (
            batch["rare"].flatten().to_pylist() if "rare" in batch.schema.names else []
        )
        ids_per_word = lookup_word_ids(
            words,
            frequent.value,
            partial(_resolve_rare_word_ids, joined=joined, model=piece_model),
        )
        ids = concatenate_lists(
            ids_per_word.take(word_indices.values), word_indices.offsets
        )
        if piece_model.first_byte_id is None:
            ids = _collapse_unknown_ids(ids, piece_model.unknown_id)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": ids, "text_hash": batch["text_hash"]}
        )


def _resolve_rare_word_ids(
    words: pa.Array, joined: list[dict], model: PieceModel
) -> pa.ListArray:
    ids_by_word = {entry["word"]: entry["ids"] for entry in joined}

    def resolve_ids(word: str) -> list[int]:
        return (
            model.encode_long_word(word)
            if len(word.encode()) > MAX_WORD_BYTES
            else ids_by_word[word]
        )

    return pa.array(map(resolve_ids, words.to_pylist()), _ID_LIST_TYPE)


def _collapse_unknown_ids(ids: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Collapse consecutive unknown ids within each row into one, as required for models without byte fallback."""
    is_unknown = ids.values.to_numpy() == unknown_id
    row_idx = ids.value_parent_indices().to_numpy()
    keep_mask = np.ones(len(is_unknown), bool)
    keep_mask[1:] = ~(is_unknown[1:] & is_unknown[:-1] & (row_idx[1:] == row_idx[:-1]))
    return pa.ListArray.from_arrays(
        sizes_to_offsets(keep_mask)[ids.offsets.to_numpy()],
        ids.values.filter(keep_mask),
    )
