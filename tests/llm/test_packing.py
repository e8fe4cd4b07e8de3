"""Tests for sequence packing: lossless round trip of token ids, and the layout of sequences and training steps."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskspark.llm import queries
from riskspark.llm.packing import (
    IDS_PER_POOL,
    ContextTiers,
    pack_documents,
    plan_sequences,
)
from riskspark.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.brute_force import group_by
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, to_multiset
from tests.odd_tables import read_records


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_contiguous(spans, total_length):
    sorted_spans = sorted(spans)
    assert [start for start, _ in sorted_spans] + [total_length] == [0] + [
        start + length for start, length in sorted_spans
    ]


def test_query_packs_each_token_once_with_minimal_padding(spark, medium_dir, ids_of):
    pieces = queries.tiered_packing(spark, medium_dir).collect()
    pieces_by_doc = group_by(pieces, lambda piece: piece.doc_id)
    for row in read_records(medium_dir, "documents"):
        ids, doc_pieces = (
            np.array(ids_of(row["text"]), "<u4"),
            pieces_by_doc[row["doc_id"]],
        )
        assert_contiguous(
            [(piece.start, piece.length) for piece in doc_pieces], len(ids)
        )
        assert all(
            (p.ids_crc32, p.doc_tokens)
            == (zlib.crc32(ids[p.start :][: p.length]), len(ids))
            for p in doc_pieces
        )

    sequences = group_by(pieces, lambda piece: piece.sequence_id).values()
    lengths = [sum(piece.length for piece in sequence) for sequence in sequences]
    for sequence, length in zip(sequences, lengths):
        assert_contiguous([(piece.offset, piece.length) for piece in sequence], length)
    assert (
        sum(length not in ContextTiers().sizes for length in lengths) <= 1
        and len(set(lengths)) > 3
    )
    min_pieces = sum(
        -(-doc_pieces[0].doc_tokens // 4096) for doc_pieces in pieces_by_doc.values()
    )
    assert len(pieces) < 1.3 * min_pieces


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, path, ids_of):
    single_partition, multi_partition = (
        pack_documents(
            documents(spark, make_edge_case_rows(), n_partitions),
            path,
            2,
            pool_bytes=400_000,
        ).collect()
        for n_partitions in (1, 4)
    )
    assert to_multiset(single_partition) == to_multiset(multi_partition)
    packed_tokens = (
        (piece.doc_id, piece.doc_tokens, position, token_id)
        for piece in single_partition
        for position, token_id in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded = ((doc_id, ids_of(text)) for doc_id, text in make_edge_case_rows())
    assert to_multiset(packed_tokens) == to_multiset(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )


def test_heavily_duplicated_row_does_not_skew_pools(spark, path, ids_of):
    rows = [
        (i, generate_text(i, 5)) if i % 3 else (None, "the same again")
        for i in range(3003)
    ]
    pieces = pack_documents(
        documents(spark, rows), path, 2, pool_bytes=20_000
    ).collect()
    pools = group_by(
        (piece for piece in pieces if piece.start == 0),
        lambda p: p.sequence_id // IDS_PER_POOL,
    )
    assert max(map(len, pools.values())) < 2 * len(rows) / len(pools)
    packed_tokens = (
        (p.doc_id, *token)
        for p in pieces
        for token in enumerate(np.frombuffer(p.ids, "<u4").tolist(), p.start)
    )
    assert to_multiset(packed_tokens) == to_multiset(
        (doc_id, *token) for doc_id, text in rows for token in enumerate(ids_of(text))
    )


def test_empty_input(spark, path):
    assert pack_documents(documents(spark, []), path, 2).collect() == []


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.integers(1, 150), max_size=80),
    st.sampled_from([(64,), (16, 64), (8, 16, 32, 64)]),
    st.integers(1, 4),
)
def test_plan_covers_all_tokens_and_pads_at_most_one_sequence(lengths, sizes, n_ranks):
    sequences = list(plan_sequences(lengths, ContextTiers(sizes, n_ranks)))
    pieces_by_row = group_by(
        (piece for sequence in sequences for piece in sequence.pieces),
        lambda piece: piece.row,
    )
    for row, length in enumerate(lengths):
        assert_contiguous(
            [(piece.start, piece.length) for piece in pieces_by_row[row]], length
        )
    pad_lengths = [
        sequence.context_size - sum(piece.length for piece in sequence.pieces)
        for sequence in sequences
    ]
    assert (
        all(0 <= pad_length < min(sizes) for pad_length in pad_lengths)
        and sum(map(bool, pad_lengths)) <= 1
    )


def test_long_context_is_filled_with_whole_documents_from_shorter_tier():
    sequences = list(plan_sequences([3, 11, 2, 4], ContextTiers((4, 16), n_ranks=1)))
    assert [[piece.length for piece in sequence.pieces] for sequence in sequences] == [
        [11, 3, 2],
        [4],
    ]


def test_steps_have_one_context_size_and_balanced_ranks():
    rng, tiers = random.Random(0), ContextTiers()
    lengths = [int(rng.lognormvariate(6.3, 1.2)) + 1 for _ in range(3000)]
    steps = group_by(
        plan_sequences(lengths, tiers), lambda sequence: sequence.step
    ).values()
    assert all(len({sequence.context_size for sequence in step}) == 1 for step in steps)
    full_steps = [
        step
        for step in steps
        if len(step) == tiers.windows_per_step(step[0].context_size)
    ]
    assert len(steps) - len(full_steps) <= len(tiers.sizes)
    rank_batches = [
        group_by(step, lambda sequence: sequence.rank).values() for step in full_steps
    ]
    assert all(
        sum(sequence.context_size for sequence in batch) == 4096
        for step in rank_batches
        for batch in step
    )
    costs = np.array(
        [
            [
                sum(p.length**2 for sequence in batch for p in sequence.pieces)
                for batch in step
            ]
            for step in rank_batches
        ]
    )
    assert costs.max(axis=1).sum() < 1.03 * costs.mean(axis=1).sum()


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_matches_full_text_tokenization(monkeypatch, name, by_word):
    monkeypatch.setattr("riskspark.llm.tokenizing.CACHE_BYTES", 5000)
    encoder = TextEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(0)
    assert encoder.by_word == by_word
    fragments = [
        *"  \n\t\x0b\x1c\x85\xa0 ́'.,-sStdΣİ7é中\0\U0001f4b3",
        "<|endoftext|>",
        "'re",
        generate_text(0, 3),
    ]
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(200)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected
