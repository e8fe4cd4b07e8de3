"""Tests for the DataFrame-based lattice tokenizer, checked against the SentencePiece library."""

import random
import struct
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from riskspark.llm import queries
from riskspark.llm.piece_lattice import decode, encode
from riskspark.llm.tokenizing import resolve_tokenizer_path
from riskspark.workspace import create_local_dataframe
from tests.llm.corpora import documents, make_edge_case_rows, to_multiset
from tests.odd_tables import read_records

# Appending this protobuf field to a serialized model overrides its type to unigram, keeping its pieces and scores.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


def make_tokenizer_edge_case_rows():
    """Return rows with repeated characters, which cause BPE merge ties, and out-of-vocabulary characters."""
    rng = random.Random(0)
    fragments = [
        *"   aaeelnst..==--\n\r\t\0▁é中\U0001f9ff\U000e0041",
        "the",
        "ing",
        "tion",
        "<s>",
        " " * 7,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    return list(
        enumerate(
            texts + [char * length for char in " a=" for length in range(1, 300, 7)]
        )
    )


def assert_matches_sentencepiece(spark, rows, model_path, **options):
    processor = SentencePieceProcessor(model_file=model_path)
    result_df = encode(documents(spark, rows), model_path, **options).select(
        "doc_id", "ids", decode(col("ids"), model_path)
    )
    expected = ((doc_id, processor.encode(text or "")) for doc_id, text in rows)
    assert to_multiset(
        (doc_id, tuple(ids), text) for doc_id, ids, text in result_df.collect()
    ) == to_multiset(
        (doc_id, tuple(ids), processor.decode(ids) if ids else "")
        for doc_id, ids in expected
    )


def test_query_matches_sentencepiece_and_round_trips(spark, small_dir, path):
    processor = SentencePieceProcessor(model_file=path)
    encoded = (
        (row["doc_id"], processor.encode(row["text"]))
        for row in read_records(small_dir, "documents")
    )
    expected = sorted((doc_id, len(ids), ids, True) for doc_id, ids in encoded)
    assert (
        sorted(queries.sentencepiece_encoding(spark, small_dir).collect()) == expected
    )


def test_edge_case_rows_match_sentencepiece(spark, path):
    assert_matches_sentencepiece(
        spark, make_edge_case_rows() + make_tokenizer_edge_case_rows(), path
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 3000])
def test_words_over_broadcast_limit_fall_back_to_join(spark, path, broadcast_bytes):
    rows = [
        row for row in make_edge_case_rows() if row[0] != 21
    ] + make_tokenizer_edge_case_rows()
    assert_matches_sentencepiece(spark, rows, path, broadcast_bytes=broadcast_bytes)


def test_unigram_model(spark, path, tmp_path):
    (tmp_path / "unigram.model").write_bytes(
        Path(path).read_bytes() + UNIGRAM_MODEL_TYPE_PROTO
    )
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["the", "re", "st", "ing", "a", "ion", "é", "\U0001f9ff"], k=4)
        )
        for _ in range(300)
    ]
    assert_matches_sentencepiece(
        spark,
        list(enumerate(f"t{text}" for text in texts)),
        str(tmp_path / "unigram.model"),
    )


def test_unigram_model_without_byte_fallback(spark, tmp_path):
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    scores = {
        "▁": -2,
        "a": -2,
        "b": -3,
        "ab": -4,
        "ba": -4,
        "▁a": -3.5,
        "aa": -4,
        "bab": -6.5,
        "bc": -1,
    }
    unk_piece = encode_field(1, encode_field(1, b"<unk>") + b"\x18\x02")
    pieces = (
        encode_field(
            1, encode_field(1, piece.encode()) + struct.pack("<Bf", 0x15, score)
        )
        for piece, score in scores.items()
    )
    (tmp_path / "small.model").write_bytes(unk_piece + b"".join(pieces))
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaabbb cx中", k=rng.randrange(25))) for _ in range(400)
    ]
    assert_matches_sentencepiece(
        spark, list(enumerate(texts)), str(tmp_path / "small.model")
    )


def test_empty_input(spark, path):
    assert encode(documents(spark, []), path).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, path):
    processor = SentencePieceProcessor(model_file=path)
    word_ids = processor.encode("word")
    lead_byte_id = processor.piece_to_id("<0xE2>")
    id_lists = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, -1, 10**6],
        [*word_ids, lead_byte_id],
        [*word_ids, 0],
    ]
    df = create_local_dataframe(spark, [(ids,) for ids in id_lists], "ids array<int>")
    texts = [row[0] for row in df.select(decode(df.ids, path)).collect()]
    assert texts == [None, "", "word", "word", "word�", "word ⁇ "]
