"""SentencePiece model wrapper that provides the lattice with a table of piece costs and a word splitter.

In a unigram model, the cost of a path is the sum of its pieces' negated scores. A BPE model has no such scores, but
its output can also be expressed as a lowest-cost path. Define a piece's cost as the merges that build it, each as
(rank, position), and a path's cost as the sorted list of its pieces' merges. BPE always applies the best available
merge, so at the first entry where another path's list differs, the BPE entry is smaller: the BPE path is the
lexicographic minimum. Adding the same merges to two lists preserves their order, which is all that Viterbi requires.
"""

from __future__ import annotations

import sys
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from riskspark.llm.arrays import GOLDEN_RATIO_64, concatenate_lists, sizes_to_offsets

POSITION_BITS = 8
MAX_WORD_BYTES = 1 << POSITION_BITS
SPACE_MARK = "▁"
# A unigram model scores an out-of-vocabulary character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

_NGRAM_HASH_BITS = 20
_NGRAM_HASH_MULTIPLIER = np.uint32(GOLDEN_RATIO_64 >> 32)
_SENTINEL_CODE_POINT = sys.maxunicode + 1
# Appending this protobuf field to a serialised model disables add_dummy_prefix and remove_extra_whitespaces.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"


class Piece(NamedTuple):
    """A vocabulary entry. ``cost`` is a number for a unigram model and a list of merges for a BPE model."""

    piece: str
    id: int
    cost: float | list[int]


class PieceModel:
    """Wrapper around a serialised unigram or BPE model. User-defined symbols are treated like any other piece."""

    def __init__(self, model_proto: bytes) -> None:
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        self._within_text = SentencePieceProcessor(
            model_proto=model_proto + _PRESERVE_WHITESPACE_SPEC
        )
        self.n_ids = processor.get_piece_size()
        self.unknown_id = processor.unk_id()
        self.adds_space = processor.normalize("a").startswith(SPACE_MARK)
        zero_byte_id = processor.piece_to_id("<0x00>")
        self.first_byte_id = zero_byte_id if processor.is_byte(zero_byte_id) else None
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._ids = {
            processor.id_to_piece(i): i
            for i in range(self.n_ids)
            if not any(check(i) for check in special_checks)
        }

    @cached_property
    def is_unigram(self) -> bool:
        """Whether this is a unigram model. SentencePiece only exposes this by rejecting n-best encoding for BPE."""
        try:
            return bool(self._processor.nbest_encode_as_ids("a", 1))
        except RuntimeError:
            return False

    def pieces(self) -> list[Piece]:
        """Return the usable pieces. A BPE piece is unreachable, and excluded, if its own text does not merge into it."""
        scores = {
            piece: self._processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        if self.is_unigram:
            return [
                Piece(piece, self._ids[piece], -score)
                for piece, score in scores.items()
            ]
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        ranks = {piece: rank_by_score[score] for piece, score in scores.items()}
        candidates = (
            Piece(piece, piece_id, _compute_bpe_merges(piece, ranks))
            for piece, piece_id in self._ids.items()
        )
        return [
            piece for piece in candidates if len(piece.cost) == len(piece.piece) - 1
        ]

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each token, indexed by id."""
        surfaces = [b""] * self.n_ids
        surfaces[self.unknown_id] = self._processor.decode([self.unknown_id]).encode()
        for piece, piece_id in self._ids.items():
            surfaces[piece_id] = piece.replace(SPACE_MARK, " ").encode()
        if self.first_byte_id is not None:
            surfaces[self.first_byte_id : self.first_byte_id + 256] = [
                bytes([byte]) for byte in range(256)
            ]
        return surfaces

    def split(self, texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Normalise the texts and split them into words. Return the distinct words and each text's indices into them.

        Texts are split only where no piece can span the boundary, so a text's token ids are the concatenation of its
        words' ids. A fast byte-pair check finds most boundaries, and a finer check runs only on the distinct chunks.
        """
        normalised = [
            self._processor.normalize(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        text_offsets = sizes_to_offsets(list(map(len, normalised)))
        byte_pairs = (data[:-1].astype(np.uint16) << 8) | data[1:]
        chunks = _split_strings(
            data,
            text_offsets,
            np.flatnonzero(self._strange_byte_pairs.take(byte_pairs)) + 1,
        )
        encoded_chunks = chunks.values.dictionary_encode()
        words = self._cut_closely(encoded_chunks.dictionary)
        encoded_words = words.values.dictionary_encode()
        indices_by_chunk = pa.ListArray.from_arrays(
            words.offsets, encoded_words.indices
        )
        return encoded_words.dictionary, concatenate_lists(
            indices_by_chunk.take(encoded_chunks.indices), chunks.offsets
        )

    def encode_long_word(self, word: str) -> list[int]:
        """Encode a word over ``MAX_WORD_BYTES`` directly with SentencePiece, as its lattice would not fit in one row."""
        return self._within_text.encode(word)

    def _cut_closely(self, chunks: pa.Array) -> pa.ListArray:
        """Split chunks at character boundaries that no piece can span.

        A piece spanning ``ab|cd`` must equal ``bc``, start with ``bcd``, end with ``abc`` or contain ``abcd``.
        """
        byte_offsets = sizes_to_offsets(pc.binary_length(chunks).to_numpy())
        data = np.frombuffer(chunks.buffers()[2] or b"", np.uint8, byte_offsets[-1])
        char_offsets = sizes_to_offsets(pc.utf8_length(chunks).to_numpy())
        code_points = np.insert(
            _code_points(data.tobytes().decode()), char_offsets, _SENTINEL_CODE_POINT
        )
        (bigrams, trigrams, fourgrams), (exact, prefixes, suffixes, infixes) = (
            _ngram_hash_slots(code_points),
            self._grams_of_pieces,
        )
        is_spanned = np.zeros(len(code_points), bool)
        is_spanned[2:-1] = (
            exact.take(bigrams[1:-1])
            | prefixes.take(trigrams[1:])
            | suffixes.take(trigrams[:-1])
        )
        is_spanned[2:-1] |= infixes.take(fourgrams)
        return _split_strings(
            data,
            byte_offsets,
            np.flatnonzero(data & 0xC0 != 0x80)[
                ~is_spanned[code_points != _SENTINEL_CODE_POINT]
            ],
        )

    @cached_property
    def _strange_byte_pairs(self) -> np.ndarray:
        """Lookup table of splittable byte pairs: those that cross a character boundary and occur in no piece."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair
            for piece in map(str.encode, self._ids)
            for pair in zip(piece, piece[1:])
        }:
            can_split[pair] = False
        return can_split.ravel()

    @cached_property
    def _grams_of_pieces(self) -> np.ndarray:
        """Hashed n-gram sets for the four ways a piece can span a boundary. A hash collision only skips a split."""
        ngram_groups = (
            (2, [piece for piece in self._ids if len(piece) == 2]),
            (3, [piece[:3] for piece in self._ids if len(piece) > 2]),
            (3, [piece[-3:] for piece in self._ids if len(piece) > 2]),
            (
                4,
                [
                    piece[start : start + 4]
                    for piece in self._ids
                    for start in range(len(piece) - 3)
                ],
            ),
        )
        bitmaps = np.zeros((len(ngram_groups), 1 << _NGRAM_HASH_BITS), bool)
        for bitmap, (size, ngrams) in zip(bitmaps, ngram_groups):
            bitmap[
                _ngram_hash_slots(_code_points("".join(ngrams)))[size - 2][::size]
            ] = True
        return bitmaps


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _ngram_hash_slots(code_points: np.ndarray) -> list[np.ndarray]:
    """Return the hash table slot of every character 2-gram, 3-gram and 4-gram."""
    hashes = code_points * _NGRAM_HASH_MULTIPLIER
    slots = []
    for shift in (1, 2, 3):
        hashes = (hashes[:-1] + code_points[shift:]) * _NGRAM_HASH_MULTIPLIER
        slots.append(hashes >> (32 - _NGRAM_HASH_BITS))
    return slots


def _split_strings(
    data: np.ndarray, string_offsets: np.ndarray, split_offsets: np.ndarray
) -> pa.ListArray:
    """Split contiguous UTF-8 strings at ``split_offsets`` without copying, returning a list of parts per string."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[split_offsets] = is_start[string_offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    parts = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, string_offsets), parts)


def _compute_bpe_merges(piece: str, ranks: dict[str, int]) -> list[int]:
    """Return the merges BPE applies to the piece's text, each packing its rank and the removed boundary into one int."""
    boundaries = list(range(len(piece) + 1))
    merges = []
    while True:
        spans = zip(boundaries, boundaries[1:], boundaries[2:])
        candidates = [
            (ranks[piece[left:right]], middle)
            for left, middle, right in spans
            if piece[left:right] in ranks
        ]
        if not candidates:
            return merges
        rank, boundary = min(candidates)
        boundaries.remove(boundary)
        merges.append(rank * MAX_WORD_BYTES + boundary)
