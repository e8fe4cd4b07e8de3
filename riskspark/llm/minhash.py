"""Word shingles and their circulant MinHash sketches, computed inside tasks.

Circulant MinHash (Li and Li, "C-MinHash", 2021) needs two permutations however long the signature is. The first
scatters the shingles over a ring of positions. The second gives each position a value, and is shifted by one place
for every further coordinate. All coordinates of one shingle are therefore a contiguous stretch of a single table.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from riskspark.llm.arrays import hash_ngrams, hash_words, mix64, resident

RING_BITS = 22
PARITY_BITS = 2048
SHINGLES_PER_STEP = 4096
SCREENING_FALSE_NEGATIVE_RATE = 1e-9

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_digest binary, bands array<long>, signature binary, parity binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """When two texts are near copies, and how candidates for that are found.

    They are if the Jaccard similarity of their sets of ``shingle_words`` consecutive words, with A-Z in lower case,
    is at least ``min_percent``. With the default bands, a pair at exactly 80 per cent shares none with probability
    5e-8, and a pair at 85 per cent with probability 6e-11.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 32
    band_rows: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_bands, self.band_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "sizes must be positive, and the similarity a percentage above zero"
            )

    @property
    def n_coordinates(self) -> int:
        """The length of a signature."""
        return self.n_bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """Near copies agree in fewer coordinates than this with a probability below ``SCREENING_RISK``."""
        n, p = self.n_coordinates, self.min_percent / 100
        at_most = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(chance <= SCREENING_FALSE_NEGATIVE_RATE for chance in at_most)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """The full set. A text with too few words has them all as one shingle, and one without words has none."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def holds(self, one: set, other: set) -> bool:
        """The exact test, on full sets."""
        common = len(one & other)
        return common > 0 and 100 * common >= self.min_percent * (
            len(one) + len(other) - common
        )


def hash_shingles(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Each text's set of shingles, as sorted 64-bit hashes."""
    words, offsets = hash_words(pc.ascii_lower(texts))
    grams = hash_ngrams(words, n_words)
    for start, end in pairwise(offsets.tolist()):
        if end - start >= n_words:
            ordered = np.sort(grams[start : end - n_words + 1])
            yield ordered[np.append(True, ordered[1:] != ordered[:-1])]
        else:
            yield hash_ngrams(words[start:end], max(end - start, 1))


def sketch(docs: pa.RecordBatch, likeness: SimilarityConfig) -> pa.RecordBatch:
    """The ``SKETCH`` of each document: what banding and screening need in place of its text."""
    scatter, shifted_values = resident(
        _build_permutations, likeness.seed, likeness.n_coordinates
    )
    signatures = np.full(
        (docs.num_rows, likeness.n_coordinates), 1 << RING_BITS, np.uint32
    )
    sizes, digests, parities = [], [], []
    for signature, shingles in zip(
        signatures, hash_shingles(docs["text"], likeness.shingle_words)
    ):
        positions = scatter[shingles >> (64 - RING_BITS)]
        for first in range(0, len(positions), SHINGLES_PER_STEP):
            least = shifted_values[positions[first : first + SHINGLES_PER_STEP]].min(
                axis=0
            )
            np.minimum(signature, least, out=signature)
        sizes.append(len(shingles))
        digests.append(hashlib.sha256(shingles).digest())
        per_bit = np.bincount(
            (shingles % PARITY_BITS).astype(np.int64), minlength=PARITY_BITS
        )
        parities.append(np.packbits(per_bit % 2 == 1).tobytes())

    bands = np.tile(np.arange(likeness.n_bands, dtype=np.uint64), docs.num_rows)
    for coordinate in signatures.reshape(-1, likeness.band_rows).T:
        bands = mix64(bands) + coordinate
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": pa.array(sizes, pa.int64()),
            "set_digest": digests,
            "bands": list(mix64(bands).view(np.int64).reshape(docs.num_rows, -1)),
            "signature": [
                low_bytes.tobytes() for low_bytes in signatures.astype(np.uint8)
            ],
            "parity": parities,
        }
    )


def screen_candidate_pairs(
    sketches: pa.RecordBatch,
    one: np.ndarray,
    other: np.ndarray,
    likeness: SimilarityConfig,
) -> np.ndarray:
    """Screen pairs of row numbers, so that the texts of hopeless candidates need not be fetched.

    Sizes and parities give a certain lower bound on the shingles that only one of the two has, which is nearly exact
    for short texts. The signatures' agreement rules out dissimilar long ones.
    """
    sizes = sketches["n_shingles"].to_numpy()
    parities = _binary_to_matrix(sketches["parity"], np.uint64)
    signatures = _binary_to_matrix(sketches["signature"], np.uint8)
    odd_bits = np.bitwise_count(parities[one] ^ parities[other]).sum(
        axis=1, dtype=np.int64
    )
    unshared = np.maximum(odd_bits, np.abs(sizes[one] - sizes[other]))
    total = sizes[one] + sizes[other]
    possible = 100 * (total - unshared) >= likeness.min_percent * (total + unshared)
    agreement = (signatures[one[possible]] == signatures[other[possible]]).sum(axis=1)
    possible[possible] = agreement >= likeness.min_agreement
    return possible


def _binary_to_matrix(column: pa.Array, kind: type) -> np.ndarray:
    width = len(column[0].as_py())
    rows = column.cast(pa.binary(width))
    data = np.frombuffer(
        rows.buffers()[1], np.uint8, width * len(rows), width * rows.offset
    )
    return data.view(kind).reshape(len(rows), -1)


def _build_permutations(seed: int, n_coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The first permutation, and a view of the second whose row ``p`` holds its values at ``p`` under every shift."""
    random = np.random.default_rng(seed)
    scatter, values = (
        random.permutation(np.arange(1 << RING_BITS, dtype=np.uint32)) for _ in range(2)
    )
    return scatter, sliding_window_view(
        np.concatenate([values, values[: n_coordinates - 1]]), n_coordinates
    )
