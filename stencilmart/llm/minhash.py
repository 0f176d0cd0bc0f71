"""Shingling, b-bit MinHash signatures and LSH band keys for near-duplicate detection."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from stencilmart.llm.words import (
    ASCII_WHITESPACE,
    combine_hashes,
    rolling_hashes,
    split_words,
)

SKETCH_FIELDS = (
    "n_shingles bigint, set_digest binary, signature binary, buckets array<bigint>"
)

_SHINGLE_BATCH_SIZE = 512
_MARGIN_STDDEVS = 6


@dataclass(frozen=True)
class MinHash:
    """Defines the near-duplicate threshold and computes MinHash LSH sketches.

    Two documents are near-duplicates if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``percent``. Each band has ``band_rows`` min-hashes, and the band
    count ensures a pair at the threshold shares no band with probability at most ``miss_rate``.
    A signature stores the low ``bits`` of each min-hash.
    """

    shingle_words: int = 5
    percent: int = 80
    bits: int = 2
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100 and 0 < self.bits <= 16 and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"percent, bits or miss_rate is out of range in {self}")
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("a shingle needs a word and a band needs a row")

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def permutations(self) -> int:
        """The number of min-hashes per document."""
        return self.bands * self.band_rows

    @property
    def least_estimate(self) -> float:
        """The estimated similarity below which a pair can be safely pruned without verification."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.percent / 100
        stddev = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return self.percent / 100 - _MARGIN_STDDEVS * stddev

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each ASCII-lowercased text.

        A text shorter than the shingle size produces one shingle, or none if it has no words.
        """
        words = split_words(texts, ASCII_WHITESPACE, lower=True)
        hashes = words.hashes()
        shingle_size = self.shingle_words
        shingles = rolling_hashes(hashes, shingle_size)
        shingle_sets = []
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < shingle_size:
                shingle_sets.append(
                    rolling_hashes(hashes[start:end], end - start).view(np.int64)
                )
            else:
                sorted_hashes = np.sort(
                    shingles[start : end - shingle_size + 1].view(np.int64)
                )
                shingle_sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
        return shingle_sets

    def sketches(self, texts: pa.Array) -> list[tuple]:
        """Compute the :data:`SKETCH_FIELDS` for each text."""
        shingle_sets = self.shingle_sets(texts)
        min_hashes = self._minima(shingle_sets)
        sketch_parts = zip(
            shingle_sets, self._pack(min_hashes), self._band_keys(min_hashes)
        )
        return [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                signature.tobytes(),
                buckets,
            )
            for shingles, signature, buckets in sketch_parts
        ]

    def unpack(self, signatures: list[bytes]) -> np.ndarray:
        """Unpack signatures into an array of shape (documents, bit planes, 64-bit words)."""
        flat_words = np.frombuffer(b"".join(signatures), np.uint64)
        return flat_words.reshape(len(signatures), self.bits, -1)

    def estimate(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate one signature's Jaccard similarity to many, correcting for random collisions."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(others ^ signature, axis=1)
        ).sum(axis=1)
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.permutations - collision_prob) / (
            1 - collision_prob
        )

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's min-hash under every permutation (multiplication by an odd number)."""
        seeds = [
            xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(self.permutations)
        ]
        multipliers = np.array(seeds, np.uint32)[:, None]
        min_hashes = np.full(
            (len(shingle_sets), self.permutations), np.iinfo(np.uint32).max, np.uint32
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            values = shingles.astype(np.uint32)
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * values[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(row, permuted.min(axis=1), out=row)
        # A product's low bits do not depend on its factors' high bits, so XOR-fold the high bits in.
        return min_hashes ^ (min_hashes >> 8) ^ (min_hashes >> 16)

    def _pack(self, min_hashes: np.ndarray) -> np.ndarray:
        padded = np.pad(min_hashes, [(0, 0), (0, -self.permutations % 64)])
        planes = [
            np.packbits((padded >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        return np.hstack(planes)

    def _band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        keys = np.tile(
            np.arange(1, self.bands + 1, dtype=np.uint64), (len(min_hashes), 1)
        )
        for row in range(self.band_rows):
            keys = combine_hashes(keys, min_hashes[:, row :: self.band_rows])
        return keys.view(np.int64)
