"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

ASCII_WHITESPACE = b" \t\n\v\f\r"

# An odd 64-bit multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, indexed from 0 across the whole batch.

    Word ``i`` is ``vocabulary[ids[i]]`` and starts at byte ``starts[i]`` of ``data``, which holds
    the newline-terminated texts. Text ``t`` starts at byte ``offsets[t]`` and contains the words
    from ``bounds[t]`` up to, but not including, ``bounds[t + 1]``.
    """

    data: bytes
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), self.counts())

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words left in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.ids))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.ids]


def byte_mask(data: bytes, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that appear in ``byte_values``."""
    return np.frombuffer(
        data.translate(bytes(code in byte_values for code in range(256))), bool
    )


def split_words(
    texts: pa.Array, separators: bytes, lower: bool = False
) -> TokenizedTexts:
    """Split texts on ASCII ``separators``. ``lower`` lowercases only the letters A to Z."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    data = b"\n".join([*parts, b""])
    data = data.lower() if lower else data
    offsets = np.cumsum([0, *(len(part) + 1 for part in parts)])
    word_boundaries = np.flatnonzero(np.diff(byte_mask(data, separators), prepend=True))
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2]
    packed = [
        np.concatenate([[0], np.cumsum(ends - starts)]),
        data.translate(None, separators),
    ]
    buffers = [None, *map(pa.py_buffer, packed)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        data, offsets, bounds, starts, words.indices.to_numpy(), words.dictionary
    )


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = first * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    return mixed


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every complete sliding window of ``window_size`` words."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:num_windows]
    for shift in range(1, window_size):
        window_hashes = combine_hashes(
            window_hashes, hashes[shift : shift + num_windows]
        )
    return window_hashes


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def spans_by_text(
    words: TokenizedTexts, mask: np.ndarray
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal runs of flagged words as half-open, text-relative word ranges."""
    spans: list[list[tuple[int, int]]] = [[] for _ in words.counts()]
    for text_idx in np.unique(words.texts()[mask]):
        text_mask = mask[words.bounds[text_idx] : words.bounds[text_idx + 1]]
        boundaries = np.flatnonzero(
            np.diff(text_mask, prepend=False, append=False)
        ).tolist()
        spans[text_idx] = list(zip(boundaries[::2], boundaries[1::2]))
    return spans
