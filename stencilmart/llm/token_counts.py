"""Exact token counting with Arrow UDFs that return only the counts, not the tokens.

Texts are split before every space between two visible characters, where no token can cross the
split. The resulting pieces are grouped into batches of equal byte size, regardless of text length,
and the pieces in each batch that the task has not already cached are encoded together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stencilmart.llm.batches import BATCH_BYTES, limit_arrow_batch_size

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_MODEL_BYTES = 128 << 20
_ENCODE_BATCH_BYTES = 1 << 16
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 32
_SPLIT_PROBE_TEXT = (
    "It's one of the a,b  c 12 3.4 x\n y \n\nz é ñu - 'll <s> <|endoftext|> 中 文 in "
)


class Encoder:
    """A ``.json`` or ``.model`` tokenizer that applies no special tokens, padding or truncation."""

    def __init__(self, model: bytes, suffix: str) -> None:
        self._json = suffix == ".json"
        self._known: dict[bool, dict[str, int]] = {False: {}, True: {}}
        if self._json:
            self._tokenizer = Tokenizer.from_buffer(model)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        else:
            self._tokenizer = SentencePieceProcessor(model_proto=model)

    def lengths(self, pieces: pa.Array, inner: bool) -> np.ndarray:
        """Return token counts for pieces that start a text or, if ``inner``, follow a split."""
        dict_encoded = pieces.dictionary_encode()
        cache = self._known[inner]
        unique_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(cache.get, unique_pieces, repeat(-1)), np.int64, len(unique_pieces)
        )
        miss_batches = np.array_split(
            np.flatnonzero(counts < 0), 1 + pieces.nbytes // _ENCODE_BATCH_BYTES
        )
        for indices in filter(len, miss_batches):
            uncached = unique_pieces[indices].tolist()
            counts[indices] = new_counts = self._encode(uncached, inner)
            if len(cache) < _MAX_CACHED_PIECES:
                cache.update(
                    pair
                    for pair in zip(uncached, new_counts)
                    if len(pair[0]) <= _MAX_CACHED_PIECE_LENGTH
                )
        return counts[dict_encoded.indices.to_numpy()]

    def allows_cuts(self) -> bool:
        """Return whether splitting preserves a probe text's count (false if tokens span words)."""
        [unsplit_count] = self._encode([_SPLIT_PROBE_TEXT], inner=False)
        return (
            count_tokens_per_text(
                pa.array([_SPLIT_PROBE_TEXT]), self, _ENCODE_BATCH_BYTES, cut=True
            )[0]
            == unsplit_count
        )

    def _encode(self, pieces: list[str], inner: bool) -> list[int]:
        if self._json:
            encoded = self._tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        else:
            # SentencePiece prepends a space to every input, so drop the one at the split point.
            encoded = self._tokenizer.encode(
                [piece[inner:] for piece in pieces], num_threads=1
            )
        return list(map(len, encoded))


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte offsets of spaces between two visible characters.

    A non-ASCII character counts as visible only if no whitespace character shares its leading
    byte.
    """
    spaces = np.flatnonzero(data[3:-1] == 0x20) + 3
    last = data[spaces - 1]
    second_last = data[spaces - 2]
    third_last = data[spaces - 3]
    follows_visible = (last > 0x20) & (last < 0x7F)
    follows_visible |= (second_last >= 0xC3) & (second_last <= 0xDF)
    follows_visible |= (third_last == 0xE0) | (
        (third_last >= 0xE4) & (third_last <= 0xED)
    )
    return spaces[follows_visible & (data[spaces + 1] > 0x20)]


def _iter_batch_boundaries(
    data: np.ndarray, offsets: np.ndarray, batch_bytes: int, cut: bool
) -> Iterator[np.ndarray]:
    """Yield piece boundaries in batches of about ``batch_bytes``. A text may span batches."""
    boundaries = offsets[:1]
    for start, stop in pairwise(
        [*range(offsets[0], offsets[-1], batch_bytes), offsets[-1]]
    ):
        text_ends = offsets[(offsets > start) & (offsets <= stop)]
        split_points = (
            find_safe_split_points(data[start:stop]) + start if cut else text_ends
        )
        split_points = split_points[~np.isin(split_points + 1, text_ends, kind="table")]
        boundaries = np.sort(
            np.concatenate([boundaries[-1:], split_points, text_ends]), kind="stable"
        )
        boundaries = boundaries[np.diff(boundaries, prepend=-1) > 0]
        yield boundaries


def count_tokens_per_text(
    texts: pa.Array, encoder: Encoder, batch_bytes: int, cut: bool
) -> np.ndarray:
    """Return the number of tokens in each text."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    totals = np.zeros(len(texts), np.int64)
    for boundaries in _iter_batch_boundaries(
        np.frombuffer(data or b"", np.uint8), offsets, batch_bytes, cut
    ):
        buffers = [None, pa.py_buffer(boundaries), data]
        pieces = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
        text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        follows_split = offsets[text_indices] < boundaries[:-1]
        for inner in (False, True):
            mask = follows_split == inner
            np.add.at(
                totals, text_indices[mask], encoder.lengths(pieces.filter(mask), inner)
            )
    return totals


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    text_column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, matching the tokenizer library's count for each full text.

    ``tokenizer_path`` is a ``.json`` file for ``tokenizers`` or a ``.model`` file for
    ``sentencepiece``, and defaults to :data:`DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``. The file is
    read on the driver and broadcast. No BOS or EOS tokens are added. Null and empty texts have
    zero tokens. Very long texts are split across batches, but a span with no safe split point is
    encoded in one piece.

    No shuffle is required. Each input row, including duplicates, produces one output row with its
    other columns unchanged, including nulls. An existing ``n_tokens`` column is overwritten.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    if path.suffix not in (".json", ".model") or path.stat().st_size > _MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} is not a .json or .model tokenizer of a size that can be sent"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    suffix = path.suffix
    can_split = Encoder(broadcast_model.value, suffix).allows_cuts()
    limit_arrow_batch_size(docs.sparkSession)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(broadcast_model.value, suffix)
        for texts in batches:
            yield pa.array(
                count_tokens_per_text(texts, encoder, batch_bytes, can_split)
            )

    return docs.withColumn(
        "n_tokens", arrow_udf(count_batch_tokens, "bigint")(text_column)
    )
