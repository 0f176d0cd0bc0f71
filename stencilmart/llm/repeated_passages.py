"""Deduplicate passages across a corpus, using fixed-size blocks as anchors.

Each document is split into non-overlapping *blocks* of half a window, so every window contains at
least one full block, and any later copy of the window also contains that block's words.

1. **Probe.** The blocks are indexed in shards and probed with the rolling hash at every word.
2. **Extend.** Each hit is extended to the window length, for every split of the extra words
   between left and right. An extension is a duplicate if an earlier hit has the same one. Hits are
   grouped by extension rather than compared pairwise, so even a block found in a third of all
   documents has a cost proportional to its occurrences.
3. **Remove.** Duplicate extensions are merged into maximal spans and removed from the text.

Duplicates within a batch of documents are resolved locally, and only one occurrence is sent to the
index. This keeps a frequent passage from skewing the shard that it hashes to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stencilmart.llm.batches import iter_byte_batches, limit_arrow_batch_size
from stencilmart.llm.corpus import deduplicate_by_id
from stencilmart.llm.postings import PACKET_SCHEMA, POSITIONS_SCHEMA, Postings
from stencilmart.llm.words import (
    ASCII_WHITESPACE,
    TokenizedTexts,
    combine_hashes,
    range_coverage_mask,
    rolling_hashes,
    spans_by_text,
    split_words,
)
from stencilmart.session import target_task_count
from stencilmart.sources.folders import ScratchFolder

SHARD_BYTES = 12 << 20
"""Approximate bytes of input text whose postings go to one index shard."""

_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "repeats array<struct<start: int, end: int>>"
)


def _to_batch_word_indices(
    words: TokenizedTexts, positions: pa.ListArray
) -> np.ndarray:
    """Convert per-text word positions to batch-level word indices."""
    lengths = positions.value_lengths().fill_null(0).to_numpy()
    return np.repeat(words.bounds[:-1], lengths) + positions.flatten().to_numpy()


def _build_postings(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    word_indices: np.ndarray,
    keys: np.ndarray,
) -> Postings:
    text_indices = words.texts()[word_indices]
    return Postings(
        keys,
        batch["doc_id"].to_numpy()[text_indices],
        word_indices - words.bounds[text_indices],
    )


def _factorize_hashes(hashes: np.ndarray) -> np.ndarray:
    """Encode hashes as integer codes, assigned in order of first occurrence."""
    return pa.array(hashes).dictionary_encode().indices.to_numpy()


@dataclass(frozen=True)
class _AnchorPipeline:
    """Stages for one window size. Shard ids >= ``shards`` carry matches resolved within a batch."""

    window: int
    shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def probes(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Emit each distinct rolling hash to its shard, preferring a block-aligned occurrence."""
        words = split_words(batch["text"], ASCII_WHITESPACE)
        starts = np.flatnonzero(words.remaining() >= self.block)
        hashes = rolling_hashes(words.hashes(), self.block)[starts]
        postings = _build_postings(batch, words, starts, hashes.astype(np.uint32))
        codes = _factorize_hashes(hashes)
        counts = np.bincount(codes)
        block_indices = np.flatnonzero(postings.places % self.block == 0)
        emit_indices = np.empty(len(counts), np.int64)
        emit_indices[codes] = np.arange(len(codes))
        emit_indices[codes[block_indices]] = block_indices
        yield from self._packets(
            postings, hashes, np.sort(emit_indices), settled=counts[codes] > 1
        )

    def hits(self, packets: pa.Table) -> Postings:
        """Return the probes that match a block other than themselves, plus the matched blocks.

        Short keys suffice because a false positive only costs an extension that fails to match.
        """
        postings = Postings.unpack(packets, np.uint32)
        if packets["shard"][0].as_py() >= self.shards:
            return postings
        block_keys = pc.unique(postings.keys[postings.places % self.block == 0])
        key_indices = (
            pc.index_in(postings.keys, block_keys).fill_null(len(block_keys)).to_numpy()
        )
        return postings.where(
            (key_indices < len(block_keys))
            & (np.bincount(key_indices) > 1)[key_indices]
        )

    def extensions(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Extend hits to windows and emit each one's first occurrence in the batch to its shard."""
        words = split_words(batch["text"], ASCII_WHITESPACE)
        hits = _to_batch_word_indices(words, batch["places"])
        is_candidate = range_coverage_mask(
            np.maximum(hits - self.block + 1, 0), hits + 1, len(words.ids)
        )
        starts = np.flatnonzero(is_candidate & (words.remaining() >= self.window))
        hashes = rolling_hashes(words.hashes(), self.block)
        prefix_hashes = hashes[starts]
        suffix_hashes = hashes[starts + self.window - self.block]
        postings = _build_postings(
            batch, words, starts, combine_hashes(prefix_hashes, suffix_hashes)
        )
        is_first = (
            np.diff(np.maximum.accumulate(_factorize_hashes(postings.keys)), prepend=-1)
            > 0
        )
        # Shard by a second hash, so that adding shards also reduces collisions.
        yield from self._packets(
            postings,
            combine_hashes(suffix_hashes, prefix_hashes),
            is_first,
            settled=~is_first,
        )

    def repeats(self, packets: pa.Table) -> Postings:
        """Return the extensions that duplicate an earlier occurrence."""
        postings = Postings.unpack(packets, np.uint64)
        if packets["shard"][0].as_py() >= self.shards:
            return postings
        order = np.lexsort((postings.places, postings.doc_ids, postings.keys))
        return postings.where(np.sort(order[1:][np.diff(postings.keys[order]) == 0]))

    def cut(self, batch: pa.RecordBatch) -> list:
        """Remove the duplicate windows starting at ``places`` and return the result columns."""
        words = split_words(batch["text"], ASCII_WHITESPACE)
        starts = _to_batch_word_indices(words, batch["places"])
        repeats = spans_by_text(
            words, range_coverage_mask(starts, starts + self.window, len(words.ids))
        )
        texts = []
        for row, spans in enumerate(repeats):
            end = words.offsets[row + 1] - 1
            byte_offsets = np.append(
                words.starts[words.bounds[row] : words.bounds[row + 1]], end
            )
            bounds = [
                words.offsets[row],
                *(byte_offsets[pos] for span in spans for pos in span),
                end,
            ]
            texts.append(
                b"".join(words.data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )
        removed_counts = [
            sum(stop - start for start, stop in spans) for spans in repeats
        ]
        return [batch["doc_id"], texts, words.counts(), removed_counts, repeats]

    def _packets(
        self,
        postings: Postings,
        hashes: np.ndarray,
        selector: np.ndarray,
        settled: np.ndarray,
    ) -> Iterator[pa.RecordBatch]:
        yield postings.where(selector).pack(
            (hashes[selector] >> 32).astype(np.uint32) % self.shards
        )
        local_matches = postings.where(settled)
        yield local_matches.pack(self.shards + self._home_shards(local_matches))

    def _home_shards(self, postings: Postings) -> np.ndarray:
        return combine_hashes(postings.doc_ids.view(np.uint64), 0) % self.shards

    def exchange(
        self,
        docs: DataFrame,
        map_fn: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
        match_fn: Callable[[pa.Table], Postings],
    ) -> DataFrame:
        """Shuffle packets by shard, find matches in each, and regroup their positions by document."""

        def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                packet
                for batch in _split_batches_by_bytes(batches)
                for packet in map_fn(batch)
            )

        def find_matches(shard: pa.Table) -> pa.Table:
            matches = match_fn(shard)
            keyless = matches._replace(keys=np.zeros(len(matches.keys), np.uint8))
            return pa.table(keyless.pack(self._home_shards(matches)))

        def group_positions(shard: pa.Table) -> pa.Table:
            return Postings.unpack(shard, np.uint8).by_document()

        # Sort by id so a batch's first occurrence is its earliest and task retries batch identically.
        packets = docs.sortWithinPartitions("doc_id").mapInArrow(
            emit_packets, PACKET_SCHEMA
        )
        match_packets = packets.groupBy("shard").applyInArrow(
            find_matches, PACKET_SCHEMA
        )
        return match_packets.groupBy("shard").applyInArrow(
            group_positions, POSITIONS_SCHEMA
        )


def _split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_byte_batches(batch["text"])
    )


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by ``doc_id`` and then by position, so the first of several identical texts is kept.
    Returns ``doc_id``, the remaining ``text`` with its whitespace, ``n_words``, ``n_removed``
    and the ``repeats`` as half-open word ranges.

    Texts are never truncated; null texts become empty strings. Rows are deduplicated by id. Rows
    with a null id are left intact and never count as an earlier occurrence. Other columns are
    ignored, and empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    docs = deduplicate_by_id(docs).select(col("doc_id").cast("bigint"), "text")
    docs_with_id = docs.where("doc_id IS NOT NULL")
    total_bytes = docs_with_id.agg(F.sum(octet_length("text"))).first()[0] or 0
    pipeline = _AnchorPipeline(
        window, max(target_task_count(spark), total_bytes // SHARD_BYTES)
    )
    with ScratchFolder(spark, "anchor_hits") as scratch:
        hits = scratch.store(
            pipeline.exchange(docs_with_id, pipeline.probes, pipeline.hits)
        )
        with_hits = docs_with_id.join(hits, "doc_id")
        repeats = pipeline.exchange(with_hits, pipeline.extensions, pipeline.repeats)
        repeats = ScratchFolder(spark, "repeats").store(repeats)
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def remove_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches_by_bytes(batches):
            yield pa.record_batch(pipeline.cut(batch), schema=schema)

    with_repeats = docs_with_id.join(repeats, "doc_id", "left")
    docs_without_id = docs.where("doc_id IS NULL")
    return with_repeats.unionByName(
        docs_without_id, allowMissingColumns=True
    ).mapInArrow(remove_repeats, _RESULT_SCHEMA)
