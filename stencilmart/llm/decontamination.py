"""Detect benchmark contamination in training documents using suffix arrays.

Each task processes one shard of documents at a time, building a suffix array and binary-searching
it for every suffix of every benchmark item. The documents are never shuffled, and words are
compared exactly, not by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from stencilmart.llm.batches import apply_text_udf
from stencilmart.llm.suffix_array import NO_WORD, SuffixRanges, SuffixArray
from stencilmart.llm.words import (
    TokenizedTexts,
    range_coverage_mask,
    spans_by_text,
    split_words,
)
from stencilmart.sources.folders import ScratchFolder

BLOCK_BYTES = 8 << 20
"""Approximate bytes of benchmark text broadcast and searched per pass over the documents."""

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_BYTES_PER_ITEM = 64
_MAX_BLOCK_SKEW = 8
_PLACES_AT_ONCE = 1 << 20

_MERGE_SPANS_SQL = """aggregate(array_sort(found.hits), slice(found.hits, 1, 0), (done, span) -> if(
    span.start <= get(done, size(done) - 1).end,
    array_append(slice(done, 1, size(done) - 1), named_struct(
        'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, span.end))),
    array_append(done, span)))"""


def _iter_suffix_matches(
    ranges: SuffixRanges, suffix_order: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each query with every suffix in its range, yielding batches of bounded size."""
    batch_ids = np.cumsum(ranges.high - ranges.low) // _PLACES_AT_ONCE
    for start, stop in pairwise(
        [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(batch_ids)]
    ):
        queries, low, high = ranges.where(slice(start, stop))
        sizes = high - low
        if total := sizes.sum():
            suffixes = np.arange(total) + np.repeat(high - np.cumsum(sizes), sizes)
            yield np.repeat(queries, sizes), suffix_order[suffixes]


def _add_end_tokens(
    words: TokenizedTexts, ids: np.ndarray, end_tokens: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return the ids with an end token after each text, plus each token's text index and offset."""
    lengths = words.counts() + 1
    text_indices = np.repeat(np.arange(len(lengths)), lengths)
    offsets = (
        np.arange(len(text_indices)) - (np.cumsum(lengths) - lengths)[text_indices]
    )
    return np.insert(ids, words.bounds[1:], end_tokens), text_indices, offsets


def search_shard(
    texts: pa.Array, items: TokenizedTexts, item_ids: list, window: int
) -> list[tuple]:
    """Return each text's word count, matched spans and longest match per benchmark item."""
    words = split_words(texts, _SEPARATORS, lower=True)
    end_tokens = len(words.vocabulary) + np.arange(len(texts))
    tokens, doc_indices, doc_offsets = _add_end_tokens(words, words.ids, end_tokens)
    vocab_mapping = (
        pc.index_in(items.vocabulary, words.vocabulary).fill_null(NO_WORD).to_numpy()
    )
    query, item_indices, item_offsets = _add_end_tokens(
        items, vocab_mapping[items.ids], NO_WORD
    )
    item_lengths = items.counts()[item_indices]
    min_lengths = np.clip(item_lengths, 1, window)
    index = SuffixArray(tokens, depth=items.counts().max(initial=1))

    match_lengths = np.zeros(len(tokens), np.int64)
    longest_by_doc = [{} for _ in range(len(texts))]
    suffixes = np.flatnonzero(item_lengths - item_offsets >= min_lengths)
    for length, matching, longer in index.narrow(query, suffixes):
        meets_min_length = min_lengths[matching.queries] <= length
        for maximal_ranges in (
            matching._replace(high=longer.low),
            matching._replace(low=longer.high),
        ):
            for query_starts, positions in _iter_suffix_matches(
                maximal_ranges.where(meets_min_length), index.order
            ):
                match_lengths[positions] = length
                pair_keys = (
                    doc_indices[positions] * len(item_ids) + item_indices[query_starts]
                )
                sort_order = np.lexsort((query_starts, positions, pair_keys))
                for earliest in sort_order[
                    np.diff(pair_keys[sort_order], prepend=-1) > 0
                ]:
                    query_start = query_starts[earliest]
                    position = positions[earliest]
                    match = (-length, doc_offsets[position], item_offsets[query_start])
                    longest, item_id = (
                        longest_by_doc[doc_indices[position]],
                        item_ids[item_indices[query_start]],
                    )
                    longest[item_id] = min(longest.get(item_id, match), match)

    starts = np.flatnonzero(match_lengths)
    hit_mask = range_coverage_mask(starts, starts + match_lengths[starts], len(tokens))[
        tokens < len(words.vocabulary)
    ]
    matches = (
        [
            (item_id, *offsets, -neg_len)
            for item_id, (neg_len, *offsets) in longest.items()
        ]
        for longest in longest_by_doc
    )
    return list(zip(words.counts(), spans_by_text(words, hit_mask), matches))


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Hash-partition the benchmark by ``item_id`` and yield blocks small enough to broadcast."""
    items = benchmark.select("item_id", "text").where("text IS NOT NULL")
    size_expr = coalesce(F.sum(octet_length("text") + _BYTES_PER_ITEM), lit(0))
    num_blocks = 1 + items.agg(size_expr).first()[0] // BLOCK_BYTES
    for block_index in range(num_blocks):
        block = items.where(pmod(xxhash64("item_id"), lit(num_blocks)) == block_index)
        if (
            num_blocks > 1
            and block.agg(size_expr).first()[0] > _MAX_BLOCK_SKEW * BLOCK_BYTES
        ):
            raise ValueError("one benchmark item holds too much text to be broadcast")
        yield block.toArrow()


def _search_block(
    docs: DataFrame, block: pa.Table, id_type: str, text: Column, window: int
) -> Column:
    items = split_words(block["text"].combine_chunks(), _SEPARATORS, lower=True)
    broadcast_items = docs.sparkSession.sparkContext.broadcast(
        (vars(items), block["item_id"].to_pylist())
    )
    schema_ddl = (
        "n_words bigint, hits array<struct<start: int, end: int>>, "
        f"matches array<struct<item_id: {id_type}, start: int, item_start: int, length: int>>"
    )

    def search(texts: pa.Array) -> list[tuple]:
        item_words, item_ids = broadcast_items.value
        return search_shard(texts, TokenizedTexts(**item_words), item_ids, window)

    return apply_text_udf(search, schema_ddl, text)


def _search_benchmark(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Search block by block, returning each document as ``row`` and its results as ``found``."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    rows = docs.select(struct("*").alias("row"))
    text = col("row.text")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    blocks = _iter_benchmark_blocks(benchmark)
    rows = rows.withColumn(
        "found", _search_block(docs, next(blocks), id_type, text, window)
    )
    for block in blocks:
        block_result = _search_block(docs, block, id_type, text, window)
        merged = (
            concat(f"found.{name}", block_result[name]).alias(name)
            for name in ("hits", "matches")
        )
        rows = ScratchFolder(docs.sparkSession, "searched").store(rows)
        rows = rows.withColumn("found", struct("found.n_words", *merged))
        rows = rows.withColumn(
            "found", col("found").withField("hits", expr(_MERGE_SPANS_SQL))
        )
    return rows


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Add ``n_words``, ``hits`` and ``matches`` columns describing overlap with benchmark items.

    Words are sequences of digits, ASCII letters (case-insensitive) and non-ASCII characters. A
    match is at least ``window`` consecutive words of an item verbatim, or all of a shorter item.
    ``hits`` holds the half-open word ranges covered by matches. ``matches`` holds the longest match
    per ``item_id``, sorted by id, with its ``start`` in the document, ``item_start`` and
    ``length``; ties go to the earliest match. Items with the same id, including a null id, are
    treated as one item.

    Texts are searched in full regardless of length. Null or empty texts and an empty benchmark
    produce no matches. Every input row, including duplicates, produces one output row with its
    other columns unchanged, nulls included. Existing columns with these three names are replaced.
    """
    row = col("row").withField("n_words", col("found.n_words"))
    row = row.withField("hits", col("found.hits"))
    row = row.withField("matches", array_sort("found.matches"))
    return (
        _search_benchmark(docs, benchmark, window)
        .select(row.alias("row"))
        .select("row.*")
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop documents in which :func:`find_contamination` finds a match, preserving the columns."""
    return (
        _search_benchmark(docs, benchmark, window)
        .where("size(found.hits) = 0")
        .select("row.*")
    )
