"""A word-level suffix array over one shard of documents, with vectorized batch search."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

NO_WORD = -1
"""Sentinel for the end of a query or a word missing from the shard's vocabulary. Never matches."""


class SuffixRanges(NamedTuple):
    """The half-open range ``[low, high)`` of sorted suffixes for each query in ``queries``."""

    queries: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, selector: np.ndarray) -> SuffixRanges:
        """Select ranges by boolean mask or slice."""
        return SuffixRanges(
            self.queries[selector], self.low[selector], self.high[selector]
        )


def sort_suffixes(tokens: np.ndarray, depth: int) -> np.ndarray:
    """Return the start indices of all suffixes, sorted by at least their first ``depth`` tokens.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied. The last
    token must be unique, so that no tied suffix is indexed out of bounds.
    """
    order = np.arange(len(tokens))
    ranks = np.empty(len(tokens), np.int64)
    tied = order.copy()
    keys = tokens.astype(np.int64)
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied], keys = order[tied][key_order], keys[key_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        if prefix_length >= depth:
            break
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = ranks[order[tied]] * len(tokens) + ranks[order[tied] + prefix_length]
        prefix_length *= 2
    return order


class SuffixArray:
    """Suffix array over a token sequence, supporting queries of up to ``depth`` tokens."""

    def __init__(self, tokens: np.ndarray, depth: int) -> None:
        self.tokens = tokens
        self.order = sort_suffixes(tokens, depth)

    def narrow(
        self, query: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, SuffixRanges, SuffixRanges]]:
        """Search for the suffixes of ``query`` at ``starts``, matching one more token per step.

        Yields the match length, the ranges matching so far, and the subranges that also match the
        next token. Suffixes in a range but not its subrange have a longest match of that length.
        """
        ranges = SuffixRanges(
            starts, np.zeros_like(starts), np.full_like(starts, len(self.order))
        )
        length = 0
        while len(ranges.queries):
            targets = query[ranges.queries + length]
            low = self._first_not_below(targets, length, ranges.low, ranges.high)
            high = self._first_not_below(targets + 1, length, low, ranges.high)
            subranges = SuffixRanges(ranges.queries, low, high)
            yield length, ranges, subranges
            ranges = subranges.where(low < high)
            length = length + 1

    def _first_not_below(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find each target's lower bound by vectorized binary search on the token at ``offset``."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[middle] + offset] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low
