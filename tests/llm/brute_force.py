"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

Texts = Mapping[int, str | None]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_ngrams(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def near_groups(texts: Texts, ngram_size: int, min_jaccard_pct: int) -> list[tuple]:
    shingle_sets = {}
    docs_by_shingle = defaultdict(list)
    component = {doc_id: doc_id for doc_id in texts}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingles = shingle_sets[doc_id] = (
            set(make_ngrams(words, min(ngram_size, len(words)))) if words else set()
        )
        for other_id, overlap in Counter(
            d for shingle in shingles for d in docs_by_shingle[shingle]
        ).items():
            low, high = sorted((component[doc_id], component[other_id]))
            if low != high and 100 * overlap >= min_jaccard_pct * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                component = {d: low if c == high else c for d, c in component.items()}
        for shingle in shingles:
            docs_by_shingle[shingle].append(doc_id)
    return [(d, len(shingle_sets[d]), component[d], component[d] == d) for d in texts]


def remove_duplicate_passages(texts: Texts, ngram_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start, ngram in enumerate(make_ngrams(words, ngram_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return results


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def leaks(
    texts: Texts, items: Iterable[tuple], ngram_size: int
) -> dict[int, tuple[int, set, set]]:
    """Return each document's word count, contaminated positions and matching benchmark item IDs."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := split_normalized_words(text):
            for ngram in make_ngrams(words, min(ngram_size, len(words))):
                items_by_ngram[ngram].add(item_id)
    sizes, results = set(map(len, items_by_ngram)), {}
    for doc_id, text in texts.items():
        words = split_normalized_words(text)
        matched_positions = set()
        matched_items = set()
        for size in sizes:
            for start, ngram in enumerate(make_ngrams(words, size)):
                if ngram in items_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_items |= items_by_ngram[ngram]
        results[doc_id] = len(words), matched_positions, matched_items
    return results
