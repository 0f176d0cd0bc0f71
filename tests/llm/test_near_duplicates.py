"""Tests for near-duplicate grouping against a brute-force all-pairs reference."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from stencilmart.llm import near_duplicates, queries
from stencilmart.llm.minhash import MinHash
from stencilmart.llm.near_duplicates import find_near_duplicate_groups
from tests.llm.brute_force import near_groups
from tests.llm.conftest import DOCS_SCHEMA, generate_text
from tests.support import assert_rows


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice([[], [f"x{rng.randrange(3)}"]])
    return " ".join(words)


def test_sample_documents_match_reference(spark, sample, sample_texts):
    assert_rows(queries.near_copies(spark, sample), near_groups(sample_texts, 3, 85))


def test_large_clusters_transitive_chains_and_threshold_pairs(
    frame, as_if_huge, small_batches, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 10_000)
    rng = random.Random(2)
    texts = [
        apply_random_edits(generate_text(1, 120), rng.randrange(7), rng)
        for _ in range(300)
    ]
    texts += [apply_random_edits(text, 1, rng) for text in texts[:100]]
    texts.append(generate_text(2, 100))
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, 30)}" for seed in range(10, 110)
    ]
    texts += [
        generate_text(seed, n_words)
        for seed in range(200, 230)
        for n_words in (102, 87 - seed % 2)
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicate_groups(
        frame(DOCS_SCHEMA, *enumerate(texts)), MinHash(3, 85)
    )
    assert_rows(result_df, near_groups(dict(enumerate(texts)), 3, 85))


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_similarity_estimates_correct_for_hash_collisions(bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    estimates = []
    for seed in range(40):
        words = [f"{seed}-{n}" for n in range(400)]
        texts = [" ".join(words[start : start + 150]) for start in (0, 0, 50, 200)]
        signatures = minhash.unpack(
            [sketch[2] for sketch in minhash.sketches(pa.array(texts))]
        )
        estimates.append(minhash.estimate(signatures[0], signatures[1:]))
    assert signatures[0].nbytes <= bits * (minhash.permutations + 63) // 8
    assert np.mean(estimates, axis=0) == pytest.approx([1.0, 0.5, 0.0], abs=0.03)


def test_handles_edge_case_rows(frame):
    schema = f"{DOCS_SCHEMA}, size int, signature int, component_id int"
    long_text = generate_text(1, 300_000)
    texts = {
        -1: None,
        1: "",
        2: " \n",
        3: "Two  Words",
        4: "two words",
        5: "two",
        6: long_text,
    }
    texts[7] = long_text + " end"
    rows = [*texts.items(), (4, "two words"), (5, "a lesser text"), (None, "two words")]
    result_df = find_near_duplicate_groups(
        frame(schema, *((*row, 1, None, 2) for row in rows))
    )
    assert_rows(result_df, [*near_groups(texts, 5, 80), (None, 1, None, True)])
    assert find_near_duplicate_groups(frame(schema)).collect() == []
