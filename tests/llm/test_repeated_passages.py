"""Tests for repeated passage removal against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pytest

from stencilmart.llm import queries
from stencilmart.llm.repeated_passages import remove_repeated_passages
from tests.llm.brute_force import remove_duplicate_passages, sha256, split_words
from tests.llm.conftest import DOCS_SCHEMA, generate_text
from tests.support import assert_rows


def test_sample_documents_match_reference(spark, sample, sample_texts):
    expected = [
        (*fields, sha256(text))
        for *fields, text in remove_duplicate_passages(sample_texts, 20)
    ]
    assert_rows(queries.passage_removals(spark, sample), expected)


@pytest.mark.parametrize("window", [1, 7, 20])
def test_matches_reference_across_passage_offsets_and_lengths(
    frame, small_batches, window
):
    rng = random.Random(window)
    shared_words = generate_text(0, 70).split()

    def random_fragment() -> str:
        start = rng.randrange(len(shared_words))
        excerpt = " ".join(
            shared_words[start : start + rng.randint(window - 1, window + 3)]
        )
        repetitive_text = " ".join(rng.choices("ab", [9, 1], k=rng.randrange(30)))
        return rng.choice(
            [
                excerpt,
                repetitive_text,
                generate_text(rng.getrandbits(30), rng.randrange(15)),
            ]
        )

    texts = [
        " \n".join(random_fragment() for _ in range(rng.randrange(5)))
        for _ in range(150)
    ]
    for seed in range(1, 200):
        prefixes = (
            generate_text(rng.getrandbits(30), rng.randrange(25)) for _ in range(2)
        )
        texts += [
            f"{prefix} {generate_text(seed, window - seed % 2)}" for prefix in prefixes
        ]
    texts_by_id = dict(
        zip(rng.sample(range(-500, 500), len(texts)), rng.sample(texts, len(texts)))
    )
    result_rows = remove_repeated_passages(
        frame(DOCS_SCHEMA, *texts_by_id.items()), window
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in result_rows
    ]
    assert sorted(actual) == remove_duplicate_passages(texts_by_id, window)


def test_handles_edge_case_rows(frame):
    schema = f"{DOCS_SCHEMA}, places int, n_words string"
    passage = generate_text(1, 25)
    long_text = generate_text(2, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (None, passage),
        (3, passage),
        (3, passage),
        (3, "lesser"),
    ]
    rows += [(4, f"É\t{passage}\n\nend\n"), (5, f"{long_text} {long_text}")]
    result_df = remove_repeated_passages(
        frame(schema, *((*row, 1, None) for row in rows))
    )
    expected = [(1, "", 0, 0, []), (2, "", 0, 0, []), (None, passage, 25, 0, [])]
    expected += [(3, passage, 25, 0, []), (4, "É\tend\n", 27, 25, [(1, 26)])]
    assert_rows(
        result_df,
        [*expected, (5, f"{long_text} ", 600_000, 300_000, [(300_000, 600_000)])],
    )
    assert remove_repeated_passages(frame(schema)).collect() == []
