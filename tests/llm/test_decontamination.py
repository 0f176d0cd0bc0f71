"""Tests for benchmark contamination detection using suffix arrays."""

from __future__ import annotations

import random

import numpy as np
import pytest

from stencilmart.llm import decontamination, queries
from stencilmart.llm.decontamination import decontaminate, find_contamination
from stencilmart.llm.suffix_array import sort_suffixes
from tests.llm.brute_force import leaks, split_normalized_words, make_ngrams, sha256
from tests.llm.conftest import DOCS_SCHEMA, generate_text
from tests.support import assert_rows, get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"


def test_sample_documents_match_reference(spark, sample, sample_texts):
    items = spark.read.parquet(f"{sample}/benchmark.parquet").collect()
    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            bool(hits),
        )
        for doc_id, (n_words, hits, item_ids) in leaks(sample_texts, items, 10).items()
    ]
    report_df = queries.benchmark_contamination(spark, sample)
    assert any(row[-1] for row in expected) and "Exchange" not in get_physical_plan(
        report_df
    )
    assert_rows(report_df.drop("longest_match"), expected)


@pytest.mark.parametrize("alphabet", [1, 2, 50])
def test_suffixes_are_sorted(alphabet):
    tokens = [*random.Random(1).choices(range(alphabet), k=500), alphabet]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    assert sort_suffixes(np.array(tokens), len(tokens)).tolist() == expected


@pytest.mark.parametrize("block_bytes", [1500, 1 << 20])
def test_repetitive_texts_match_reference_across_block_sizes(
    frame, small_batches, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(decontamination, "_PLACES_AT_ONCE", 50)
    rng = random.Random(4)

    def random_text(word_limit: int) -> str:
        return " ".join(
            rng.choices(["a", "B,", "b", "É-", "é"], k=rng.randrange(word_limit))
        )

    texts = {n: random_text(80) for n in range(120)}
    items = [(n % 30, random_text(20)) for n in range(40)]
    expected = leaks(texts, items, 5)
    for row in find_contamination(
        frame(DOCS_SCHEMA, *texts.items()), frame(ITEMS_SCHEMA, *items), 5
    ).collect():
        hit_positions = [position for span in row.hits for position in range(*span)]
        n_words, expected_positions, expected_item_ids = expected[row.doc_id]
        assert (row.n_words, hit_positions) == (n_words, sorted(expected_positions))
        assert [match.item_id for match in row.matches] == sorted(expected_item_ids)
        doc_words = split_normalized_words(row.text)
        for item_id, start, item_start, length in row.matches:
            tokenized_items = [
                split_normalized_words(text) for key, text in items if key == item_id
            ]
            assert doc_words[start:][:length] in [
                item[item_start:][:length] for item in tokenized_items
            ]
            longer_ngrams = {
                ngram
                for item in tokenized_items
                for ngram in make_ngrams(item, max(length + 1, 5))
            }
            assert longer_ngrams.isdisjoint(make_ngrams(doc_words, max(length + 1, 5)))


def test_handles_edge_case_rows(frame):
    schema = f"{DOCS_SCHEMA}, hits string, found int, row int"
    item = generate_text(1, 12)
    rows = [
        (1, None),
        (2, ""),
        (None, item),
        (3, f"{generate_text(2, 300_000)} {item}"),
    ] + [(4, "no")] * 2
    rows += [(5, generate_text(1, 6)), (6, item.removeprefix(generate_text(1, 6)))]
    docs_df = frame(schema, *((*row, "mine", None, 1) for row in rows)).coalesce(1)
    benchmark_df = frame(ITEMS_SCHEMA, (None, item), (None, item), (1, None), (2, "?!"))
    result_df = (
        find_contamination(docs_df, benchmark_df)
        .where("size(hits) > 0")
        .select("doc_id", "matches")
    )
    assert_rows(result_df, [(None, [(None, 0, 0, 12)]), (3, [(None, 300_000, 0, 12)])])
    assert_rows(decontaminate(docs_df, benchmark_df), docs_df.where("doc_id != 3"))
    assert decontaminate(docs_df, frame(ITEMS_SCHEMA)).count() == len(rows)
    assert find_contamination(frame(schema), benchmark_df).collect() == []
