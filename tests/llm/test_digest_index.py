"""Tests for exact deduplication against the persisted digest index."""

from __future__ import annotations

import re
from collections import defaultdict

from stencilmart.llm import queries
from stencilmart.llm.digest_index import DigestIndex
from tests.llm.brute_force import ascii_lower, sha256
from tests.llm.conftest import DOCS_SCHEMA
from tests.support import assert_rows, get_physical_plan


def test_sample_documents_match_reference(spark, sample, sample_texts):
    ids_by_digest = defaultdict(list)
    for doc_id, text in sample_texts.items():
        ids_by_digest[sha256(ascii_lower(text))].append(doc_id)
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids), digest)
        for digest, ids in ids_by_digest.items()
        for doc_id in ids
    ]
    assert_rows(queries.exact_copies(spark, sample), expected)


def test_incremental_batches_merge_into_index_idempotently(family, frame):
    DigestIndex(family.table("digests"), buckets=3).admit(
        frame(DOCS_SCHEMA, (1, "Old"), (2, "old"))
    )
    index = DigestIndex(family.table("digests"))
    batch_df = frame(
        DOCS_SCHEMA, (7, "OLD"), (8, "new"), (9, "New"), (5, "É"), (6, "é")
    )
    expected = [(7, 2, 1, False), (8, 9, 2, False), (9, 9, 2, True)]
    expected += [(5, 5, 1, True), (6, 6, 1, True)]
    for _ in range(2):
        assert_rows(index.admit(batch_df).drop("digest"), expected)
        assert_rows(index.table.read().select("keep_id"), [(2,), (5,), (6,), (9,)])
    plan = get_physical_plan(index.unseen(frame("digest binary", (b"x",))))
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_handles_edge_case_rows(family, frame):
    schema = f"{DOCS_SCHEMA}, digest int, count int, row map<int, int>"
    long_text = "x" * 5_000_000
    rows = [(1, None), (2, ""), (None, "a"), (3, "a"), (3, "a"), (4, "b"), (4, "a")]
    rows += [
        (5, long_text + "y"),
        (6, long_text + "z"),
        *((n, "hot") for n in range(100, 400)),
    ]
    index = DigestIndex(family.table("digests"))
    assert index.admit(frame(schema)).collect() == []
    result_df = index.admit(frame(schema, *((*row, 1, None, [(1, 2)]) for row in rows)))
    expected = [(1, 2, 2, False), (2, 2, 2, True), (None, None, 1, True)]
    expected += [(n, n, 1, True) for n in (3, 4, 5, 6)]
    assert_rows(
        result_df.drop("digest"),
        expected + [(n, 399, 300, n == 399) for n in range(100, 400)],
    )
