"""Tests for interleaving sources with proportionate-fair scheduling."""

from __future__ import annotations

import re
from collections import Counter
from itertools import islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stencilmart.llm import queries
from stencilmart.llm.fair_slots import fair_slots
from stencilmart.llm.mixing import (
    compute_median_capped_weights,
    mix_sources,
    iter_period_schedule,
    schedule_mix,
)
from tests.llm.conftest import DOCS_SCHEMA
from tests.support import assert_rows, get_physical_plan

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"


def assert_proportional_mix(sources: list[str], weights: dict[str, float]) -> None:
    counts = Counter()
    total_weight = sum(weights.values())
    for n_slots, source in enumerate(sources, start=1):
        counts[source] += 1
        assert all(
            abs(counts[s] * total_weight - w * n_slots) < total_weight
            for s, w in weights.items()
        )


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([1, 1, 2, 3, 7, 40]), min_size=1, max_size=12))
def test_each_source_stays_within_one_block_of_target_share(shares):
    weights = {f"s{i}": share for i, share in enumerate(shares)}
    assert_proportional_mix(
        [source for source, _, _ in iter_period_schedule(weights)] * 2, weights
    )


def test_mixes_sample_documents_without_python_udfs(spark, sample, sample_texts):
    schedule_df = queries.source_mix(spark, sample)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(schedule_df),
    )
    rows = schedule_df.collect()
    mixed = sorted((row for row in rows if row.in_mix), key=lambda row: row.position)
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert [row.position for row in mixed] == list(range(len(mixed))) and len(
        mixed
    ) > len(rows) / 2
    assert all(row.release <= row.slot < row.deadline for row in rows)
    assert_proportional_mix(
        [row.source for row in mixed], {row.source: row.target_weight for row in rows}
    )


def test_blocks_follow_weights_until_a_source_is_exhausted(frame, as_if_huge):
    sources = ["hot"] * 900 + ["mid"] * 120 + ["rare"] * 200
    docs_df = frame(
        DOCS_WITH_SOURCE_SCHEMA,
        *((n, "text", source) for n, source in enumerate(sources)),
    )
    weights = {"hot": 50, "mid": 30, "rare": 20}
    mixed = mix_sources(docs_df, weights, block_rows=4).collect()
    blocks = [
        {row.source for row in mixed[start : start + 4]}
        for start in range(0, len(mixed), 4)
    ]
    assert_proportional_mix([source for [source] in blocks], weights)
    assert len({row.doc_id for row in mixed}) == len(mixed)
    assert sum(row.source == "mid" for row in mixed) == 120
    assert mix_sources(docs_df.repartition(5), weights, block_rows=4).collect() == mixed
    assert mix_sources(docs_df, weights, block_rows=4, seed=1).collect() != mixed


def test_weights_are_capped_only_for_sources_above_median(frame):
    sizes = {
        "hot": (100, 9),
        "wordy": (20, 39),
        "usual": (20, 9),
        "small": (9, 9),
        "tiny": (1, 9),
    }
    rows = [
        (0, "x" * length, source)
        for source, (n, length) in sizes.items()
        for _ in range(n)
    ]
    expected = {"hot": 20, "wordy": 5, "usual": 20, "small": 9, "tiny": 1}
    assert (
        compute_median_capped_weights(
            frame(DOCS_WITH_SOURCE_SCHEMA, *rows, (0, None, None))
        )
        == expected
    )


def test_tiny_source_is_included_alongside_large_sources(spark):
    source_expr = "if(id < 3, 'tiny', string(id % 2)) AS source"
    docs_df = spark.range(9_003).selectExpr(
        "id AS doc_id", "'text' AS text", source_expr
    )
    mixed_df = mix_sources(docs_df, compute_median_capped_weights(docs_df))
    assert_rows(
        mixed_df.groupBy("source").count(), [("0", 4_500), ("1", 4_500), ("tiny", 3)]
    )


def test_small_sources_are_fully_consumed_with_long_period(spark):
    source_expr = "CASE WHEN id < 1 THEN 'one' WHEN id < 4 THEN 'few' ELSE string(id % 3) END AS source"
    docs_df = spark.range(120_004).selectExpr(
        "id AS doc_id", "'text' AS text", source_expr
    )
    weights = compute_median_capped_weights(docs_df)
    assert weights == {"one": 1, "few": 3, "0": 40_000, "1": 40_000, "2": 40_000}
    mixed = mix_sources(docs_df, weights).select("source", "position").collect()
    assert mixed == [
        (source, slot) for source, _, slot in iter_period_schedule(weights)
    ]


def test_handles_high_source_cardinality(spark):
    docs_df = spark.range(10_050).selectExpr(
        "id AS doc_id", "'text' AS text", "string(id) AS source"
    )
    mixed = (
        mix_sources(docs_df, compute_median_capped_weights(docs_df))
        .select("position", "source")
        .collect()
    )
    assert mixed == list(enumerate(sorted(map(str, range(10_050)))))


@pytest.mark.parametrize(
    "shares, slots, width",
    [
        ([1, 1, 2, 3, 7, 40, 41, 300, 605], 1000, 64),
        ([1] * 30 + [2, 3, 5, 9, 17], 66, 3),
        ([n * n % 97 + 1 for n in range(60)], 1234, 25),
        ([10**18, 3 * 10**17 + 1, 10**16, 7], 500, 50),
    ],
)
def test_span_based_schedule_matches_sequential_schedule(
    spark, monkeypatch, shares, slots, width
):
    monkeypatch.setattr("stencilmart.llm.fair_slots._LONGEST_SPAN", width)
    monkeypatch.setattr("stencilmart.llm.fair_slots._SPAN_PER_SOURCE", 0)
    weights = {f"s{i}": share for i, share in enumerate(shares)}
    assert_rows(
        fair_slots(spark, weights, slots),
        list(islice(iter_period_schedule(weights), slots)),
    )


def test_handles_edge_case_rows(frame):
    schema = f"{DOCS_WITH_SOURCE_SCHEMA}, slot string, rank int, row int"
    rows = [(1, None, "a"), (1, None, "a"), (None, "x" * 10**6, "b"), (None, "", "b")]
    rows += [(2, "", None), (3, "", "unlisted"), (4, "", "muted")]
    docs_df = frame(schema, *((*row, "mine", 7, None) for row in rows))
    result_df = schedule_mix(docs_df, {"a": 5, "b": 5, "absent": 3, "muted": 0})
    expected = [("a", 0, True), ("b", 1, True), ("a", 2, True), ("b", 3, True)]
    expected += [(source, None, False) for source in (None, "unlisted", "muted")]
    assert_rows(
        result_df.where("rank = 7").select("source", "slot", "in_mix"), expected
    )
    assert (
        mix_sources(
            frame(schema), compute_median_capped_weights(frame(schema))
        ).collect()
        == []
    )
    assert schedule_mix(docs_df, {}).where(
        "NOT in_mix AND target_weight IS NULL"
    ).count() == len(rows)
    with pytest.raises(ValueError, match="whole numbers"):
        schedule_mix(docs_df, {"a": 0.5})
