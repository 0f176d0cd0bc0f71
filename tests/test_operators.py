"""Tests for joins, pivots, generated columns and profiling on small synthetic datasets."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, lit

from stencilmart.operators import joins
from stencilmart.operators.components import connected_components
from stencilmart.operators.joins import lookup_join, null_safe_anti_join
from stencilmart.operators.mutations import delete_matching, update_from, update_where
from stencilmart.operators.overlap import count_shared_members
from stencilmart.operators.profiling import exact_profile, frequent_values
from stencilmart.operators.ranking import top_n_per_group
from stencilmart.operators.relational import filter_group_size, pivot_ranked, union_all
from stencilmart.operators.spec_columns import ColumnSpec, columns_from_specs
from stencilmart.sources.folders import ScratchFolder
from tests.support import assert_rows


@pytest.mark.usefixtures("either_join")
def test_update_from_copies_matched_values_including_nulls(frame):
    target_df = frame(
        "id int, value string", *((key, "old") for key in (1, 1, 2, 3, None))
    )
    updates = [(1, "new"), (1, "new"), (2, None), (None, "unused"), (2**40, "unused")]
    source_df = frame("id bigint, value string", *updates)
    expected = [(1, "new"), (1, "new"), (2, None), (3, "old"), (None, "old")]
    assert_rows(update_from(target_df, source_df, ["id"]), expected)


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("other", [2, None])
def test_lookup_join_rejects_conflicting_source_rows(frame, other):
    source_df = frame("id int, value int", (7, 1), (7, other))
    with pytest.raises(PySparkException, match='conflicting rows for {"id":7}'):
        lookup_join(frame("id int", (7,)), source_df, ["id"]).collect()


@pytest.mark.parametrize("limit", [0, 2, 100])
def test_lookup_join_rejects_unmatched_key_conflict_at_any_broadcast_limit(
    frame, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    source_df = frame("id int, value int", (1, 1), (2, 2), (7, 1), (7, 2))
    with pytest.raises(PySparkException, match="conflicting rows"):
        lookup_join(frame("id int", (1,)), source_df, ["id"]).collect()


def test_connected_components_labels_shuffled_chain_and_star_graphs(spark, frame):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
    ]
    components = connected_components(
        frame("a bigint, b bigint", *edges), ScratchFolder(spark, "test")
    )
    expected = [(node, 0) for node in range(1, 40)] + [
        (n, 100) for n in [*range(101, 400), 999]
    ]
    assert_rows(components, expected)


def test_update_where_evaluates_assignments_against_original_row(frame):
    df = frame("a int, b int", (1, 2), (5, 6), (None, 0))
    swapped_df = update_where(df, col("a") < 3, {"a": col("b"), "b": col("a")})
    assert_rows(swapped_df, [(2, 1), (5, 6), (None, 0)])
    with pytest.raises(ValueError, match="missing columns"):
        update_where(df, lit(True), {"c": lit(1)})


def test_null_keys_match_in_null_safe_anti_join_but_not_in_delete(frame, family):
    target_df = frame("a int, b int", (1, 1), (1, None), (2, 2))
    source_df = frame("a int, b int", (1, 1), (1, None))
    table = family.table("t").create(target_df)
    delete_matching(table, source_df, ["a", "b"])
    assert_rows(table.read(), [(1, None), (2, 2)])
    assert_rows(null_safe_anti_join(target_df, source_df, ["a", "b"]), [(2, 2)])


def test_group_size_ranges_cover_rows_with_non_null_keys_exactly_once(odd):
    bids = odd["bids"].select("user_id", "item_id")
    size_ranges = [(1, 1), (2, 2), (3, 3), (4, 10), (11, None)]
    combined_df = union_all(
        filter_group_size(bids, ["user_id"], *bounds) for bounds in size_ranges
    )
    assert_rows(combined_df.drop("group_size"), bids.where("user_id IS NOT NULL"))


def test_pivot_keeps_negative_max_and_fills_missing_values_with_zero(frame):
    df = frame("id int, place int, n int", (1, 1, -4), (1, 1, -9), (2, 3, 5))
    pivoted_df = pivot_ranked(df, ["id"], col("place"), "n", {"first": 1, "second": 2})
    assert_rows(pivoted_df, [(1, -4, 0), (2, 0, 0)])


def test_generates_one_column_per_spec_row(frame):
    def make_spec(*rows):
        spec_df = frame("row_no int, name string, factor int", *rows)
        return ColumnSpec(spec_df, lambda row: col("x") * row.factor)

    df = frame("x int", (1,), (1,))
    wide_df = columns_from_specs(
        df, [make_spec((2, "thrice", 3), (1, "twice", 2)), make_spec()]
    )
    assert wide_df.columns == ["x", "twice", "thrice"]
    assert_rows(wide_df, [(1, 2, 3), (1, 2, 3)])
    assert_rows(columns_from_specs(df, [make_spec()], keys=["x"]), [(1,)])
    with pytest.raises(ValueError, match="twice"):
        make_spec((1, "same", 1), (2, "same", 2)).columns()


def test_top_n_per_group_ranks_across_partitions(spark):
    df = spark.range(0, 9000, numPartitions=5).selectExpr(
        "id", "nullif(id % 2, 0) AS half"
    )
    top_df = top_n_per_group(df, ["half"], [desc("id")], 1500).select("id", "place")
    assert_rows(top_df, [(id_, (8999 - id_) // 2 + 1) for id_ in range(6000, 9000)])


def test_profile_min_max_uses_native_type_ordering(frame):
    df = frame("a int, b date", (9, None), (10, None), (10, None), (None, None))
    expected = [("a", 4, 1, 2, "9", "10"), ("b", 4, 4, 0, None, None)]
    assert_rows(exact_profile(df, ["a", "b"]), expected)


def test_frequent_values_respects_threshold_boundaries(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 WHEN id % 3 > 0 THEN id END"
    df = spark.range(0, 1_000_000, numPartitions=20).selectExpr(f"{key_expr} AS key")
    [hot_key] = frequent_values(df, ["key"], min_share=0.01).collect()
    assert hot_key.key_value == -1
    assert hot_key.row_estimate == pytest.approx(10_000, abs=1000)


def test_overlap_handles_group_count_exceeding_matrix_size(spark):
    memberships = spark.range(3000).selectExpr(
        "id AS member", "explode(array(id, id + 1, null)) AS team"
    )
    sizes = [1, *[2] * 2999, 1]
    expected = [
        (team, team + 1, 1, sizes[team], sizes[team + 1]) for team in range(3000)
    ]
    assert_rows(
        count_shared_members(memberships.union(memberships), "team", "member"), expected
    )
