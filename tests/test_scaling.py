"""Tests for predicate pushdown, JVM-only execution plans and data skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from stencilmart.audience.scoring import Scoring
from stencilmart.audience.settings import DEFAULT_SETTINGS
from stencilmart.operators import joins
from stencilmart.operators.keyed import (
    choose_bucket_count,
    join_bucketed_aggregates,
    write_bucketed_tables,
)
from stencilmart.session import session_option
from stencilmart.templates.rendering import ScriptRenderer
from tests.support import assert_rows, get_physical_plan


@pytest.fixture
def no_rescue(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    with (
        session_option(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_option(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield


def count_rows_per_task(df: DataFrame) -> list[int]:
    task_counts_df = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return [count for _, count in task_counts_df.collect()]


@pytest.mark.usefixtures("no_rescue")
def test_scoring_does_not_shuffle_expanded_pairs(odd):
    plan = get_physical_plan(Scoring.of_pending(odd, DEFAULT_SETTINGS).audience())
    exchanges = re.findall("hashpartitioning.*", plan)
    shuffle_keys = [set(re.findall(r"(\w+)#", exchange)) for exchange in exchanges]
    assert {"user_id"} in shuffle_keys
    assert not any(
        "user_id" in keys and keys & {"target_id", "batch_id"} for keys in shuffle_keys
    )
    for pushed_filter in (
        "browse_date,2025-04-21",
        "bid_date,2025-01-31",
        "end_date,2025-01-30",
    ):
        assert f"GreaterThanOrEqual({pushed_filter})" in plan
    assert "loaded_at" not in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_rendering_runs_entirely_in_jvm(odd):
    renderer = ScriptRenderer(
        odd["template_lines"], odd["param_sets"], odd["repeat_rows"]
    )
    plan = get_physical_plan(renderer.scripts())
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.usefixtures("no_rescue")
def test_broadcasts_only_tables_within_row_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    for num_rows, should_broadcast in [(100, True), (101, False)]:
        joined_df = spark.range(1000).join(
            joins.broadcast_if_few_rows(spark.range(num_rows)), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == should_broadcast


@pytest.mark.usefixtures("no_rescue")
def test_lookup_join_avoids_sort_merge_for_small_fact_table(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 100)
    lookup_df = spark.range(1000).selectExpr("id", "id * 2 AS value")
    joined_df = joins.lookup_join(spark.range(998, 1001), lookup_df, ["id"], "left")
    assert "SortMergeJoin" not in get_physical_plan(joined_df)
    assert_rows(joined_df, [(998, 1996), (999, 1998), (1000, None)])


@pytest.mark.usefixtures("no_rescue", "as_if_huge")
@pytest.mark.parametrize("hot", ["7", "null"])
def test_lookup_join_balances_skewed_key_across_tasks(spark, hot):
    facts_df = spark.range(90_000).selectExpr(
        "id AS fact", f"if(id % 3 = 0, {hot}, id) AS key"
    )
    lookup_df = spark.range(90_000).selectExpr("id AS key", "-id AS value")
    row_counts = count_rows_per_task(
        joins.lookup_join(facts_df, lookup_df, ["key"], "left")
    )
    assert sum(row_counts) == 90_000 and max(row_counts) < 1.3 * 90_000 / 8


@pytest.mark.usefixtures("no_rescue", "as_if_huge")
def test_skewed_lookup_side_is_deduplicated_before_salting(spark, monkeypatch):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    lookup_row_counts = []

    def spy_salted_lookup(
        facts_df, lookup_df, *args, original_join=joins._salted_lookup
    ):
        lookup_row_counts.append(lookup_df.count())
        return original_join(facts_df, lookup_df, *args)

    monkeypatch.setattr(joins, "_salted_lookup", spy_salted_lookup)
    assert joins.lookup_join(df, df, ["key"]).count() == 9000
    assert joins.find_unmatched(df, df, ["key"]).isEmpty()
    assert lookup_row_counts == [6001, 6001]


@pytest.mark.usefixtures("no_rescue")
def test_group_summary_join_balances_skewed_group_across_tasks(spark):
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    summaries_df = df.groupBy("key").agg(F.count("*").alias("size"))
    row_counts = count_rows_per_task(
        joins.join_group_summaries(df, summaries_df, "key")
    )
    assert sum(row_counts) == 90_000 and max(row_counts) < 1.5 * 90_000 / 8


@pytest.mark.usefixtures("no_rescue", "as_if_huge")
def test_tiled_join_balances_single_key_output_across_tasks(spark):
    left_df, right_df = (
        spark.range(300).selectExpr("1 AS key", f"id AS {side}") for side in "ab"
    )
    joined_df = joins.tiled_join(left_df, right_df, ["key"], ["a"], ["b"])
    row_counts = count_rows_per_task(joined_df)
    assert (
        sum(row_counts) == joined_df.distinct().count() == 90_000
        and max(row_counts) < 1.3 * 90_000 / 8
    )


@pytest.mark.usefixtures("no_rescue")
def test_bucketed_tables_shuffle_only_hot_keys(spark, family):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    left_table = family.table("a")
    right_table = family.table("b")
    write_bucketed_tables({left_table: df, right_table: df}, "key", buckets=16)
    file_stats = (
        left_table.read().groupBy("hot_key", "_metadata.file_path").count().collect()
    )
    assert sum(row["count"] for row in file_stats if row.hot_key) == 10_000
    assert (
        len(file_stats) <= 16 + 6
        and max(row["count"] for row in file_stats) < 2 * 30_000 / 16
    )
    aggregations = {
        table: [F.count("*").alias(table.name)] for table in (left_table, right_table)
    }
    totals_df = join_bucketed_aggregates(aggregations, "key")
    assert get_physical_plan(totals_df).count("Bucketed: true") == 2
    assert totals_df.agg(F.sum("a"), F.max("b")).first() == (30_000, 10_000)


def test_bucket_count_scales_with_largest_table(spark):
    num_cores = spark.sparkContext.defaultParallelism
    large_df = spark.range(num_cores * 1_000_000 + 1)
    small_df = spark.range(10)
    assert choose_bucket_count(small_df) == num_cores
    assert (
        choose_bucket_count(large_df)
        == choose_bucket_count(small_df, large_df)
        == num_cores + 1
    )
