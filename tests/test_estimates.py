"""Tests for the error bounds of approximate aggregations and random splits."""

from __future__ import annotations

import math

import pytest

from stencilmart.audience import mailing
from stencilmart.audience import queries as audience
from stencilmart.audience.expected_sql import BATCH_AUDIENCE, EXACT_TARGET_REACH
from stencilmart.warehouse import queries as warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    get_sample_folder,
)


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    """Return the sample or edge-case data folder.

    Uses the largest sample because sketches are exact at low cardinality.
    """
    return get_sample_folder("sf0.1") if request.param == "sample" else odd_folder


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    profiles = warehouse.approx_column_stats(spark, folder).collect()
    connection = connect_duckdb(folder)
    assert len(profiles) == 7
    for table, column, row_count, null_count, estimate in profiles:
        aggregates = f"count(*), count(*) - count({column}), count(DISTINCT {column})"
        [exact] = connection.sql(f"SELECT {aggregates} FROM {table}").fetchall()
        assert (row_count, null_count, estimate) == (
            *exact[:2],
            pytest.approx(exact[2], rel=0.05, abs=2),
        )


def test_approx_reach_is_within_tolerance(spark, folder):
    exact = {
        target: rest
        for target, *rest in connect_duckdb(folder).sql(EXACT_TARGET_REACH).fetchall()
    }
    for target, categories, estimate in audience.approx_target_reach(
        spark, folder
    ).collect():
        exact_categories, exact_reach = exact.pop(target)
        assert (categories, estimate) == (
            exact_categories,
            pytest.approx(exact_reach, rel=0.05, abs=3),
        )
        assert (estimate == 0) == (exact_reach == 0)
    assert not exact


def test_approx_hot_keys_are_within_tolerance(spark, folder):
    hot_keys = warehouse.approx_hot_keys(spark, folder).collect()
    connection = connect_duckdb(folder)
    for column in warehouse.LOG_ID_COLUMNS["browses"]:
        counts = dict(
            connection.sql(
                f"SELECT {column}, count(*) FROM browses GROUP BY 1"
            ).fetchall()
        )
        total = sum(counts.values())
        estimates = {
            row.key_value: row.row_estimate
            for row in hot_keys
            if row.column_name == column
        }
        assert {key for key, n in counts.items() if n >= total / 100} - {None} <= set(
            estimates
        )
        for key, estimate in estimates.items():
            assert key is not None and counts[key] >= total / 200
            assert abs(estimate - counts[key]) <= total / 400


def test_approx_activity_quantiles_are_within_tolerance(spark, folder):
    sql = """SELECT site, list(n) FROM (
        SELECT site, count(DISTINCT category_id) AS n FROM browses
        WHERE site + user_id + category_id IS NOT NULL GROUP BY site, user_id) GROUP BY 1"""
    category_counts = dict(connect_duckdb(folder).sql(sql).fetchall())
    quantiles = warehouse.approx_activity_quantiles(spark, folder).collect()
    assert len(quantiles) == 5 * len(category_counts)
    for site, percentile, user_count, estimate in quantiles:
        assert (
            user_count == len(category_counts[site])
            and estimate in category_counts[site]
        )
        assert (
            sum(n < estimate for n in category_counts[site])
            <= (percentile + 0.5) / 100 * user_count + 1
        )
        assert (
            sum(n <= estimate for n in category_counts[site])
            >= (percentile - 0.5) / 100 * user_count - 1
        )


def test_control_group_is_deterministic_and_about_ten_percent_per_batch(spark, folder):
    split_df = audience.control_group_split(spark, folder).cache()
    assert_matches_sql(split_df.drop("arm"), BATCH_AUDIENCE, folder)
    split_pdf = split_df.toPandas()
    user_arms = split_pdf[["user_id", "arm"]].drop_duplicates()
    assert user_arms.user_id.is_unique
    for group in [
        user_arms,
        *(batch for _, batch in split_pdf.groupby("batch_id", dropna=False)),
    ]:
        control_count = (group.arm == "control").sum()
        assert abs(control_count - len(group) / 10) <= 1.5 * math.sqrt(len(group)) + 1
    subset_df = split_df.where("prob_score < 0.5")
    assert_rows(mailing.assign_arms(subset_df.drop("arm").repartition(3)), subset_df)
    split_df.unpersist()
