"""Unions, group-size filters and pivots."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from stencilmart.operators.joins import lookup_join
from stencilmart.sources.folders import ScratchFolder


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by name, keeping duplicates. ``fill_missing`` null-fills missing columns."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same column names and deduplicate the result."""
    return union_all(dfs).distinct()


def find_groups_by_size(
    df: DataFrame, keys: Sequence[str], at_least: int, at_most: int | None = None
) -> DataFrame:
    """Return the keys and ``group_size`` of groups whose row count is in the inclusive range."""
    sizes = df.groupBy(*keys).agg(count("*").alias("group_size"))
    size = col("group_size")
    return sizes.where(
        size >= at_least if at_most is None else size.between(at_least, at_most)
    )


def filter_group_size(
    df: DataFrame, keys: Sequence[str], at_least: int, at_most: int | None = None
) -> DataFrame:
    """Return all rows of the groups from :func:`find_groups_by_size`, excluding null keys."""
    scratch = ScratchFolder(df.sparkSession, "group_sizes")
    groups = scratch.store(find_groups_by_size(df, keys, at_least, at_most))
    return lookup_join(df, groups, keys, checked=True)


def pivot_ranked(
    df: DataFrame,
    keys: Sequence[str],
    rank: Column,
    value_col: str,
    column_ranks: Mapping[str, int],
) -> DataFrame:
    """Pivot to one row per key and one column per listed rank, holding the maximum value or 0.

    ``column_ranks`` maps each output column name to its rank. A key with only unlisted ranks gets
    a row of zeros.
    """
    aggs = [
        expr(
            f"coalesce(max(if(_rank = {int(rank_no)}, `{value_col}`, null)), 0) AS `{name}`"
        )
        for name, rank_no in column_ranks.items()
    ]
    if not aggs:
        return df.select(*keys).distinct()
    return df.withColumn("_rank", rank).groupBy(*keys).agg(*aggs)
