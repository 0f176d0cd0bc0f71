"""Distributed connected components for graphs that may not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from stencilmart.operators.joins import join_group_summaries
from stencilmart.sources.folders import ScratchFolder


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Label each connected ``node`` with the smallest node it can reach, as ``component``.

    ``edges`` is undirected and has two columns. Isolated nodes and the smallest node of each
    component are omitted. Large-star and small-star steps alternate until every component is a
    star. The number of steps is logarithmic in the longest path, and neither step adds edges.
    Each step is materialised in ``scratch``, which the result reads from.
    """
    endpoints = greatest(*edges.columns).alias("high"), least(*edges.columns).alias(
        "low"
    )
    links = scratch.store_narrow(
        edges.select(*endpoints).where("high > low").distinct()
    )
    step = _small_star
    while True:
        hubs = scratch.store_narrow(_find_hubs(links))
        convergence_check = hubs.selectExpr(
            "any(lower > 0 AND lower < size)", "any(lower > 1)"
        )
        has_chains, has_forks = convergence_check.first()
        if not has_chains and not has_forks:
            return links.selectExpr("high AS node", "low AS component")
        step = (
            _large_star
            if has_chains and (step is _small_star or not has_forks)
            else _small_star
        )
        links = scratch.store_narrow(step(links, hubs).distinct())


def _find_hubs(links: DataFrame) -> DataFrame:
    """Return neighbourhood statistics for nodes with more than one neighbour.

    ``size`` is the degree, ``lower`` is the number of smaller neighbours, and ``lowest`` is the
    minimum of the node and its neighbours.
    """
    adjacency_expr = "stack(2, high, low, low, high) AS (node, neighbour)"
    by_node = links.selectExpr(adjacency_expr).groupBy("node")
    return by_node.agg(
        expr("count(*) AS size"),
        expr("count_if(neighbour < node) AS lower"),
        expr("least(node, min(neighbour)) AS lowest"),
    ).where("size > 1")


def _large_star(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_group_summaries(
        links, hubs.withColumnRenamed("node", "low"), "low", "left"
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = join_group_summaries(
        links, hubs.withColumnRenamed("node", "high"), "high", "left"
    )
    return joined.selectExpr(
        "if(lowest < low, low, high) AS high", "coalesce(lowest, low) AS low"
    )
