"""Audience expansion beyond the users matched directly by related categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count, expr, when

from stencilmart.audience import signals
from stencilmart.audience.queue import get_claimable_targets
from stencilmart.audience.settings import Settings
from stencilmart.operators.joins import (
    broadcast_if_few_rows,
    fits_broadcast,
    lookup_join,
)
from stencilmart.operators.keyed import choose_bucket_count
from stencilmart.sources.dataset import Tables
from stencilmart.sources.folders import ScratchFolder
from stencilmart.sources.tables import Table

_STEPS_PER_PLAN = 10


def compute_category_distances(
    targets: DataFrame, related: DataFrame, max_rank: int, max_hops: int
) -> DataFrame:
    """Return shortest-path distances from each target as ``(target_id, category_id, hops)``.

    Runs a breadth-first search over browse links ranked 1 to ``max_rank``. Each iteration reads
    the previous result only once, so the query plan grows linearly.
    """
    scratch = ScratchFolder(targets.sparkSession, "distances")
    edges = related.where(col("rank_no").between(1, max_rank))
    neighbours = edges.groupBy(col("target_id").alias("category_id")).agg(
        collect_set("browse_category").alias("next")
    )
    distances = targets.selectExpr(
        "target_id", "target_id AS category_id", "0 AS hops"
    ).distinct()
    for hop in range(1, max_hops + 1):
        next_hop_expr = f"if(hops = {hop - 1} AND next IS NOT NULL, next, array())"
        candidates = distances.join(neighbours, "category_id", "left").selectExpr(
            "target_id",
            "hops",
            f"posexplode(array(category_id) || {next_hop_expr}) AS (move, category_id)",
        )
        min_hops = expr(f"min(if(move = 0, hops, {hop})) AS hops")
        distances = candidates.groupBy("target_id", "category_id").agg(min_hops)
        if hop % _STEPS_PER_PLAN == 0 or hop == max_hops:
            distances = scratch.store(distances)
    return distances


def expand_audience(
    tables: Tables, settings: Settings, max_rank: int = 3, max_hops: int = 4
) -> DataFrame:
    """Return ``(target_id, user_id, hops)`` for cohort users who browsed within ``max_hops``."""
    targets = get_claimable_targets(tables["work_queue"])
    distances = compute_category_distances(
        targets, tables["related_categories"], max_rank, max_hops
    )
    browses = (
        signals.get_eligible_browses(tables, settings)
        .select("user_id", "category_id")
        .distinct()
    )
    user_distances = signals.filter_to_cohort(browses, tables["cohort_users"]).join(
        broadcast_if_few_rows(distances), "category_id"
    )
    return user_distances.groupBy("target_id", "user_id").agg(
        F.min("hops").alias("hops")
    )


def store_browse_graph(
    tables: Tables, settings: Settings, graph_table: Table
) -> DataFrame:
    """Write the user-category browse graph, flagging recent buyers in any pending target.

    The table has one row per user and category, with the user's ``degree`` and ``is_buyer``. It
    is bucketed by user, so the iterations of :func:`propagate_scores` never shuffle it.
    """
    queue = tables["work_queue"]
    pending_targets = get_claimable_targets(queue).selectExpr(
        "target_id AS category_id"
    )
    purchases = signals.get_eligible_purchases(tables, settings)
    buyers = purchases.join(
        broadcast_if_few_rows(pending_targets, queue), "category_id", "left_semi"
    )
    buyers = buyers.selectExpr("user_id", "true AS is_buyer").distinct()
    num_buckets = choose_bucket_count(tables["browses"])
    edges = tables["browses"].select("user_id", "category_id").dropna().distinct()
    edges = edges.repartition(num_buckets, "user_id")
    edges = edges.withColumn("degree", count("*").over(Window.partitionBy("user_id")))
    flagged_edges = edges.join(buyers, "user_id", "left").fillna(False, ["is_buyer"])
    return graph_table.create_keyed(flagged_edges, "user_id", num_buckets).read()


def propagate_scores(
    graph: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return ``(user_id, is_buyer, score)`` from a random walk with restart on a stored graph.

    A total initial score of 1 is split evenly among buyers. Each iteration distributes user scores
    evenly to their categories, then category totals evenly to their users. A user's new score is
    ``damping`` times the incoming score plus ``1 - damping`` times their initial score. Only one
    value per category is carried between iterations.
    """
    if steps < 1:
        raise ValueError("propagation needs at least one step")
    scratch = ScratchFolder(graph.sparkSession, "propagation")
    user_window = Window.partitionBy("user_id")

    def compute_shares(scored_edges: DataFrame) -> DataFrame:
        return scored_edges.groupBy("category_id").agg(
            expr("avg(score / degree) AS share")
        )

    num_buyers = graph.where("is_buyer").select("user_id").distinct().count()
    initial_score = when(col("is_buyer"), 1 / max(num_buyers, 1)).otherwise(0.0)
    restart_score = (1 - damping) * initial_score
    shares = scratch.store(compute_shares(graph.withColumn("score", initial_score)))
    can_broadcast = fits_broadcast(shares)

    def join_shares(category_shares: DataFrame) -> DataFrame:
        if can_broadcast:
            return graph.join(broadcast(category_shares), "category_id")
        return lookup_join(
            graph, scratch.store(category_shares), ["category_id"], checked=True
        )

    score = damping * F.sum("share").over(user_window) + restart_score
    for step in range(1, steps):
        shares = compute_shares(join_shares(shares).withColumn("score", score))
        if step % _STEPS_PER_PLAN == 0:
            shares = scratch.store(shares)
    by_user = join_shares(shares).groupBy("user_id", "is_buyer")
    return by_user.agg((damping * F.sum("share") + restart_score).alias("score"))
