"""Reports on audience composition, coverage, reach and filter drop-off."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
)

from stencilmart.audience import signals
from stencilmart.audience.scoring import AUDIENCE_COLUMNS, Scoring, flag_purchases
from stencilmart.audience.settings import FEATURES, Settings
from stencilmart.functions.dates import days_before
from stencilmart.functions.sketches import distinct_sketch, merged_estimate
from stencilmart.operators.overlap import count_shared_members
from stencilmart.operators.relational import union_all
from stencilmart.session import target_task_count
from stencilmart.sources.dataset import Tables

FUNNEL_STAGES = ("all", "window", "site", "related", "cohort")
LIKELY, VERY_LIKELY = 0.5, 0.99


def summarize_batches(audience: DataFrame, claim: DataFrame) -> DataFrame:
    """Return audience size and score statistics per claimed batch, including empty audiences."""
    target_counts = claim.groupBy("batch_id").agg(count("*").alias("targets"))
    score_stats = audience.groupBy(col("batch_id").alias("scored_batch")).agg(
        expr("count(*) AS users"),
        expr(f"count_if(prob_score >= {LIKELY}D) AS likely"),
        expr(f"count_if(prob_score >= {VERY_LIKELY}D) AS very_likely"),
        expr("avg(prob_score) AS mean_score"),
    )
    summary = target_counts.join(score_stats, expr("batch_id <=> scored_batch"), "left")
    return summary.drop("scored_batch").fillna(0, ["users", "likely", "very_likely"])


def explain_audience_members(scoring: Scoring) -> DataFrame:
    """Return each audience member with their highest-scoring target and its features.

    Ties are broken by the lowest target ID. ``targets`` counts the batch's targets for which
    the user is eligible, which also bounds the size of each window partition.
    """
    member_window = Window.partitionBy("batch_id", "user_id")
    ranked_scores = (
        scoring.eligible_scores()
        .join(scoring.batches(), "target_id")
        .withColumns(
            {
                "place": row_number().over(
                    member_window.orderBy(desc("prob_score"), "target_id")
                ),
                "targets": count("*").over(member_window),
            }
        )
    )
    return ranked_scores.where("place = 1").select(
        *AUDIENCE_COLUMNS, "target_id", *FEATURES, "targets"
    )


def compute_target_coverage(scoring: Scoring) -> DataFrame:
    """Count batches, related ranks, scored users and suppressed buyers per claimed target."""
    batch_counts = scoring.claim.groupBy("target_id").agg(
        count("batch_id").alias("batches")
    )
    related = signals.filter_related_by_claim(
        scoring.tables["related_categories"], scoring.claim
    )
    rank_counts = related.groupBy("target_id").agg(
        count_distinct("rank_no").alias("related_ranks")
    )
    pairs = flag_purchases(
        scoring.candidates(), scoring.suppressing_purchases(), "bought"
    )
    user_counts = pairs.groupBy("target_id").agg(
        count("*").alias("scored"), count_if("bought").alias("suppressed")
    )
    return (
        batch_counts.join(rank_counts, "target_id", "left")
        .join(user_counts, "target_id", "left")
        .fillna(0)
    )


def compute_browse_funnel(scoring: Scoring) -> DataFrame:
    """Count the browses and users passing each of :data:`FUNNEL_STAGES` in one scan of the log.

    Each browse is tagged with the last stage it reaches. A stage's counts are then aggregated
    over that stage and all later ones.
    """
    settings = scoring.settings
    tables = scoring.tables
    links = scoring.lists.links(["browse"])
    related = links.selectExpr("category_id", "true AS related").distinct()
    members = tables["cohort_users"].selectExpr("user_id", "true AS member").distinct()
    last_stage_expr = f"""CASE WHEN {settings.counts_browse()} THEN if(related, 4, 3)
                       WHEN {settings.in_browse_window()} THEN 2 ELSE 1 END AS reached"""
    browses = tables["browses"].join(related, "category_id", "left")
    users = browses.selectExpr("user_id", last_stage_expr).groupBy("user_id")
    users = users.agg(
        *(expr(f"count_if(reached >= {i}) AS stage_{i}") for i in range(1, 5))
    )
    users = users.join(members, "user_id", "left").selectExpr(
        "*", "if(member, stage_4, 0) stage_5"
    )
    stage_structs = ", ".join(
        f"struct({i} AS stage_no, '{stage}' AS stage, coalesce(sum(stage_{i}), 0) AS row_count, "
        f"count(if(stage_{i} > 0, user_id, null)) AS users)"
        for i, stage in enumerate(FUNNEL_STAGES, 1)
    )
    return users.selectExpr(f"array({stage_structs}) AS stages").selectExpr(
        "inline(stages)"
    )


def compute_reach_by_window(
    scoring: Scoring, lookback_days: Sequence[int], rank_limits: Sequence[int]
) -> DataFrame:
    """Count browsing users per target for every lookback window and rank limit.

    A single pass computes the age of the latest browse per user, target and rank limit.
    Each combination is then a conditional count over those ages.
    """
    tables = scoring.tables
    widest_settings = replace(scoring.settings, browse_days=max(lookback_days))
    grouped = signals.get_eligible_browses(tables, widest_settings).groupBy(
        "user_id", "category_id"
    )
    recency = grouped.agg(
        expr(f"datediff({days_before(widest_settings.run_date)}, max(day)) AS age")
    )
    recency = signals.filter_to_cohort(
        scoring.lists.only_related(recency, "browse"), tables["cohort_users"]
    )
    links = scoring.lists.links(["browse"]).where(
        col("rank_no").between(1, max(rank_limits))
    )
    min_ranks = links.groupBy("category_id", "target_id").agg(
        F.min("rank_no").alias("rank_no")
    )
    pairs = recency.join(min_ranks, "category_id").groupBy("user_id", "target_id")
    pairs = pairs.agg(
        *(expr(f"min(if(rank_no <= {r:d}, age, null)) AS age_{r}") for r in rank_limits)
    )
    placeholders = scoring.claim.selectExpr(
        "target_id", *(f"int(null) AS age_{r}" for r in rank_limits)
    )
    reach_structs = ", ".join(
        f"struct({days:d} AS days, {r} AS max_rank, count_if(age_{r} <= {days}) AS users)"
        for days in lookback_days
        for r in rank_limits
    )
    targets = union_all([pairs.drop("user_id"), placeholders]).groupBy("target_id")
    return targets.agg(expr(f"array({reach_structs}) AS cells")).selectExpr(
        "target_id", "inline(cells)"
    )


def estimate_reach(tables: Tables, settings: Settings) -> DataFrame:
    """Return the browse ``categories`` count and ``reach_estimate`` for every listed target.

    A distinct-user sketch is built per category, then merged across each target's related
    categories. This avoids generating user-target rows, so it is cheap enough for all targets.
    """
    user_categories = (
        signals.get_eligible_browses(tables, settings)
        .select("user_id", "category_id")
        .distinct()
    )
    members = user_categories.join(
        tables["cohort_users"].distinct(), "user_id", "left_semi"
    )
    sketches = members.groupBy("category_id").agg(
        distinct_sketch("user_id").alias("users")
    )
    within_rank_limit = f"rank_no BETWEEN 1 AND {settings.max_rank}"
    category_expr = f"if({within_rank_limit}, browse_category, null) AS category_id"
    related = (
        tables["related_categories"].selectExpr("target_id", category_expr).distinct()
    )
    repartitioned = related.repartition(
        target_task_count(related.sparkSession), "target_id"
    )
    return (
        repartitioned.join(sketches, "category_id", "left")
        .groupBy("target_id")
        .agg(
            count("category_id").cast("int").alias("categories"),
            merged_estimate("users").alias("reach_estimate"),
        )
    )


def compute_batch_overlap(audience: DataFrame) -> DataFrame:
    """Return the sizes, shared user count and Jaccard similarity of each overlapping batch pair."""
    pairs = count_shared_members(audience, group="batch_id", member="user_id")
    return pairs.selectExpr(
        "group_a AS batch_a",
        "group_b AS batch_b",
        "size_a AS users_a",
        "size_b AS users_b",
        "shared",
        "shared / (size_a + size_b - shared) AS overlap",
    )
