"""Rank related categories from users' browse and purchase history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, count, desc, row_number

from stencilmart.session import target_task_count


def _compute_support(baskets: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count users per target and browsed category (a sparse matrix product).

    Each purchased category is joined to its buyer's basket, then repartitioned before the explode
    and map-side aggregation. This spreads highly active users across all tasks and shuffles
    partial counts instead of exploded rows.
    """
    user_targets = purchases.selectExpr(
        "user_id", "category_id AS target_id"
    ).distinct()
    joined = user_targets.join(baskets, "user_id")
    repartitioned = joined.repartition(
        target_task_count(joined.sparkSession), "target_id", "user_id"
    )
    pairs = repartitioned.selectExpr("target_id", "explode(browsed) AS browse_category")
    return pairs.groupBy("target_id", "browse_category").agg(
        count("*").alias("support")
    )


def rank_related_categories(
    browses: DataFrame, purchases: DataFrame, max_rank: int = 20, min_support: int = 2
) -> DataFrame:
    """For each purchased category, rank browsed categories by conditional purchase probability.

    ``probability`` is ``support`` (users who both browsed and purchased) divided by ``browsers``.
    Ties are broken by higher support, then lower category id. Each user's basket of browsed
    categories and each target's candidate list are bounded by the size of the category catalogue.
    """
    baskets = browses.groupBy("user_id").agg(
        collect_set("category_id").alias("browsed")
    )
    visits = baskets.selectExpr("explode(browsed) AS browse_category")
    browser_counts = visits.groupBy("browse_category").agg(count("*").alias("browsers"))
    frequent_pairs = _compute_support(baskets, purchases).where(
        col("support") >= min_support
    )
    probability = col("support") / col("browsers")
    order_by = [probability.desc(), desc("support"), "browse_category"]
    ranked = frequent_pairs.join(browser_counts, "browse_category").select(
        "target_id",
        row_number()
        .over(Window.partitionBy("target_id").orderBy(*order_by))
        .alias("rank_no"),
        "browse_category",
        "support",
        "browsers",
        probability.alias("probability"),
    )
    return ranked.where(col("rank_no") <= max_rank)
