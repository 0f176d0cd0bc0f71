"""Profile the distribution of the activity logs and check their consistency with the listings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, count_distinct, expr, lit, percentile_approx

from stencilmart.operators.joins import lookup_join

_QUANTILE_ACCURACY = 2000

_BREADTH_BAND_EXPR = """CASE WHEN categories <= 3 THEN string(categories)
    WHEN categories <= 10 THEN '4-10' ELSE 'over 10' END"""

_BID_STATUS_EXPR = """CASE WHEN item_id IS NULL THEN 'no_item'
    WHEN listed IS NULL THEN 'no_listing'
    WHEN category_id IS NULL THEN 'no_category'
    WHEN end_date IS NULL OR listed_end IS NULL THEN 'no_end_date'
    WHEN end_date != listed_end THEN 'end_differs'
    WHEN bid_date > end_date THEN 'bid_after_end'
    ELSE 'ok' END"""


def compute_breadth_bands(browses: DataFrame) -> DataFrame:
    """Count browses ``n`` per user and category, adding the user's ``categories`` count and ``band``.

    The window runs after aggregation, so each user's partition has at most one row per category.
    """
    grouped = (
        browses.select("user_id", "category_id")
        .dropna()
        .groupBy("user_id", "category_id")
    )
    counts = grouped.agg(count("*").alias("n"))
    with_breadth = counts.withColumn(
        "categories", count("*").over(Window.partitionBy("user_id"))
    )
    return with_breadth.withColumn("band", expr(_BREADTH_BAND_EXPR))


def compute_breadth_quantiles(
    browses: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """For each site, count ``users`` and estimate percentiles of categories browsed per user."""
    user_categories = (
        browses.select("site", "user_id", "category_id").dropna().distinct()
    )
    category_counts = user_categories.groupBy("site", "user_id").count()
    fractions = [percentile / 100 for percentile in percentiles]
    site_stats = category_counts.groupBy("site").agg(
        lit(list(percentiles)).alias("percent"),
        count("*").alias("users"),
        percentile_approx("count", fractions, _QUANTILE_ACCURACY).alias("breadth"),
    )
    quantiles = site_stats.selectExpr(
        "site", "users", "inline(arrays_zip(percent, breadth))"
    )
    return quantiles.select("site", "percent", "users", "breadth")


def count_bids_by_listing_status(bids: DataFrame, listings: DataFrame) -> DataFrame:
    """Count bids and distinct items per bid date and listing status (``verdict``)."""
    listing_lookup = listings.selectExpr(
        "item_id", "category_id", "end_date AS listed_end", "true AS listed"
    )
    joined = lookup_join(
        bids.select("item_id", "bid_date", "end_date"),
        listing_lookup,
        ["item_id"],
        "left",
    )
    return joined.groupBy("bid_date", expr(_BID_STATUS_EXPR).alias("verdict")).agg(
        count("*").alias("bid_count"), count_distinct("item_id").alias("item_count")
    )
