"""Predefined table jobs and profiles over a folder of Parquet tables.

Jobs that write use a new database in the shared folder; input tables are never modified.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from stencilmart.audience.settings import DEFAULT_SETTINGS
from stencilmart.operators.keyed import (
    choose_bucket_count,
    join_bucketed_aggregates,
    write_bucketed_tables,
)
from stencilmart.operators.profiling import (
    estimated_profile,
    exact_profile,
    frequent_values,
)
from stencilmart.operators.relational import filter_group_size, union_all
from stencilmart.sources.dataset import load_folder_tables
from stencilmart.sources.tables import TableFamily
from stencilmart.warehouse import logs, profiles
from stencilmart.warehouse.daily_counts import DailyCounts, Increment

JOB_KEY_COLUMNS = {
    "browses": ["user_id", "item_id", "category_id", "browse_date", "site"],
    "related_categories": [
        "target_id",
        "browse_category",
        "bid_category",
        "buy_category",
        "watch_category",
    ],
}
LOG_ID_COLUMNS = {
    "browses": ["user_id", "item_id", "category_id"],
    "bids": ["user_id", "item_id"],
    "purchases": ["user_id", "category_id"],
}
NUM_USER_SHARDS = 5
MIN_CONTESTED_BIDS = 4


def _with_table_name(name: str, profile: DataFrame) -> DataFrame:
    return profile.select(lit(name).alias("table_name"), "*")


def create_distinct_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write item views to a raw table and a deduplicated table; return the deduplicated rows."""
    family = TableFamily.scratch(spark, "views")
    views = load_folder_tables(spark, sf_dir)["browses"].select(
        "user_id", "item_id", "category_id"
    )
    family.table("all_views").create(views)
    return family.table("distinct_views").create(views, distinct=True).read()


def keyed_table_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucket browses and purchases by user; return counts and latest dates for users in both."""
    tables = load_folder_tables(spark, sf_dir)
    family = TableFamily.scratch(spark, "by_user")
    browses = family.table("browses")
    purchases = family.table("purchases")
    table_data = {browses: tables["browses"], purchases: tables["purchases"]}
    write_bucketed_tables(
        table_data, "user_id", choose_bucket_count(*table_data.values())
    )
    aggregations = {
        browses: [expr("count(*) browse_count"), expr("max(browse_date) last_browse")],
        purchases: [
            expr("count(*) purchase_count"),
            expr("max(purchase_date) last_purchase"),
        ],
    }
    return join_bucketed_aggregates(aggregations, "user_id").select(
        "user_id", "browse_count", "purchase_count", "last_browse", "last_purchase"
    )


def append_activity_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the three logs to a single activity table, matching columns by position."""
    activity = TableFamily.scratch(spark, "activity").table("activity")
    logs.append_activity(activity, load_folder_tables(spark, sf_dir))
    return activity.read()


def fill_bid_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the bids to a table, then update it with the category of each bid's listing."""
    tables = load_folder_tables(spark, sf_dir)
    bids = TableFamily.scratch(spark, "bids").table("bids")
    bids.create(tables["bids"].selectExpr("*", "bigint(null) AS category_id"))
    logs.assign_bid_categories(bids, tables["listings"], DEFAULT_SETTINGS)
    return bids.read().select("user_id", "item_id", "bid_date", "category_id")


def user_shard_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the browses to five shards by user and return summary statistics per shard."""
    sharded_table = TableFamily.scratch(spark, "slices").table("browses")
    logs.export_user_shards(
        load_folder_tables(spark, sf_dir)["browses"], sharded_table, NUM_USER_SHARDS
    )
    return (
        sharded_table.read()
        .groupBy("shard")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT user_id) AS users"),
            expr("min(user_id) AS min_user"),
            expr("max(user_id) AS max_user"),
        )
    )


def daily_counts_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill daily browse counts to the run date, then upsert two daily increments and the rest."""
    browses = load_folder_tables(spark, sf_dir)["browses"]
    counts = DailyCounts(TableFamily.scratch(spark, "daily").table("browse_counts"))
    midnight = datetime.combine(DEFAULT_SETTINGS.run_date, time())
    boundaries = [
        datetime.min,
        *(midnight + timedelta(days=day) for day in range(3)),
        datetime.max,
    ]
    for since, until in pairwise(boundaries):
        counts.apply(browses, Increment(since, until))
    return counts.read()


def column_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact profiles of the job's key columns and save them with analyzed table copies."""
    tables = load_folder_tables(spark, sf_dir)
    family = TableFamily.scratch(spark, "profiled")
    table_profiles = []
    for name, columns in JOB_KEY_COLUMNS.items():
        table_copy = family.table(name).create(tables[name])
        table_copy.analyze(columns)
        table_profiles.append(
            _with_table_name(name, exact_profile(table_copy.read(), columns))
        )
    return family.table("column_stats").create(union_all(table_profiles)).read()


def approx_column_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the logs' ID columns, using approximate distinct counts to reduce cost."""
    tables = load_folder_tables(spark, sf_dir)
    return union_all(
        _with_table_name(name, estimated_profile(tables[name], columns))
        for name, columns in LOG_ID_COLUMNS.items()
    )


def approx_hot_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the users, items and categories that account for at least 1% of the browse log."""
    browses = load_folder_tables(spark, sf_dir)["browses"]
    return frequent_values(browses, LOG_ID_COLUMNS["browses"], min_share=0.01).drop(
        "share"
    )


def approx_activity_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of the number of categories browsed per user, for each site."""
    return profiles.compute_breadth_quantiles(
        load_folder_tables(spark, sf_dir)["browses"], [25, 50, 75, 90, 99]
    )


def user_breadth_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count browses per user and category, banded by the user's number of distinct categories."""
    return profiles.compute_breadth_bands(load_folder_tables(spark, sf_dir)["browses"])


def contested_auction_bids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return bids on items with at least four bids, with the item's bid count as ``item_bids``."""
    bids = load_folder_tables(spark, sf_dir)["bids"].select(
        "item_id", "user_id", "bid_date"
    )
    contested = filter_group_size(bids, ["item_id"], at_least=MIN_CONTESTED_BIDS)
    return contested.withColumnRenamed("group_size", "item_bids")


def bid_listing_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bids per day by whether they have a valid listing and are consistent with it."""
    tables = load_folder_tables(spark, sf_dir)
    return profiles.count_bids_by_listing_status(tables["bids"], tables["listings"])
