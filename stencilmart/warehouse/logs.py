"""Combine, enrich and shard the activity logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stencilmart.audience.settings import Settings
from stencilmart.functions.keys import key_shard
from stencilmart.operators.mutations import update_from
from stencilmart.sources.dataset import Tables
from stencilmart.sources.tables import Table

ACTIVITY_SCHEMA = "kind string, user_id bigint, item_id bigint, category_id bigint, activity_date date, site int"
_ACTIVITY_SOURCES = {
    "browses": ("'browse'", "user_id", "item_id", "category_id", "browse_date", "site"),
    "bids": ("'bid'", "user_id", "item_id", "bigint(null)", "bid_date", "site"),
    "purchases": (
        "'purchase'",
        "user_id",
        "bigint(null)",
        "category_id",
        "purchase_date",
        "site",
    ),
}


def append_activity(activity: Table, tables: Tables) -> None:
    """Append all browses, bids and purchases to a single table with :data:`ACTIVITY_SCHEMA`."""
    activity.ensure(ACTIVITY_SCHEMA)
    for table_name, columns in _ACTIVITY_SOURCES.items():
        activity.append(tables[table_name].selectExpr(*columns))


def assign_bid_categories(bids: Table, listings: DataFrame, settings: Settings) -> None:
    """Update ``category_id`` in the bids table from the listings eligible under ``settings``."""
    source = listings.where(settings.counts_listing()).select("item_id", "category_id")
    bids.replace(update_from(bids.read(), source, ["item_id"]))


def export_user_shards(events: DataFrame, target: Table, num_shards: int) -> Table:
    """Write rows with a non-null ``user_id``, partitioned by ``user_id`` modulo ``num_shards``."""
    user_events = events.where("user_id IS NOT NULL")
    return target.create(
        user_events.withColumn("shard", key_shard("user_id", num_shards)), ["shard"]
    )
