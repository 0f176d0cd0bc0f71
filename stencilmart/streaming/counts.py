"""Incrementally maintained counts and buyer lists over the activity logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, trunc
from pyspark.sql.streaming import StreamingQuery

from stencilmart.audience.settings import Settings
from stencilmart.audience.signals import (
    validate_listings,
    get_recent_bids,
    join_listing_category,
)
from stencilmart.functions.dates import days_before
from stencilmart.operators.joins import lookup_join
from stencilmart.operators.mutations import upsert
from stencilmart.sources.dataset import Tables
from stencilmart.sources.tables import Table, rebalance_by_partition
from stencilmart.streaming.journal import Journal
from stencilmart.streaming.runner import MicroBatch, StreamConfig

LATE_DAYS = 2

_PAIR_KEYS = ["user_id", "category_id"]
_PAIR_SCHEMA = "user_id bigint, category_id bigint"
_LATEST_TOTALS = """SELECT user_id, category_id, max(n) AS n, max(last_bid) AS last_bid
    FROM {rows} GROUP BY user_id, category_id"""


def count_daily_browses(
    browses: DataFrame, table: Table, config: StreamConfig
) -> StreamingQuery:
    """Maintain ``n`` and ``late_n`` per browse date, site and category, including null keys.

    A browse is late if it was loaded :data:`LATE_DAYS` or more days after its date. Key cardinality
    does not grow with traffic, so totals are kept in Spark's state store, and each micro-batch
    upserts the changed totals into their monthly partitions.
    """
    keys = ["browse_date", "site", "category_id"]
    schema = "browse_date date, site int, category_id bigint, n bigint, late_n bigint, month date"
    table.ensure(schema, ["month"])
    totals = browses.groupBy(*keys).agg(
        expr("count(*) AS n"),
        expr(
            f"count_if(datediff(date(loaded_at), browse_date) >= {LATE_DAYS}) AS late_n"
        ),
    )

    def process_batch(batch: MicroBatch) -> None:
        updates = batch.rows.withColumn("month", trunc("browse_date", "month"))
        upsert(table, batch.store(updates), keys)

    return config.start(totals, process_batch, [table], output_mode="update")


def count_cohort_bids(
    bids: DataFrame,
    tables: Tables,
    settings: Settings,
    table: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Maintain ``n`` and ``last_bid`` over eligible bids per cohort user and category.

    Key cardinality grows with the user count, so state is kept only in the journal. Each
    micro-batch appends updated totals for its keys, and ``table`` is a view of the latest per key.
    """
    validate_listings(tables)
    schema = f"{_PAIR_SCHEMA}, n bigint, last_bid date"
    journal = Journal(table.companion("journal"), schema, "user_id", _LATEST_TOTALS)
    table.define_as(journal.merged_sql())

    def process_batch(batch: MicroBatch) -> None:
        eligible_bids = join_listing_category(batch.rows, tables, settings)
        cohort_bids = lookup_join(
            eligible_bids, tables["cohort_users"], ["user_id"], checked=True
        )
        agg_exprs = expr("count(*) AS n"), expr("max(day) AS last_bid")
        counts = batch.store(cohort_bids.groupBy(*_PAIR_KEYS).agg(*agg_exprs))
        previous = journal.history_of(counts, batch.number).groupBy(*_PAIR_KEYS)
        previous = previous.agg(
            expr("max(n) AS old_n"), expr("max(last_bid) AS old_bid")
        )
        totals = counts.join(previous, _PAIR_KEYS, "left").selectExpr(
            *_PAIR_KEYS,
            "n + coalesce(old_n, 0) AS n",
            "greatest(last_bid, old_bid) AS last_bid",
        )
        journal.record(batch.number, totals)

    return config.start(
        get_recent_bids({"bids": bids}, settings), process_batch, [journal.table]
    )


def track_recent_buyers(
    purchases: DataFrame, settings: Settings, table: Table, config: StreamConfig
) -> StreamingQuery:
    """Track user-category pairs with a purchase in a rolling window ending at the latest purchase.

    ``eligible_from`` is the first run date on which the pair is no longer suppressed. Each
    micro-batch appends its pairs to daily partitions and drops expired partitions. ``table`` is a
    view of each pair's latest purchase date. The window only advances, so a late-arriving purchase
    cannot restore an expired date.
    """
    daily_table = table.companion("days")
    window_days = settings.purchase_days
    daily_table.ensure(f"{_PAIR_SCHEMA}, purchase_date date", ["purchase_date"])
    table.define_as(
        f"""SELECT user_id, category_id, max(purchase_date) AS last_purchase,
                   date_add(max(purchase_date), {window_days + 1}) AS eligible_from
            FROM {daily_table.sql_name} GROUP BY user_id, category_id"""
    )
    valid_purchases = (
        purchases.where(settings.on_site())
        .select(*_PAIR_KEYS, "purchase_date")
        .dropna()
    )

    def process_batch(batch: MicroBatch) -> None:
        [batch_max_date] = batch.rows.agg(F.max("purchase_date")).first()
        if batch_max_date is None:
            return
        stored_dates = [date.fromisoformat(day) for (day,) in daily_table.partitions()]
        window_end = max([batch_max_date, *stored_dates])
        recent = batch.rows.where(
            f"purchase_date > {days_before(window_end, window_days)}"
        ).distinct()
        daily_table.append(rebalance_by_partition(recent, ["purchase_date"]))
        daily_table.drop_partitions(
            {
                (str(day),)
                for day in stored_dates
                if (window_end - day).days >= window_days
            }
        )

    return config.start(valid_purchases, process_batch, [daily_table])
