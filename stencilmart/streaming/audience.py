"""Streaming request ingestion and incremental audience updates for the scoring job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stencilmart.audience import signals
from stencilmart.audience.intake import ingest_requests
from stencilmart.audience.scoring import (
    AUDIENCE_SCHEMA,
    Scoring,
    filter_requested_purchases,
)
from stencilmart.audience.settings import Settings
from stencilmart.operators.joins import lookup_join
from stencilmart.operators.relational import union_all
from stencilmart.sources.dataset import Tables
from stencilmart.sources.tables import Table
from stencilmart.streaming.journal import Journal
from stencilmart.streaming.runner import MicroBatch, StreamConfig

EVENT_LOGS = ("browses", "bids", "purchases")

_BOUGHT = "bought"
_LATEST_SCORES = """SELECT DISTINCT * EXCEPT (latest)
    FROM (SELECT *, max(scored_in) OVER (PARTITION BY user_id) AS latest FROM {rows})
    WHERE scored_in = latest"""


def ingest_request_stream(
    requests: DataFrame,
    campaign_batches: Table,
    queue: Table,
    settings: Settings,
    config: StreamConfig,
) -> StreamingQuery:
    """Register and enqueue requests as they arrive, skipping those already registered."""

    def process_batch(batch: MicroBatch) -> None:
        ingest_requests(
            batch.rows, campaign_batches.refresh(), queue.refresh(), settings
        )

    return config.start(requests, process_batch)


def maintain_audience(
    streams: Tables,
    scoring: Scoring,
    facts: Table,
    audience: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Incrementally maintain the run's audience over the :data:`EVENT_LOGS` rows seen so far.

    A score depends only on the categories in which a user has browsed, bid or purchased. Each
    micro-batch appends those facts to ``facts`` and rescores the affected users from their full
    history. ``audience`` is a view of each user's latest rows, so a micro-batch can insert, update
    or delete a user's rows without rewriting those of other users.
    """
    tables = scoring.tables
    settings = scoring.settings
    signals.validate_listings(tables)
    fact_journal = Journal(
        facts, "signal string, user_id bigint, category_id bigint", "user_id"
    )
    schema = f"{AUDIENCE_SCHEMA}, scored_in bigint"
    score_journal = Journal(
        audience.companion("journal"), schema, "user_id", _LATEST_SCORES
    )
    audience.define_as(
        f"SELECT * EXCEPT (scored_in) FROM ({score_journal.merged_sql()}) WHERE prob_score IS NOT NULL"
    )
    events = {
        "browse": signals.get_eligible_browses(streams, settings),
        "bid": signals.get_recent_bids(streams, settings),
        _BOUGHT: signals.get_eligible_purchases(streams, settings),
    }
    tagged = (
        df.drop("day").withColumn("signal", lit(name)) for name, df in events.items()
    )

    def extract_facts(df: DataFrame) -> DataFrame:
        browses, bids, purchases = (df.where(f"signal = '{name}'") for name in events)
        bids = signals.join_listing_category(
            bids.select("user_id", "item_id"), tables, settings
        )
        activity = signals.count_events_by_category(
            {"browse": browses, "bid": bids}, scoring.lists
        )
        purchase_facts = filter_requested_purchases(
            purchases.drop("item_id"), tables["campaign_requests"]
        )
        return activity.drop("n").unionByName(purchase_facts)

    def process_batch(batch: MicroBatch) -> None:
        cohort_events = lookup_join(
            batch.rows, tables["cohort_users"], ["user_id"], checked=True
        )
        new_facts = fact_journal.record(
            batch.number, extract_facts(batch.store(cohort_events.distinct()))
        )
        user_facts = fact_journal.history_of(new_facts, batch.number).unionByName(
            new_facts
        )
        is_purchase = col("signal") == _BOUGHT
        activity = signals.repartition_by_user(
            user_facts.where(~is_purchase).distinct()
        )
        scores = scoring.audience(activity, user_facts.where(is_purchase))
        # A null-score tombstone supersedes a user's previous rows even if there are no new scores.
        scores = scores.unionByName(
            new_facts.select("user_id").distinct(), allowMissingColumns=True
        )
        score_journal.record(
            batch.number, scores.withColumn("scored_in", lit(batch.number))
        )

    return config.start(
        union_all(tagged, fill_missing=True),
        process_batch,
        [facts, score_journal.table],
    )
