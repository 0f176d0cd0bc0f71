"""Ingestion of campaign requests into the batch and work queue tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, lit, row_number, when

from stencilmart.audience.queue import PENDING, is_leaf
from stencilmart.audience.settings import Settings
from stencilmart.functions.dates import days_before
from stencilmart.functions.keys import hash_shard, parse_id
from stencilmart.operators.joins import (
    broadcast_if_few_bytes,
    broadcast_if_few_rows,
    null_safe_anti_join,
)
from stencilmart.operators.relational import union_all
from stencilmart.sources.tables import Table

CAMPAIGN_KEY = ["event_name", "concept_name", "event_date"]
QUEUE_KEY = ["batch_id", "attr_type", "attr_value"]

# Processing settings for new queue rows: probability scoring with model v2.
NATURE, MODEL_VERSION = "prob", "v2"

_ID_SHARDS = 16
_TRIMMED_ATTR_EXPRS = ["trim(attr_type) AS attr_type", "trim(attr_value) AS attr_value"]


def build_new_batches(
    requests: DataFrame,
    batches: DataFrame,
    settings: Settings,
    queue: DataFrame | None = None,
) -> DataFrame:
    """Build a batch for each requested campaign that lacks one, with an id above all existing ids.

    Campaign keys are matched by exact, null-safe equality. Ids are interleaved across hash shards,
    which makes them unique and deterministic without sorting all campaigns in a single task.
    """
    id_sources = [batches] if queue is None else [batches, queue]
    existing_ids = union_all(df.select("batch_id") for df in id_sources)
    next_id = existing_ids.selectExpr("coalesce(max(batch_id), 0) + 1").scalar()
    new_campaigns = null_safe_anti_join(
        requests.select(*CAMPAIGN_KEY).distinct(), batches, CAMPAIGN_KEY
    )
    shard = hash_shard(_ID_SHARDS, *CAMPAIGN_KEY)
    row_index = (
        row_number()
        .over(Window.partitionBy(shard).orderBy(*CAMPAIGN_KEY))
        .cast("bigint")
        - 1
    )
    return new_campaigns.withColumn("offset", row_index * _ID_SHARDS + shard).select(
        (next_id + col("offset")).alias("batch_id"),
        "event_name",
        "concept_name",
        expr(days_before(settings.run_date)).alias("insert_date"),
        "event_date",
    )


def build_new_queue_rows(
    requests: DataFrame, batches: DataFrame, queue: DataFrame
) -> DataFrame:
    """Build pending rows for requested attributes not yet queued, one per batch of the campaign.

    A request with a null in its campaign key is queued with a null ``batch_id``.
    """
    requested = (
        requests.selectExpr(*CAMPAIGN_KEY, *_TRIMMED_ATTR_EXPRS)
        .distinct()
        .join(batches, CAMPAIGN_KEY, "left")
    )
    new_rows = null_safe_anti_join(
        requested.select(*QUEUE_KEY).distinct(), queue, QUEUE_KEY
    )
    return new_rows.withColumns(
        {
            "nature": lit(NATURE),
            "model_version": lit(MODEL_VERSION),
            "status": lit(PENDING),
        }
    )


def ingest_requests(
    requests: DataFrame, batch_table: Table, queue_table: Table, settings: Settings
) -> None:
    """Register batches and enqueue requests. Idempotent: both steps append only missing rows."""
    existing_batches = batch_table.read()
    existing_queue = queue_table.read()
    new_batches = build_new_batches(
        requests, existing_batches, settings, existing_queue
    )
    batch_table.append(new_batches.select(*existing_batches.columns))
    new_queue_rows = build_new_queue_rows(requests, batch_table.read(), existing_queue)
    queue_table.append(new_queue_rows.select(*existing_queue.columns))


def join_campaign(df: DataFrame, batches: DataFrame, how: str = "left") -> DataFrame:
    """Add the campaign key columns to ``df`` by joining to ``batches`` on ``batch_id``."""
    campaigns = broadcast_if_few_bytes(batches.select("batch_id", *CAMPAIGN_KEY))
    other_columns = [column for column in df.columns if column != "batch_id"]
    return df.join(campaigns, "batch_id", how).select(
        "batch_id", *CAMPAIGN_KEY, *other_columns
    )


def classify_requests(requests: DataFrame, related: DataFrame) -> DataFrame:
    """Trim and deduplicate requests, adding a ``copies`` count and the first matching ``verdict``."""
    trimmed = requests.selectExpr(*CAMPAIGN_KEY, *_TRIMMED_ATTR_EXPRS)
    request_counts = trimmed.groupBy(*trimmed.columns).agg(count("*").alias("copies"))
    known_targets = broadcast_if_few_rows(
        related.select("target_id").distinct(), related
    )
    parsed_id = parse_id("attr_value")
    verdict = (
        when(
            expr(" OR ".join(f"{column} IS NULL" for column in CAMPAIGN_KEY)),
            "no_campaign",
        )
        .when(
            expr("'' IN (coalesce(attr_type, ''), coalesce(attr_value, ''))"),
            "no_attribute",
        )
        .when(~is_leaf(), "not_leaf")
        .when(parsed_id.isNull(), "bad_id")
        .when(col("target_id").isNull(), "no_related")
        .otherwise("ok")
    )
    joined = request_counts.join(known_targets, parsed_id == col("target_id"), "left")
    return joined.withColumn("verdict", verdict).drop("target_id")


def filter_invalid_requests(classified_requests: DataFrame) -> DataFrame:
    """Return the classified requests that need manual correction. Non-leaf attributes are valid."""
    return classified_requests.where("verdict NOT IN ('ok', 'not_leaf')")
