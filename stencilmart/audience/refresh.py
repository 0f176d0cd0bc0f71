"""Incremental updates to stored audiences and scores, with change logging."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stencilmart.audience.scoring import Scoring
from stencilmart.audience.signals import PAIR_KEY
from stencilmart.functions.dates import loaded_between
from stencilmart.operators.joins import broadcast_if_few_rows
from stencilmart.operators.mutations import delete_matching, upsert
from stencilmart.operators.relational import union_all, union_distinct
from stencilmart.operators.shards import ensure_sharded, with_shard
from stencilmart.sources.folders import ScratchFolder
from stencilmart.sources.tables import Table

SCORE_COLUMNS = [*PAIR_KEY, "prob_score"]

_MERGE_STATE = "merge"


def compare_scores(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Return ``old_score``, ``new_score`` and ``change`` type per key. Matching is null-safe."""
    combined = union_all(
        [
            old.selectExpr(
                *keys, "prob_score AS old_score", "double(null) AS new_score"
            ),
            new.selectExpr(
                *keys, "double(null) AS old_score", "prob_score AS new_score"
            ),
        ]
    )
    paired = combined.groupBy(*keys).agg(
        *(F.max(c).alias(c) for c in ("old_score", "new_score"))
    )
    return paired.selectExpr(
        "*",
        """CASE WHEN old_score IS NULL THEN 'added' WHEN new_score IS NULL THEN 'removed'
                WHEN old_score != new_score THEN 'changed' ELSE 'same' END AS change""",
    )


def merge_audience(table: Table, audience: DataFrame, change_log: Table) -> DataFrame:
    """Sync a batch-partitioned audience table with ``audience`` and return the change log.

    The log is written first and then applied to the table. Unchanged partitions are not
    rewritten. An interrupted merge is first rolled back using its log, so that the new log
    contains every change.
    """

    def apply_changes(changes: DataFrame, score_col: str) -> None:
        changed_batches = (
            changes.where("change != 'same'").select("batch_id").distinct().collect()
        )
        members = changes.where(table.in_partitions(changed_batches)).where(
            f"{score_col} IS NOT NULL"
        )
        table.replace_partitions(
            members.withColumnRenamed(score_col, "prob_score"), also=changed_batches
        )
        table.set_property(_MERGE_STATE, "finished")

    if table.properties().get(_MERGE_STATE) == "begun":
        apply_changes(change_log.read(), "old_score")
    change_log.replace(compare_scores(table.read(), audience, ["batch_id", "user_id"]))
    table.set_property(_MERGE_STATE, "begun")
    apply_changes(change_log.read(), "new_score")
    return change_log.read()


def get_scoring_as_of(scoring: Scoring, cutoff: datetime) -> Scoring:
    """Return a copy of the run restricted to browses and bids loaded before ``cutoff``."""
    before_cutoff = loaded_between(until=cutoff)
    event_logs = {
        name: scoring.tables[name].where(before_cutoff) for name in ("browses", "bids")
    }
    return scoring.with_tables(**event_logs)


def store_scores(scoring: Scoring, table: Table) -> Table:
    """Overwrite a table with a run's scores, sharded by user to allow per-shard rewrites."""
    ensure_sharded(
        table, "user_id bigint, target_id bigint, prob_score double", "user_id"
    )
    scores = with_shard(scoring.scores(), table)
    table.replace_partitions(scores, also=table.partitions(), arranged=True)
    return table


def delete_recent_buyers(scoring: Scoring, table: Table) -> None:
    """Delete stored scores where the user recently purchased in the requested target category."""
    purchases = scoring.suppressing_purchases().selectExpr(
        "user_id", "category_id AS target_id"
    )
    with ScratchFolder(table.spark, "buyers") as scratch:
        buyers = scratch.store(with_shard(purchases.distinct(), table))
        delete_matching(table, buyers, PAIR_KEY)


def rescore_late_rows(
    scoring: Scoring, table: Table, since: datetime, corrections: Table
) -> DataFrame:
    """Upsert score corrections for browses and bids loaded at or after ``since`` and return them.

    Only users with late-arriving rows inside the run's lookback windows are rescored.
    """
    tables = scoring.tables
    settings = scoring.settings
    is_late = loaded_between(since)
    late_users = union_distinct(
        [
            tables["browses"]
            .where(is_late)
            .where(settings.counts_browse())
            .select("user_id"),
            tables["bids"]
            .where(is_late)
            .where(settings.counts_bid())
            .select("user_id"),
        ]
    )
    affected_users = late_users.join(
        tables["cohort_users"].distinct(), "user_id", "left_semi"
    )
    with ScratchFolder(table.spark, "late_users") as scratch:
        affected_users = scratch.store(affected_users)
        old_scores = table.read().join(
            broadcast_if_few_rows(affected_users), "user_id", "left_semi"
        )
        diff = compare_scores(
            old_scores,
            scoring.with_tables(cohort_users=affected_users).scores(),
            PAIR_KEY,
        )
        corrections.replace(diff.where("change IN ('added', 'changed')").drop("change"))
    updates = corrections.read().selectExpr(*PAIR_KEY, "new_score AS prob_score")
    upsert(table, with_shard(updates, table), PAIR_KEY)
    return corrections.read()
