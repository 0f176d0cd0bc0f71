"""Aggregate raw event logs into cohort user activity per target and related-category rank.

The order of operations matters for scalability. Each log is first aggregated to one row per user
and category with map-side combining, so even a crawler's row count is bounded by the number of
categories. The result is repartitioned by user once. All later steps, including the fan-out from
categories to targets, are keyed by user and need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, when

from stencilmart.audience.settings import Settings
from stencilmart.operators.joins import (
    broadcast_if_few_rows,
    fits_broadcast,
    lookup_join,
    check_no_key_conflicts,
)
from stencilmart.operators.relational import pivot_ranked, union_all
from stencilmart.session import run_concurrently, target_task_count
from stencilmart.sources.dataset import Tables

MODEL_SIGNALS = ("browse", "bid")
PAIR_KEY = ["user_id", "target_id"]

_KEYS_NOT_NULL = "user_id IS NOT NULL AND category_id IS NOT NULL"


def get_eligible_browses(tables: Tables, settings: Settings) -> DataFrame:
    """Return ``(user_id, category_id, day)`` for each browse that passes the run's filters."""
    browses = tables["browses"].where(
        f"{settings.counts_browse()} AND {_KEYS_NOT_NULL}"
    )
    return browses.selectExpr("user_id", "category_id", "browse_date AS day")


def get_recent_bids(tables: Tables, settings: Settings) -> DataFrame:
    """Return ``(user_id, item_id, day)`` for each qualifying bid, without checking its listing."""
    keys_not_null = "user_id IS NOT NULL AND item_id IS NOT NULL"
    bids = tables["bids"].where(f"{settings.counts_bid()} AND {keys_not_null}")
    return bids.selectExpr("user_id", "item_id", "bid_date AS day")


def validate_listings(tables: Tables) -> None:
    """Raise if any item has conflicting listing rows, including rows outside the run's filters."""
    check_no_key_conflicts(tables["listings"], ["item_id"])


def join_listing_category(
    bids: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Return bids on eligible listings, replacing ``item_id`` with the listing's ``category_id``.

    The listings must pass :func:`validate_listings`, which is called once per run.
    """
    listings = (
        tables["listings"]
        .where(settings.counts_listing())
        .select("item_id", "category_id")
    )
    return (
        lookup_join(bids, listings, ["item_id"], checked=True)
        .where(_KEYS_NOT_NULL)
        .drop("item_id")
    )


def get_eligible_bids(tables: Tables, settings: Settings) -> DataFrame:
    """Return ``(user_id, day, category_id)`` per eligible bid, using its listing's category."""
    bids = get_recent_bids(tables, settings)
    tasks = [
        lambda: join_listing_category(bids, tables, settings),
        lambda: validate_listings(tables),
    ]
    return run_concurrently(bids.sparkSession, tasks)[0]


def get_eligible_purchases(tables: Tables, settings: Settings) -> DataFrame:
    """Return ``(user_id, category_id, day)`` for each purchase that passes the run's filters."""
    purchases = tables["purchases"].where(
        f"{settings.counts_purchase()} AND {_KEYS_NOT_NULL}"
    )
    return purchases.selectExpr("user_id", "category_id", "purchase_date AS day")


EVENT_LOADERS = {
    "browse": get_eligible_browses,
    "bid": get_eligible_bids,
    "buy": get_eligible_purchases,
}
"""Event loader for each signal. Events join to the related lists on ``<signal>_category``."""


def filter_related_by_claim(related: DataFrame, claim: DataFrame) -> DataFrame:
    """Filter the related-category table to claimed targets, keeping duplicates."""
    return related.join(claim, "target_id", "left_semi")


def repartition_by_user(rows: DataFrame) -> DataFrame:
    """Repartition by user. The input must already be aggregated to a bounded row count per user."""
    return rows.repartition(target_task_count(rows.sparkSession), "user_id")


def filter_to_cohort(rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter pre-aggregated rows to cohort members and repartition by user.

    A small cohort uses a broadcast semi join that Spark pushes down to the log scans. A large
    cohort is joined after repartitioning, so the join reuses that partitioning.
    """
    members = cohort.select("user_id")
    if fits_broadcast(members):
        return repartition_by_user(
            rows.join(broadcast(members), "user_id", "left_semi")
        )
    return repartition_by_user(rows).join(members.distinct(), "user_id")


class RelatedLists:
    """Ranked related categories for a set of targets, broadcast if the row count is low enough."""

    def __init__(self, rows: DataFrame, bounded_by: DataFrame | None = None) -> None:
        self._rows = broadcast_if_few_rows(rows, bounded_by)

    @classmethod
    def of_claim(cls, related: DataFrame, claim: DataFrame) -> RelatedLists:
        """Build the related lists for the claimed targets."""
        return cls(filter_related_by_claim(related, claim), related)

    def links(self, signals: Sequence[str]) -> DataFrame:
        """Unpivot to ``(signal, category_id, target_id, rank_no)`` rows, keeping duplicates."""
        stack_args = ", ".join(f"'{signal}', {signal}_category" for signal in signals)
        stack_expr = f"stack({len(signals)}, {stack_args}) AS (signal, category_id)"
        return self._rows.selectExpr(stack_expr, "target_id", "rank_no").dropna()

    def rank_masks(self, signals: Sequence[str], max_rank: int) -> DataFrame:
        """Return the distinct links with their ranks encoded as one bitmask column per signal.

        A link beyond ``max_rank`` sets no bit but is kept, since it still yields candidate pairs.
        """
        rank_bit = (
            f"if(rank_no BETWEEN 1 AND {max_rank:d}, shiftleft(1L, rank_no - 1), 0L)"
        )
        mask_aggs = (
            expr(f"bit_or(if(signal = '{name}', {rank_bit}, 0L)) AS {name}")
            for name in signals
        )
        return (
            self.links(signals)
            .groupBy("signal", "category_id", "target_id")
            .agg(*mask_aggs)
        )

    def only_related(self, rows: DataFrame, signal: str) -> DataFrame:
        """Filter rows to categories that appear in any related list for the signal."""
        categories = self._rows.selectExpr(f"{signal}_category AS category_id")
        return rows.join(categories, "category_id", "left_semi")


def count_events_by_category(
    events: Mapping[str, DataFrame], related_lists: RelatedLists
) -> DataFrame:
    """Count events in the related categories, returning ``(signal, user_id, category_id, n)``.

    When the lists are broadcast, Spark pushes the category filter below the aggregation.
    """
    return union_all(
        related_lists.only_related(
            rows.groupBy("user_id", "category_id").count(), signal
        ).selectExpr(f"'{signal}' AS signal", "user_id", "category_id", "count AS n")
        for signal, rows in events.items()
    )


def compute_cohort_activity(
    tables: Tables,
    settings: Settings,
    related_lists: RelatedLists,
    signals: Sequence[str] = MODEL_SIGNALS,
) -> DataFrame:
    """Return :func:`count_events_by_category` for eligible cohort events, partitioned by user."""
    events = {signal: EVENT_LOADERS[signal](tables, settings) for signal in signals}
    return filter_to_cohort(
        count_events_by_category(events, related_lists), tables["cohort_users"]
    )


def ranked_activity(
    activity: DataFrame,
    related_lists: RelatedLists,
    signals: Sequence[str] = MODEL_SIGNALS,
) -> DataFrame:
    """Join each activity row to every target and rank that lists its category."""
    ranked = activity.join(
        related_lists.links(signals).distinct(), ["signal", "category_id"]
    )
    return ranked.select(
        "signal", "user_id", "target_id", "rank_no", "category_id", "n"
    )


def get_count_column_names(
    max_rank: int, signals: Sequence[str] = MODEL_SIGNALS
) -> list[str]:
    """Return the count column names of :func:`rank_counts`, ordered by signal and then rank."""
    return [
        f"{signal}_{rank:02d}" for signal in signals for rank in range(1, max_rank + 1)
    ]


def rank_counts(
    ranked: DataFrame, max_rank: int, signals: Sequence[str] = MODEL_SIGNALS
) -> DataFrame:
    """Pivot to one row per user-target pair with a count column per signal and rank.

    When categories share a rank, the maximum count is used. A pair with activity only beyond
    ``max_rank`` gets all zeros.
    """
    offset_cases = " ".join(
        f"WHEN '{signal}' THEN {i * max_rank}" for i, signal in enumerate(signals)
    )
    within_rank_limit = col("rank_no").between(1, max_rank)
    pivot_index = when(
        within_rank_limit, expr(f"rank_no + CASE signal {offset_cases} END")
    )
    column_indices = {
        name: index
        for index, name in enumerate(get_count_column_names(max_rank, signals), 1)
    }
    return pivot_ranked(ranked, PAIR_KEY, pivot_index, "n", column_indices)
