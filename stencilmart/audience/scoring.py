"""Score users for target categories and build audiences from the scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stencilmart.audience import signals
from stencilmart.audience.queue import get_claimable_targets, extract_leaf_targets
from stencilmart.audience.settings import TOP_RANKS, Model, Settings
from stencilmart.audience.signals import MODEL_SIGNALS, PAIR_KEY, RelatedLists
from stencilmart.functions.scoring import (
    any_positive,
    count_positive,
    linear_score,
    logistic,
)
from stencilmart.operators.joins import broadcast_if_few_rows
from stencilmart.sources.dataset import Tables, with_tables

AUDIENCE_SCHEMA = "batch_id bigint, user_id bigint, prob_score double"
AUDIENCE_COLUMNS = ["batch_id", "user_id", "prob_score"]


def build_mask_feature_exprs(mask_cols: Mapping[str, str]) -> dict[str, str]:
    """Build a SQL expression per feature from each signal's active-rank bitmask column."""
    top_ranks_mask = 2**TOP_RANKS - 1
    counts = {
        f"{signal}_ranks": f"bit_count({mask})" for signal, mask in mask_cols.items()
    }
    flags = {
        f"{signal}_top5": f"int(({mask} & {top_ranks_mask}) != 0)"
        for signal, mask in mask_cols.items()
    }
    return counts | flags


def compute_rank_features(
    activity: DataFrame,
    related_lists: RelatedLists,
    max_rank: int,
    signal_names: Sequence[str] = MODEL_SIGNALS,
) -> DataFrame:
    """Compute each signal's active-rank count and top-rank flag per user-target pair.

    A pair's distinct ranks are the bitwise OR of its categories' bitmasks, which avoids a wide
    pivot and a distinct count.
    """
    joined = activity.join(
        related_lists.rank_masks(signal_names, max_rank), ["signal", "category_id"]
    )
    mask_aggs = (expr(f"bit_or({signal}) AS {signal}") for signal in signal_names)
    pairs = joined.groupBy(*PAIR_KEY).agg(*mask_aggs)
    feature_exprs = build_mask_feature_exprs(
        {signal: signal for signal in signal_names}
    )
    return pairs.selectExpr(
        *PAIR_KEY, *(f"{sql} AS {name}" for name, sql in feature_exprs.items())
    )


def compute_features_from_counts(counts: DataFrame, max_rank: int) -> DataFrame:
    """Compute the same features as :func:`compute_rank_features` from stored per-rank counts."""

    def get_count_cols(signal: str, rank_limit: int) -> list[str]:
        return signals.get_count_column_names(min(rank_limit, max_rank), [signal])

    return counts.select(
        *PAIR_KEY,
        *(
            count_positive(get_count_cols(s, max_rank)).alias(f"{s}_ranks")
            for s in MODEL_SIGNALS
        ),
        *(
            any_positive(get_count_cols(s, TOP_RANKS)).alias(f"{s}_top5")
            for s in MODEL_SIGNALS
        ),
    )


def apply_model(features: DataFrame, model: Model) -> DataFrame:
    """Add the linear score ``z`` and the purchase probability ``prob_score``."""
    z = col("z")
    scored = features.withColumn("z", linear_score(model.weights, model.intercept))
    return scored.withColumns({"z": z.cast("decimal(18,5)"), "prob_score": logistic(z)})


def flag_purchases(pairs: DataFrame, purchases: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether the user has a purchase in the target category.

    ``purchases`` must be limited to a known list of categories to bound the size of the set
    collected per user. The join key is then ``user_id`` alone, so pairs already partitioned by
    user are not shuffled.
    """
    purchased_categories = purchases.groupBy("user_id").agg(
        expr("collect_set(category_id) AS basket")
    )
    flag_expr = f"array_contains(basket, target_id) IS TRUE AS {flag_col}"
    return pairs.join(purchased_categories, "user_id", "left").selectExpr(
        "* EXCEPT (basket)", flag_expr
    )


def filter_requested_purchases(purchases: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter purchases to categories requested by a campaign; only these trigger suppression."""
    requested = extract_leaf_targets(requests).withColumnRenamed(
        "target_id", "category_id"
    )
    return purchases.join(
        broadcast_if_few_rows(requested, requests), "category_id", "left_semi"
    )


def get_best_score_per_batch(batch_scores: DataFrame) -> DataFrame:
    """Return each user's highest ``prob_score`` in each batch."""
    return batch_scores.groupBy("batch_id", "user_id").agg(
        expr("max(prob_score) AS prob_score")
    )


@dataclass(frozen=True)
class Scoring:
    """A read-only scoring run whose stages are exposed as lazy DataFrames.

    ``claim`` holds the ``(batch_id, target_id)`` pairs to score. ``claim_bound`` is an optional
    table that is cheaper to count and gives an upper bound on the claim's row count.
    """

    tables: Tables
    settings: Settings
    claim: DataFrame
    lists: RelatedLists
    claim_bound: DataFrame | None = None

    @classmethod
    def of_pending(cls, tables: Tables, settings: Settings) -> Scoring:
        """Create a run for pending targets in ``tables["work_queue"]`` without claiming them."""
        return cls.of_claim(
            tables, settings, get_claimable_targets(tables["work_queue"])
        )

    @classmethod
    def of_claim(cls, tables: Tables, settings: Settings, claim: DataFrame) -> Scoring:
        """Create a run for the given distinct ``(batch_id, target_id)`` pairs from the queue."""
        related_lists = RelatedLists.of_claim(tables["related_categories"], claim)
        return cls(
            tables, settings, claim, related_lists, claim_bound=tables["work_queue"]
        )

    def with_tables(self, **replacements: DataFrame) -> Scoring:
        """Return a copy of the run with the given event log or cohort tables replaced."""
        return replace(self, tables=with_tables(self.tables, **replacements))

    def batches(self) -> DataFrame:
        """Return the claimed ``(batch_id, target_id)`` pairs, with a broadcast hint if small."""
        return broadcast_if_few_rows(self.claim, self.claim_bound)

    def activity(self, signal_names: Sequence[str] = MODEL_SIGNALS) -> DataFrame:
        """Return each cohort user's event counts per signal and related category."""
        return signals.compute_cohort_activity(
            self.tables, self.settings, self.lists, signal_names
        )

    def ranked_activity(self, signal_names: Sequence[str] = MODEL_SIGNALS) -> DataFrame:
        """Join :meth:`activity` to every target and rank that lists its category."""
        return signals.ranked_activity(
            self.activity(signal_names), self.lists, signal_names
        )

    def candidates(self) -> DataFrame:
        """Return the distinct ``(user_id, target_id)`` pairs with any activity."""
        links = self.lists.links(MODEL_SIGNALS).drop("rank_no").distinct()
        joined = self.activity().join(links, ["signal", "category_id"])
        return joined.select(*PAIR_KEY).distinct()

    def rank_counts(self, activity: DataFrame | None = None) -> DataFrame:
        """Count each candidate's events by signal and rank, from logs or stored ``activity``."""
        activity = self.activity() if activity is None else activity
        ranked = signals.ranked_activity(activity, self.lists)
        return signals.rank_counts(ranked, self.settings.max_rank)

    def scores(self, activity: DataFrame | None = None) -> DataFrame:
        """Compute each candidate's features and score, from logs or stored ``activity``."""
        activity = self.activity() if activity is None else activity
        features = compute_rank_features(activity, self.lists, self.settings.max_rank)
        return apply_model(features, self.settings.model)

    def suppressing_purchases(self) -> DataFrame:
        """Return the recent purchases that exclude the buyer from that category's audience."""
        recent_purchases = signals.get_eligible_purchases(self.tables, self.settings)
        return filter_requested_purchases(
            recent_purchases, self.tables["campaign_requests"]
        )

    def eligible_scores(
        self, activity: DataFrame | None = None, purchases: DataFrame | None = None
    ) -> DataFrame:
        """Return :meth:`scores` excluding recent buyers in the log or in stored ``purchases``."""
        purchases = self.suppressing_purchases() if purchases is None else purchases
        flagged = flag_purchases(self.scores(activity), purchases, "bought")
        return flagged.where("NOT bought").drop("bought")

    def audience(
        self, activity: DataFrame | None = None, purchases: DataFrame | None = None
    ) -> DataFrame:
        """Return the max ``prob_score`` in :meth:`eligible_scores` per ``(batch_id, user_id)``."""
        batch_scores = self.eligible_scores(activity, purchases).join(
            self.batches(), "target_id"
        )
        return get_best_score_per_batch(batch_scores)
