"""Conversion labels for scored user-target pairs, based on purchases made after a run."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if

from stencilmart.audience.scoring import Scoring, flag_purchases
from stencilmart.audience.settings import Settings
from stencilmart.audience.signals import get_eligible_purchases
from stencilmart.sources.dataset import Tables

OUTCOME_DAYS = 7


def get_outcome_purchases(
    tables: Tables, settings: Settings, days: int = OUTCOME_DAYS
) -> DataFrame:
    """Return purchases on the run's sites in the ``days``-day window starting on the run date."""
    window_end = settings.run_date + timedelta(days=days)
    return get_eligible_purchases(
        tables, replace(settings, run_date=window_end, purchase_days=days)
    )


def with_conversion_label(
    pairs: DataFrame, scoring: Scoring, days: int = OUTCOME_DAYS
) -> DataFrame:
    """Add ``converted``: whether the user bought in the target category in the outcome window."""
    purchases = get_outcome_purchases(scoring.tables, scoring.settings, days)
    targets = scoring.batches().selectExpr("target_id AS category_id")
    return flag_purchases(
        pairs, purchases.join(targets, "category_id", "left_semi"), "converted"
    )


def count_conversions(outcomes: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the total ``pairs`` and the ``converted`` pairs per key."""
    return outcomes.groupBy(*keys).agg(
        count("*").alias("pairs"), count_if("converted").alias("converted")
    )
