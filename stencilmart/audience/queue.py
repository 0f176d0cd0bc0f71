"""Work queue operations: selecting pending target categories and updating their status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from stencilmart.functions.keys import parse_id
from stencilmart.operators.joins import broadcast_if_few_rows
from stencilmart.operators.mutations import update_where

PENDING, DONE, CLAIMED = 0, 1, 2


def is_leaf() -> Column:
    """Return a predicate matching queue or request rows that target a leaf category."""
    return expr("trim(attr_type) = 'leaf'")


def _is_claimable(statuses: Sequence[int]) -> Column:
    return is_leaf() & col("status").isin(*statuses)


def extract_leaf_targets(attributes: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` and ``target_id`` for queue or request leaf rows with a parseable ID."""
    target_id = parse_id("attr_value")
    return attributes.where(is_leaf() & target_id.isNotNull()).select(
        *keep_cols, target_id.alias("target_id")
    )


def get_claimable_targets(
    queue: DataFrame, statuses: Sequence[int] = (PENDING,)
) -> DataFrame:
    """Return the distinct claimable ``(batch_id, target_id)`` pairs with the given statuses."""
    return extract_leaf_targets(
        queue.where(col("status").isin(*statuses)), "batch_id"
    ).distinct()


def find_unparseable_leaves(
    queue: DataFrame, statuses: Sequence[int] = (PENDING,)
) -> DataFrame:
    """Return the distinct claimable leaf attributes that are not valid IDs and cannot be scored."""
    unparseable = queue.where(_is_claimable(statuses) & parse_id("attr_value").isNull())
    return unparseable.select("batch_id", "attr_type", "attr_value").distinct()


def mark_claimed(queue: DataFrame) -> DataFrame:
    """Return the queue with all pending leaf rows marked claimed, including unparseable ones."""
    return update_where(queue, _is_claimable([PENDING]), {"status": lit(CLAIMED)})


def mark_done(queue: DataFrame, claim: DataFrame) -> DataFrame:
    """Return the queue with all rows of claimed batches marked done. Null batch IDs never match."""
    batches = claim.selectExpr("batch_id", "true AS finished").distinct()
    flagged = queue.join(broadcast_if_few_rows(batches, claim), "batch_id", "left")
    return update_where(flagged, col("finished"), {"status": lit(DONE)}).select(
        *queue.columns
    )
