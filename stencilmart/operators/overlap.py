"""Exact pairwise intersection sizes for a moderate number of very large groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from stencilmart.session import pickle_module_by_value

pickle_module_by_value(__name__)

_GROUPS_PER_BLOCK = 1024


def _block_products(group_lists: pa.ListArray) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero upper-triangular entries of ``M.T @ M`` for the membership matrix ``M``.

    Blocks of members that span too many groups are halved recursively to bound the matrix size.
    """
    groups, col_indices = np.unique(
        group_lists.flatten().to_numpy(), return_inverse=True
    )
    if len(groups) > _GROUPS_PER_BLOCK and len(group_lists) > 1:
        yield from _block_products(group_lists[: len(group_lists) // 2])
        yield from _block_products(group_lists[len(group_lists) // 2 :])
        return
    matrix = np.zeros((len(group_lists), len(groups)))
    matrix[
        np.repeat(np.arange(len(group_lists)), group_lists.value_lengths().to_numpy()),
        col_indices,
    ] = 1
    product = np.triu(matrix.T @ matrix).astype(np.int64)
    a, b = np.nonzero(product)
    yield pa.record_batch(
        {"group_a": groups[a], "group_b": groups[b], "n": product[a, b]}
    )


def _count_intersections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _block_products(batch.column(0))


def count_shared_members(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Return ``(group_a, group_b, shared, size_a, size_b)`` for overlapping groups ``a < b``.

    Group ids must be integers. To avoid generating pairs per member, each block of thousands of
    members forms a matrix that is multiplied by its transpose. This gives a partial count per
    pair of groups, which Spark sums. The diagonal holds the group sizes.
    """
    non_null = memberships.select(col(group).cast("bigint"), member).dropna()
    group_lists = (
        non_null.groupBy(member)
        .agg(collect_set(group).alias("groups"))
        .select("groups")
    )
    partial_counts = group_lists.mapInArrow(
        _count_intersections, "group_a bigint, group_b bigint, n bigint"
    )
    pair_counts = partial_counts.groupBy("group_a", "group_b").agg(
        F.sum("n").alias("shared")
    )
    group_size = expr("max(if(group_a = group_b, shared, null))")
    with_sizes = pair_counts.withColumns(
        {
            f"size_{side}": group_size.over(Window.partitionBy(f"group_{side}"))
            for side in "ab"
        }
    )
    return with_sizes.where("group_a < group_b")
