"""``UPDATE``, ``DELETE`` and ``MERGE`` for Parquet tables.

The update functions return a table's new contents, to be written with ``Table.replace``. Functions
that take a :class:`Table` write the change themselves and rewrite only the affected partitions.
They read the changes several times, so pass a materialised DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from stencilmart.operators import joins
from stencilmart.sources.tables import Table, rebalance_by_partition

LAST_INCREMENT = "last_increment"


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Set columns where ``condition`` is true, evaluating all assignments on the original row."""
    missing_cols = set(assignments) - set(df.columns)
    if missing_cols:
        raise ValueError(f"cannot update missing columns: {sorted(missing_cols)}")
    return df.withColumns(
        {
            name: when(condition, expr).otherwise(col(name))
            for name, expr in assignments.items()
        }
    )


def update_from(df: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update rows matched by key with the source's non-key columns, including null values.

    Unmatched rows and the row count are unchanged. Raises if source rows conflict on any key.
    """
    update_cols = [column for column in source.columns if column not in keys]
    renamed = source.withColumnsRenamed(
        {column: f"_new_{column}" for column in update_cols}
    )
    joined = joins.lookup_join(
        df, renamed.withColumn("_matched", lit(True)), keys, "left"
    )
    assignments = {column: col(f"_new_{column}") for column in update_cols}
    return update_where(joined, col("_matched"), assignments).select(*df.columns)


def merge(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    spares_others: bool = False,
) -> None:
    """Replace existing rows whose key is in ``changes`` with ``merge_fn(matched_rows)``.

    Key matching is null-safe. ``changes`` must include the table's partition columns, which must
    be determined by the key. For a small change set, unmatched rows in the affected partitions
    are copied without a shuffle. Set ``spares_others`` if ``merge_fn`` preserves unmatched rows:
    for a large change set it then receives whole partitions, which avoids a join.
    """
    partition_cols = table.partition_columns
    counts = changes.groupBy(*partition_cols).count().collect()
    affected_partitions = [row[:-1] for row in counts]
    num_changes = sum(row["count"] for row in counts)
    if num_changes == 0:
        return
    can_broadcast = num_changes <= joins.BROADCAST_ROWS
    existing = (
        table.read_partitions(affected_partitions) if partition_cols else table.read()
    )
    if spares_others and not can_broadcast:
        merged = merge_fn(existing)
    else:
        source = broadcast(changes) if can_broadcast else changes
        updated = merge_fn(joins.null_safe_semi_join(existing, source, keys))
        unmatched = joins.null_safe_anti_join(existing, source, keys)
        merged = unmatched.unionByName(
            rebalance_by_partition(updated, partition_cols)
            if can_broadcast
            else updated
        )
    if partition_cols:
        table.replace_partitions(
            merged, also=affected_partitions, arranged=can_broadcast
        )
    else:
        table.replace(merged)


def upsert(table: Table, changes: DataFrame, keys: Sequence[str]) -> None:
    """Insert ``changes``, replacing all existing rows with the same key. Idempotent."""
    merge(table, changes, keys, lambda _matched: changes)


def delete_matching(table: Table, source: DataFrame, keys: Sequence[str]) -> None:
    """Delete the rows whose key is in ``source``. Keys containing a null never match."""
    merge(
        table, source.dropna(subset=list(keys)), keys, lambda matched: matched.limit(0)
    )


def accumulate(
    table: Table,
    changes: DataFrame,
    increment: int,
    sums: Sequence[str],
    maxima: Sequence[str] = (),
) -> None:
    """Merge a numbered increment into the stored aggregates exactly once, even when retried.

    Columns of ``changes`` other than ``sums`` and ``maxima`` form the key. The table must be
    partitioned and have an extra ``last_increment`` column, which lets a retry after a failure
    identify rows already updated. Each increment must finish before the next, higher one starts.
    """
    keys = [column for column in changes.columns if column not in (*sums, *maxima)]
    is_applied = col(LAST_INCREMENT) == increment
    aggs = [
        *(
            coalesce(F.max(when(is_applied, col(name))), F.sum(name)).alias(name)
            for name in sums
        ),
        *(F.max(name).alias(name) for name in maxima),
        F.max(coalesce(LAST_INCREMENT, lit(increment))).alias(LAST_INCREMENT),
    ]

    def apply_increment(matched: DataFrame) -> DataFrame:
        return (
            matched.unionByName(changes, allowMissingColumns=True)
            .groupBy(*keys)
            .agg(*aggs)
        )

    if not table.partitions():
        table.replace_partitions(changes.withColumn(LAST_INCREMENT, lit(increment)))
    else:
        merge(table, changes, keys, apply_increment, spares_others=True)
