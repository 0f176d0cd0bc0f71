"""Tables bucketed on a shared key, for repeated aggregations and joins without a shuffle.

Plain bucketing would put all rows of a hot key in one bucket, and therefore in one task. Here,
null keys and keys that are hot in any of the tables go to a separate partition that is written
and read by many tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from stencilmart.functions.keys import key_shard
from stencilmart.operators.profiling import frequent_values
from stencilmart.operators.relational import union_all
from stencilmart.sources.tables import Table

# One task sorts a whole bucket in memory, using about 100 bytes per row for a narrow log table.
_ROWS_PER_BUCKET = 1_000_000
_MAX_BUCKETS = 100_000
_MIN_HOT_KEY_SHARE = 1e-4


def choose_bucket_count(df: DataFrame, *other_dfs: DataFrame) -> int:
    """Choose enough buckets to use all cores and let one task sort a bucket of the largest input."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    max_rows = max(input_df.count() for input_df in (df, *other_dfs))
    return min(max(math.ceil(max_rows / _ROWS_PER_BUCKET), num_cores), _MAX_BUCKETS)


def _salts_per_hot_key(df: DataFrame, key: str, buckets: int) -> dict[int, int]:
    """Map each key that fills at least half a bucket to the number of buckets it would fill."""
    hot_keys = frequent_values(df, [key], max(0.5 / buckets, _MIN_HOT_KEY_SHARE))
    return {row.key_value: math.ceil(row.share * buckets) for row in hot_keys.collect()}


def write_bucketed_tables(
    dfs_by_table: Mapping[Table, DataFrame], key: str, buckets: int
) -> None:
    """Create tables bucketed identically on a ``bigint`` key, with an added ``hot_key`` column.

    One task writes each bucket's regular keys. Hot keys are salted across a number of tasks
    proportional to their size.
    """
    salt_counts: Counter[int] = Counter()
    for df in dfs_by_table.values():
        salt_counts |= Counter(_salts_per_hot_key(df, key, buckets))
    is_hot = col(key).isNull() | col(key).isin(list(salt_counts))
    entries = ", ".join(
        f"{value}L, {count}" for value, count in salt_counts.most_common()
    )
    num_salts = expr(
        f"coalesce(CAST(map({entries}) AS map<bigint, int>)[`{key}`], {buckets})"
    )
    for table, df in dfs_by_table.items():
        salt = pmod(xxhash64(spark_partition_id(), *df.columns), num_salts)
        task_id = key_shard(F.hash(key) + when(is_hot, salt).otherwise(0), buckets)
        repartitioned = (
            df.withColumn("_task", task_id)
            .repartitionById(buckets, "_task")
            .drop("_task")
        )
        table.create_keyed(
            repartitioned.withColumn("hot_key", is_hot), key, buckets, ["hot_key"]
        )


def join_bucketed_aggregates(
    aggs_by_table: Mapping[Table, Sequence[Column]], key: str
) -> DataFrame:
    """Aggregate the tables from one :func:`write_bucketed_tables` call by key and inner-join them.

    Regular keys are aggregated and joined per bucket. The few hot keys use map-side aggregation,
    so only one row per task and hot key is shuffled.
    """

    def aggregate_regular_keys(table: Table) -> DataFrame:
        return table.read().where("NOT hot_key").groupBy(key).agg(*aggs_by_table[table])

    def aggregate_hot_keys(table: Table) -> DataFrame:
        # Wrap the key in a struct so Spark reads by file split instead of by bucket.
        groups = table.read().where("hot_key").groupBy(struct(key).alias("_key"))
        return groups.agg(*aggs_by_table[table]).select("_key.*", "*").drop("_key")

    return union_all(
        reduce(lambda left, right: left.join(right, key), map(aggregate, aggs_by_table))
        for aggregate in (aggregate_regular_keys, aggregate_hot_keys)
    )
