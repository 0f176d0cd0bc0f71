"""Ranking within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, spark_partition_id


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1 in ``place``.

    The top rows are selected per input partition before the final ranking, so no task sorts a
    whole group. ``order_by`` should break all ties.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("place", rank).where(col("place") <= limit)

    with_partition_id = df.withColumn("_slice", spark_partition_id())
    return take_top_n(
        take_top_n(with_partition_id, *keys, "_slice").drop("_slice"), *keys
    )
