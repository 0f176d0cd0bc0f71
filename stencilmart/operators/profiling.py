"""Column profiling, either exact or estimated from fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from stencilmart.functions.sketches import distinct_sketch, merged_estimate

_SKETCH_MERGE_GROUPS = 256
_COUNTERS_PER_REPORTED_VALUE = 32


def _sketch_merge_group() -> Column:
    """Return a group id for a two-stage merge, limiting the sketches sent to the final task."""
    return expr(f"spark_partition_id() % {_SKETCH_MERGE_GROUPS}")


def _unpivot_stats(
    totals: DataFrame, columns: Sequence[str], stats_template: str
) -> DataFrame:
    """Unpivot statistics to one row per column; ``{0}`` in the template is the column name."""
    structs = (
        f"struct('{name}' AS column_name, {stats_template.format(name)})"
        for name in columns
    )
    return totals.selectExpr(f"array({', '.join(structs)}) AS profile").selectExpr(
        "inline(profile)"
    )


def exact_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's row, null and distinct counts, plus its min and max as strings.

    The statistics are derived from per-column value counts computed in a single scan.
    """
    grouping_flags = (
        expr(f"grouping(`{name}`) = 0 AS `_of_{name}`") for name in columns
    )
    grouped = df.groupingSets([[name] for name in columns], *columns)
    stats_template = """coalesce(sum(if(`_of_{0}`, _rows, 0)), 0) AS row_count,
        coalesce(sum(if(`_of_{0}` AND `{0}` IS NULL, _rows, 0)), 0) AS null_count,
        count(`{0}`) AS distinct_count,
        string(min(`{0}`)) AS min_value, string(max(`{0}`)) AS max_value"""
    return _unpivot_stats(
        grouped.agg(expr("count(*) AS _rows"), *grouping_flags), columns, stats_template
    )


def estimated_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact row and null counts and a ``distinct_estimate`` for each id column.

    Column values are never shuffled.
    """
    partials = (
        df.withColumn("_lane", _sketch_merge_group())
        .groupBy("_lane")
        .agg(
            count("*").alias("rows"),
            *(count(name).alias(f"{name}_filled") for name in columns),
            *(distinct_sketch(name).alias(name) for name in columns),
        )
    )
    totals = partials.agg(
        *(
            F.sum(name).alias(name)
            for name in ["rows", *(f"{name}_filled" for name in columns)]
        ),
        *(merged_estimate(name).alias(name) for name in columns),
    )
    stats_template = "rows AS row_count, rows - `{0}_filled` AS null_count, `{0}` AS distinct_estimate"
    return _unpivot_stats(totals.fillna(0), columns, stats_template)


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return ``(column_name, key_value, row_estimate, share)`` for frequent non-null values.

    The columns must have the same type. Values in at least ``min_share`` of the rows are always
    reported, and values under half that threshold never are. The estimation error is less than a
    tenth of ``min_share``. Runs in a single scan and shuffles only sketches.
    """
    cutoff = 0.75 * min_share
    top_k = math.ceil(1 / cutoff) + 1
    num_counters = _COUNTERS_PER_REPORTED_VALUE * top_k
    sketches = (
        expr(f"approx_top_k_accumulate(`{c}`, {num_counters}) AS `{c}`")
        for c in columns
    )
    partials = df.withColumn("_lane", _sketch_merge_group()).groupBy("_lane")
    partials = partials.agg(expr("count(*) AS rows"), *sketches)
    partials = partials.unpivot("rows", list(columns), "column_name", "sketch")
    merged = partials.groupBy("column_name").agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        expr("sum(rows) AS rows"),
    )
    top_values = merged.selectExpr(
        "*", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    frequent = top_values.where(f"item IS NOT NULL AND count >= {cutoff!r}D * rows")
    return frequent.selectExpr(
        "column_name",
        "item AS key_value",
        "count AS row_estimate",
        "count / rows AS share",
    )
