"""Mergeable sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

_LOG2_REGISTERS = 14


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate ids or strings into a HyperLogLog sketch with a standard error under 1%."""
    return hll_sketch_agg(column, _LOG2_REGISTERS)


def merged_estimate(sketches: Column | str) -> Column:
    """Merge sketches and estimate the distinct count of their union, or 0 if there are none."""
    return coalesce(hll_sketch_estimate(hll_union_agg(sketches, True)), lit(0))
