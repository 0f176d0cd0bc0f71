"""Column expressions for parsing ids and assigning keys to shards."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    from_json,
    get,
    lit,
    pmod,
    regexp_extract,
    when,
    xxhash64,
)


def parse_id(text: Column | str) -> Column:
    """Parse 1 to 18 ASCII digits, optionally space-padded, as a bigint; return null otherwise."""
    return regexp_extract(text, r"\A *([0-9]{1,18}) *\z", 1).try_cast("bigint")


def key_shard(key: Column | str, num_shards: int) -> Column:
    """Return an integer key modulo ``num_shards``, which is non-negative even for negative keys."""
    return pmod(key, lit(num_shards)).cast("int")


def hash_shard(num_shards: int, *keys: Column | str) -> Column:
    """Hash keys to a deterministic shard in ``[0, num_shards)``, uniform for any key pattern."""
    return key_shard(xxhash64(*keys), num_shards)


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Build a single array constant, which is much faster to plan than one literal per element."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def range_shard(key: Column, bounds: Sequence[object], key_type: str) -> Column:
    """Count the sorted ``bounds`` less than or equal to ``key``, using binary search."""
    bounds_array = constant_array(bounds, key_type)
    steps = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance(offset: Column, step: Column) -> Column:
        return when(
            get(bounds_array, offset + step - 1) <= key, offset + step
        ).otherwise(offset)

    return aggregate(steps, lit(0), advance)
