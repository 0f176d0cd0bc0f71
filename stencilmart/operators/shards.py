"""Tables hash-partitioned on one key, so that an update rewrites only the affected shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stencilmart.functions.keys import key_shard
from stencilmart.sources.tables import Table

_SHARDING_PROPERTY = "sharding"


def ensure_sharded(table: Table, schema: str, key: str, num_shards: int = 8) -> Table:
    """Create an empty table partitioned by ``shard`` if it does not exist.

    The key and shard count are stored as a table property, and later calls do not change them.
    The shard count does not limit parallelism: a large shard is written and read by many tasks.
    """
    table.ensure(f"{schema}, shard int", ["shard"])
    if _SHARDING_PROPERTY not in table.properties():
        table.set_property(_SHARDING_PROPERTY, f"{key}/{num_shards}")
    return table


def with_shard(df: DataFrame, table: Table) -> DataFrame:
    """Add a ``shard`` column based on the table's shard key and shard count.

    Uses the same hash as Spark's shuffle, so when the input is partitioned by the key, each
    partition maps to only a few shards.
    """
    key, num_shards = table.properties()[_SHARDING_PROPERTY].split("/")
    return df.withColumn("shard", key_shard(F.hash(key), int(num_shards)))
