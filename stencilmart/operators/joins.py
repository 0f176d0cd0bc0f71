"""Skew-resistant joins for tables with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from stencilmart.functions.keys import hash_shard
from stencilmart.session import target_task_count
from stencilmart.sources.folders import ScratchFolder

BROADCAST_ROWS = 1_000_000
"""Maximum row count for broadcasting a narrow table."""

MAX_BROADCAST_BYTES = 64 << 20
"""Maximum size in bytes for broadcasting a table with free-text columns."""

TILE_SIDE = 1024
"""Approximate number of rows from each side in one tile of a many-to-many join."""

_LOOKUP_BUCKETS = 4096
_HOT_BUCKET_FACTOR = 4
_SALTS_PER_TASK = 4
_ROWS_PER_SALT = 16


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether there are at most :data:`BROADCAST_ROWS` rows, ending the scan at the limit."""
    return not rows.select().offset(BROADCAST_ROWS).take(1)


def broadcast_if_few_rows(
    rows: DataFrame, bounded_by: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count is within the limit.

    If given, ``bounded_by`` is counted instead. It should be cheaper to count and must have at
    least as many rows.
    """
    return (
        broadcast(rows)
        if fits_broadcast(rows if bounded_by is None else bounded_by)
        else rows
    )


def broadcast_if_few_bytes(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame of any width if its estimated size is small enough."""
    [size_bytes] = rows.selectExpr("sum(octet_length(to_json(struct(*))) + 64)").first()
    return broadcast(rows) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else rows


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    condition = expr(
        " AND ".join(f"candidate.`{key}` <=> known.`{key}`" for key in keys)
    )
    return rows.alias("candidate").join(
        other.select(*keys).alias("known"), condition, how
    )


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is in ``other``, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other``, using null-safe equality."""
    return _filter_by_keys(rows, other, keys, "left_anti")


def check_no_key_conflicts(rows: DataFrame, keys: Sequence[str]) -> int:
    """Return the distinct key count, failing eagerly if rows with the same key differ.

    Rows with a null in their key are ignored. The rest are compared by a 64-bit fingerprint to
    avoid shuffling their values.
    """
    value_cols = [f"`{column}`" for column in rows.columns if column not in keys]
    fingerprint = f"xxhash64(0{''.join(f', isnull({column}), {column}' for column in value_cols)})"
    by_key = rows.dropna(subset=list(keys)).groupBy(*keys)
    compared = by_key.agg(expr(f"min({fingerprint}) = max({fingerprint}) AS _agree"))
    message = concat(lit("conflicting rows for "), to_json(struct(*keys)))
    return compared.where(assert_true("_agree", message).isNull()).count()


def _explode_salts(salt_count_col: str) -> Column:
    return expr(f"explode(sequence(0, coalesce({salt_count_col}, 1) - 1))")


def _assign_salt(salt_count_col: str, *hash_cols: Column | str) -> Column:
    return pmod(F.hash(*hash_cols), coalesce(salt_count_col, lit(1)))


def join_group_summaries(
    rows: DataFrame, summaries: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join each row to its group's summary, salting the largest groups to handle skew.

    ``summaries`` has one row per key, with the group's row count in ``size``, and is read twice.
    The largest groups (a few per task) are salted, and only their keys are broadcast. This
    guarantees that every other group is smaller than one task's share of the rows.
    """
    max_salts = _SALTS_PER_TASK * target_task_count(rows.sparkSession)
    largest_groups = summaries.orderBy(desc("size"), key).limit(max_salts)
    salt_count_expr = (
        f"int(least(ceil(size / {_ROWS_PER_SALT}), {max_salts})) AS _slices"
    )
    salt_counts = broadcast(largest_groups.selectExpr(key, salt_count_expr))
    salt = _assign_salt("_slices", *rows.columns).alias("_slice")
    salted = rows.join(salt_counts, key, "left").select(*rows.columns, salt)
    replicated = summaries.join(salt_counts, key, "left")
    replicated = replicated.select(
        *summaries.columns, _explode_salts("_slices").alias("_slice")
    )
    return salted.join(replicated, [key, "_slice"], how).drop("_slice")


def _find_hot_buckets(rows: DataFrame) -> DataFrame:
    """Return the hash buckets several times larger than average, with a salt count for each.

    The result has at most ``_LOOKUP_BUCKETS`` rows, regardless of input size.
    """
    sizes = rows.groupBy("_slot").count()
    summary = sizes.agg(
        F.sum("count").alias("total"), collect_list(struct("*")).alias("slots")
    )
    salt_count_expr = f"int(ceil(count * {_LOOKUP_BUCKETS // _HOT_BUCKET_FACTOR} / (total + {_LOOKUP_BUCKETS})))"
    buckets = summary.selectExpr("total", "inline(slots)")
    return broadcast(
        buckets.selectExpr("_slot", f"{salt_count_expr} AS _slices").where(
            "_slices > 1"
        )
    )


def lookup_join(
    facts: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    checked: bool = False,
) -> DataFrame:
    """Join ``facts`` many-to-one to the narrow lookup table ``source``. Both may be very large.

    Source rows are deduplicated and null keys never match. Conflicting source rows raise an error
    even if no fact uses their key; set ``checked`` if conflicts are impossible. ``how`` is
    ``"inner"`` or ``"left"``. If either side has few enough rows to broadcast, the other is not
    shuffled. Both inputs are read more than once, so pass plain scans.
    """
    keys = list(keys)
    is_small_source = (
        fits_broadcast(source)
        if checked
        else check_no_key_conflicts(source, keys) <= BROADCAST_ROWS
    )
    source = source.dropna(subset=keys)
    if not is_small_source:
        if not fits_broadcast(facts):
            return _salted_lookup(facts, source.distinct(), keys, how)
        source = source.join(broadcast(facts.select(*keys)), keys, "left_semi")
    return facts.join(broadcast(source.distinct()), keys, how)


def flag_matched(
    rows: DataFrame, source: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column marking rows whose key is in ``source``. Both sides may be skewed."""
    source_keys = source.select(*keys).distinct().withColumn(flag_col, lit(True))
    if fits_broadcast(source):
        flagged = rows.join(broadcast(source_keys), list(keys), "left")
    else:
        flagged = lookup_join(rows, source_keys, keys, "left", checked=True)
    return flagged.withColumn(flag_col, col(flag_col).isNotNull())


def find_unmatched(
    rows: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is null or missing from ``source``."""
    return (
        flag_matched(rows, source, keys, "_known")
        .where("NOT _known")
        .select(*rows.columns)
    )


def _salted_lookup(
    facts: DataFrame, source: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their fact rows across tasks.

    Skew is detected by counting facts per hash bucket, which shuffles very little data. Facts in
    hot buckets are salted, and only those buckets' source rows are replicated. The source has one
    row per key, so replication is bounded by its key count times the salt count.
    """
    cast_keys = (col(key).try_cast(facts.schema[key].dataType) for key in keys)
    bucket = hash_shard(_LOOKUP_BUCKETS, *cast_keys)
    bucketed = facts.withColumn("_slot", bucket)
    hot_buckets = _find_hot_buckets(bucketed)
    salt = _assign_salt("_slices", spark_partition_id(), *facts.columns)
    salted = bucketed.join(hot_buckets, "_slot", "left").select(
        *facts.columns, salt.alias("_slice")
    )
    replicated = source.withColumn("_slot", bucket).join(hot_buckets, "_slot", "left")
    replicated = replicated.select(
        *source.columns, _explode_salts("_slices").alias("_slice")
    )
    return salted.join(replicated, [*keys, "_slice"], how).drop("_slice")


def _compute_tile_grid(
    left: DataFrame, right: DataFrame, key: Column
) -> DataFrame | None:
    """Return salt counts ``_across`` and ``_down`` per hot key, or None if no key is hot."""
    tagged_keys = left.select(key, lit(True).alias("on_left")).union(
        right.select(key, lit(False))
    )
    grid = tagged_keys.groupBy("_key").agg(
        expr(f"greatest(int(ceil(count_if(on_left) / {TILE_SIDE})), 1) AS _across"),
        expr(f"greatest(int(ceil(count_if(NOT on_left) / {TILE_SIDE})), 1) AS _down"),
    )
    hot_keys = grid.where("_across > 1 OR _down > 1")
    if hot_keys.isEmpty():
        return None
    return broadcast_if_few_rows(
        ScratchFolder(left.sparkSession, "tile_grid").store(hot_keys)
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_id: Sequence[Column | str],
    right_id: Sequence[Column | str],
    unpacked: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join that distributes its *output* evenly across tasks.

    A key with many rows on both sides is small on disk but huge once joined, so skew handling
    based on input bytes would miss it. Rows are therefore counted per key first. Hot keys are
    salted by ``left_id`` and ``right_id``, and each pair of left and right salts forms one tile.
    If each right row packs many rows of ``unpacked``, those are counted instead. The join keys
    must have the same types on both sides.
    """
    key_hash = xxhash64(*keys).alias("_key")
    grid = _compute_tile_grid(left, right if unpacked is None else unpacked, key_hash)
    join_keys = list(keys)
    if grid is not None:

        def assign_tiles(df: DataFrame, x: Column, y: Column) -> DataFrame:
            with_grid = df.select("*", key_hash).join(grid, "_key", "left")
            return with_grid.select(*df.columns, x.alias("_x"), y.alias("_y"))

        left = assign_tiles(
            left, _assign_salt("_across", *left_id), _explode_salts("_down")
        )
        right = assign_tiles(
            right, _explode_salts("_across"), _assign_salt("_down", *right_id)
        )
        join_keys += ["_x", "_y"]
    num_tasks = target_task_count(left.sparkSession)
    left = left.repartition(num_tasks, *join_keys)
    right = right.repartition(num_tasks, *join_keys)
    return left.join(right.hint("merge"), join_keys).drop("_x", "_y")
