"""Interleave sources to target weights using proportionate-fair scheduling in pure Spark SQL.

Block ``k`` (zero-based) of a source with share ``w`` has release slot ``floor(k / w)`` and deadline
``ceil((k + 1) / w)``. Each slot is assigned the released block with the earliest deadline, which
keeps every source less than one block from its target share at every point in the mix. With
integer weights the schedule is periodic, and the period is the sum of the weights. Only one period
is built, and each block's slot is derived from it arithmetically, avoiding a global sort.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping
from statistics import median

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from stencilmart.llm.fair_slots import fair_slots, mul_div_sql
from stencilmart.operators.joins import broadcast_if_few_rows
from stencilmart.session import target_task_count
from stencilmart.sources.dataset import create_local_df
from stencilmart.sources.folders import ScratchFolder

# Periods up to this length (e.g. percentages) are cheaper to build on the driver than in Spark.
_SHORT_PERIOD_LENGTH = 1_000

_RANGES_PER_TASK = 8
_SCHEDULE_COLUMNS = (
    "target_weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mix",
)


def iter_period_schedule(weights: Mapping[str, int]) -> Iterator[tuple[str, int, int]]:
    """Yield ``(source, block, slot)`` for each slot of one period, breaking ties by source name."""
    period = sum(weights.values())
    pending = sorted((0, source, 0) for source in weights)
    released = []
    for slot in range(period):
        while pending and pending[0][0] <= slot:
            _, source, block = heapq.heappop(pending)
            deadline = -(-(block + 1) * period // weights[source])
            heapq.heappush(released, (deadline, source, block))
        _, source, block = heapq.heappop(released)
        heapq.heappush(
            pending, ((block + 1) * period // weights[source], source, block + 1)
        )
        yield source, block, slot


def compute_median_capped_weights(docs: DataFrame) -> dict[str, int]:
    """Compute weights that cap each source's text volume at the median across sources.

    Smaller sources are used in full and larger ones are downsampled, so that none dominates.
    Each weight is the exact number of documents the source should contribute, and is at least 1.
    """
    total_bytes = F.sum(coalesce(octet_length("text"), lit(0)) + 1)
    stats_df = (
        docs.where("source IS NOT NULL")
        .groupBy("source")
        .agg(F.count("*"), total_bytes)
    )
    stats = stats_df.collect()
    median_size = median([size for _, _, size in stats] or [0])
    return {
        source: math.ceil(count * min(median_size / size, 1))
        for source, count, size in stats
    }


def _reduce_weights(weights: Mapping[str, int]) -> dict[str, int]:
    if not all(isinstance(weight, int) and weight >= 0 for weight in weights.values()):
        raise ValueError(
            "weights must be whole numbers, such as percentages, and not negative"
        )
    divisor = math.gcd(*weights.values())
    return {source: weight // divisor for source, weight in weights.items() if weight}


def _build_period_schedule(
    spark: SparkSession, weights: Mapping[str, int], block_counts: Mapping[str, int]
) -> DataFrame:
    """Build one period's schedule, or a prefix covering each source's block count plus one."""
    period = sum(weights.values())
    if period <= _SHORT_PERIOD_LENGTH:
        schedule = list(iter_period_schedule(weights))
        return broadcast(
            create_local_df(
                spark, schedule, "source string, turn bigint, offset bigint"
            )
        )
    required_slots = max(
        -(-(block_counts[source] + 1) * period // weight)
        for source, weight in weights.items()
    )
    schedule = fair_slots(spark, weights, min(period, required_slots))
    return broadcast_if_few_rows(
        ScratchFolder(spark, "mix_turns").store_narrow(schedule)
    )


def _rank_within_source(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rank each source's rows from 0 by ``draw``; return the ranked rows and per-range counts.

    Each source is split into many ranges of ``draw``, which are counted first and then ranked in
    parallel, so no task sorts more than a small fraction of even the largest source.
    """
    range_bits = (_RANGES_PER_TASK * target_task_count(df.sparkSession)).bit_length()
    df = df.withColumn("range", shiftright("draw", 64 - range_bits))
    source_window = Window.partitionBy("source").orderBy("range")
    counts = df.where("source IS NOT NULL").groupBy("source", "range").count()
    counts = counts.withColumn(
        "before", F.sum("count").over(source_window) - col("count")
    )
    counts = ScratchFolder(df.sparkSession, "mix_ranges").store(counts)
    row_hash = xxhash64(col("row").cast("string"))
    range_window = Window.partitionBy("source", "range").orderBy("draw", row_hash)
    with_offsets = df.join(
        broadcast_if_few_rows(counts.drop("count")), ["source", "range"], "left"
    )
    return (
        with_offsets.withColumn(
            "rank", col("before") + row_number().over(range_window) - 1
        ),
        counts,
    )


def schedule_mix(
    docs: DataFrame, weights: Mapping[str, int], block_rows: int = 1, seed: int = 0
) -> DataFrame:
    """Assign each document a position in a mix with the given relative source ``weights``.

    Each source's documents are ordered by a seeded hash of ``doc_id`` and split into blocks of
    ``block_rows``. Adds the source's normalized ``target_weight``, the document's ``block``, that
    block's ``release``, ``deadline`` and ``slot``, and the document's ``position`` in the mix.
    The mix ends at the first slot whose source is exhausted; ``in_mix`` is false for later blocks.
    Weights are applied exactly; scheduling cost grows at most with their sum in lowest terms.

    Returns one row per input row and preserves other columns, overwriting any that share a name
    with an added one. Rows with duplicate or null ids are ordered by a content hash, and duplicate
    rows each get a position. Text length and null texts have no effect. Rows whose source is null
    or has no positive weight get nulls and are excluded from the mix. Weights for sources with no
    rows are ignored, and empty input produces an empty mix.
    """
    scheduled = _build_schedule(docs, weights, block_rows, seed)
    row = col("row")
    for name in _SCHEDULE_COLUMNS:
        row = row.withField(name, col(name))
    return scheduled.select(row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame, weights: Mapping[str, int], block_rows: int = 1, seed: int = 0
) -> DataFrame:
    """Return the documents selected by :func:`schedule_mix`, sorted by an added ``position``."""
    mixed = _build_schedule(docs, weights, block_rows, seed).where("in_mix")
    row = col("row").withField("position", col("position")).alias("row")
    return mixed.select(row).select("row.*").orderBy("position")


def _build_schedule(
    docs: DataFrame, weights: Mapping[str, int], block_rows: int, seed: int
) -> DataFrame:
    if block_rows < 1:
        raise ValueError("a block needs at least one row")
    spark, weights = docs.sparkSession, _reduce_weights(weights)
    rows = docs.select(struct("*").alias("row"), "source")
    fallback_key = when(col("row.doc_id").isNull(), col("row").cast("string"))
    sort_key = xxhash64(lit(seed), "row.doc_id", fallback_key)
    ranked, range_counts = _rank_within_source(rows.withColumn("draw", sort_key))
    requested_weights = create_local_df(
        spark, weights.items(), "source string, weight bigint"
    )
    active_ranges = range_counts.join(
        broadcast(requested_weights), "source", "left_semi"
    )
    block_counts = {
        s: -(-n // block_rows)
        for s, n in active_ranges.groupBy("source").sum("count").collect()
    }
    weights = _reduce_weights({source: weights[source] for source in block_counts})
    period = sum(weights.values())
    schedule = _build_period_schedule(spark, weights, block_counts)

    first_missing = [
        (source, *divmod(block_counts[source], weight))
        for source, weight in weights.items()
    ]
    first_missing = broadcast(
        create_local_df(spark, first_missing, "source string, laps bigint, turn bigint")
    )
    unfilled_slots = schedule.join(first_missing, ["source", "turn"])
    [end_slot] = unfilled_slots.selectExpr(
        f"coalesce(min(laps * {period} + offset), 0)"
    ).first()

    weights_df = broadcast(
        create_local_df(spark, weights.items(), "source string, weight bigint")
    )
    # Unweighted rows match no schedule entry; `draw` only salts their join key to avoid skew.
    blocks = ranked.join(weights_df, "source", "left").selectExpr(
        "*",
        f"if(weight IS NULL, NULL, rank DIV {block_rows}) AS block",
        "coalesce(block % weight, draw) AS turn",
    )
    return blocks.join(schedule, ["source", "turn"], "left").selectExpr(
        "row",
        f"weight / {period}D AS target_weight",
        "block",
        f"{mul_div_sql('block', period, 'weight')} AS release",
        f"{mul_div_sql('block + 1', period, 'weight', up=True)} AS deadline",
        f"block DIV weight * {period} + offset AS slot",
        f"slot * {block_rows} + rank % {block_rows} AS position",
        f"coalesce(slot < {end_slot}, false) AS in_mix",
    )
