"""Earliest-deadline-first (EDF) scheduling over a long period, parallelized in Spark SQL.

Slots are partitioned into spans. At most one block per source is released before a span ends and
due after it, and only these blocks are tracked across spans. Once every block is assigned to a
span, each span is scheduled independently. The result matches a sequential EDF schedule.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lead,
    least,
    lit,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from stencilmart.operators.joins import broadcast_if_few_rows
from stencilmart.session import target_task_count
from stencilmart.sources.dataset import create_local_df

_LONGEST_SPAN = 1 << 18
_SPAN_PER_SOURCE = 16


def mul_div_sql(
    value: str, multiplier: int | str, divisor: int | str, up: bool = False
) -> str:
    """Build SQL for ``value * multiplier / divisor``, rounded down or up; the product may exceed 64 bits."""
    rounding = f" + {divisor} - 1" if up else ""
    return f"((CAST({value} AS decimal(19, 0)) * {multiplier}{rounding}) DIV {divisor})"


def fair_slots(
    spark: SparkSession, weights: Mapping[str, int], num_slots: int
) -> DataFrame:
    """Assign a ``source`` and ``turn`` to each ``offset`` below ``num_slots``, breaking ties by name."""
    period = sum(weights.values())
    num_tasks = target_task_count(spark)
    span_size = max(
        min(-(-num_slots // num_tasks), _LONGEST_SPAN),
        min(_SPAN_PER_SOURCE * len(weights), num_slots),
    )
    span_start = f"span * {span_size}"
    span_end = f"least((span + 1) * {span_size}, {num_slots})"
    start_turn, end_turn = (
        mul_div_sql(bound, "weight", period, up=True)
        for bound in (span_start, span_end)
    )
    blocks_df = (
        create_local_df(spark, weights.items(), "source string, weight bigint")
        .selectExpr(
            "*", f"explode(sequence(0L, {(num_slots - 1) // span_size}L)) AS span"
        )
        .where(f"{start_turn} < {end_turn}")
        .repartition(min(-(-num_slots // _LONGEST_SPAN), num_tasks), "span")
        .selectExpr("*", f"explode(sequence({start_turn}, {end_turn} - 1)) AS turn")
        .withColumn("release", expr(mul_div_sql("turn", period, "weight")))
        .withColumn(
            "deadline", expr(mul_div_sql("turn + 1", period, "weight", up=True))
        )
    )
    deferred = _find_deferred_blocks(
        _summarize_spans(blocks_df, span_start, span_end), num_slots, span_size
    )
    deferred = create_local_df(
        spark, list(deferred), "source string, turn bigint, served bigint"
    )
    blocks_df = blocks_df.join(
        broadcast_if_few_rows(deferred), ["source", "turn"], "left"
    )
    blocks_df = blocks_df.withColumn("span", coalesce("served", "span")).where(
        f"{span_start} < {num_slots}"
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, -(-num_slots // _LONGEST_SPAN)
    )
    return _assign_span_slots(blocks_df.repartition(num_partitions, "span"), span_size)


def _summarize_spans(blocks_df: DataFrame, span_start: str, span_end: str) -> DataFrame:
    """Compute each span's ready queue growth and the blocks that may carry over past its end.

    ``low`` is the minimum net growth since the span's start, taken over the whole span or, for a
    block, from its release onward. Queue length does not depend on which blocks are scheduled.
    """
    span_window = Window.partitionBy("span")
    release_desc_window = span_window.orderBy(desc("release"))
    total_released = count("*").over(span_window)
    released_before = total_released - count("*").over(release_desc_window)
    growth_df = blocks_df.withColumns(
        {
            "before": released_before - expr(f"release - {span_start}"),
            "finally": total_released - expr(f"{span_end} - {span_start}"),
        }
    )
    later_releases_window = release_desc_window.rangeBetween(
        Window.unboundedPreceding, -1
    )
    growth_df = growth_df.withColumn(
        "low", least(F.min("before").over(later_releases_window), "finally")
    )
    block = struct("low", "deadline", "source", "turn")
    return growth_df.groupBy("span").agg(
        F.min(least("before", "finally")).alias("low"),
        sort_array(collect_list(when(expr(f"deadline > {span_end}"), block))).alias(
            "open"
        ),
    )


def _find_deferred_blocks(
    summaries_df: DataFrame, num_slots: int, span_size: int
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(source, turn, span)`` for each block scheduled after the span it was released in.

    Whenever the queue shrinks to length n, at most n of the blocks released so far can still be
    pending at the end of the span, and they are the ones with the latest deadlines.
    """
    summaries = summaries_df.toArrow()
    num_spans = -(-num_slots // span_size)
    queue = []
    row_index_by_span = {
        span: index for index, span in enumerate(summaries["span"].to_pylist())
    }

    def drain_queue(span: int, max_length: int) -> Iterator[tuple[str, int, int]]:
        while len(queue) > max_length:
            _, source, turn, release_span = heapq.heappop(queue)
            if release_span < span:
                yield source, turn, span

    for span in range(num_spans):
        backlog = len(queue)
        summary = {"low": -min(span_size, num_slots - span * span_size), "open": []}
        if span in row_index_by_span:
            [summary] = summaries.slice(row_index_by_span[span], 1).to_pylist()
        yield from drain_queue(span, backlog + summary["low"])
        for block in summary["open"]:
            heapq.heappush(
                queue, (block["deadline"], block["source"], block["turn"], span)
            )
            yield from drain_queue(span, backlog + block["low"])
    yield from drain_queue(num_spans, 0)


def _assign_span_slots(blocks_df: DataFrame, span_size: int) -> DataFrame:
    """Assign each block to a slot within its span.

    Blocks are ranked by deadline, and each slot resolves its block's rank one bit at a time. A slot
    goes to the less urgent half of its candidates only if no block in the other half is pending.
    """
    deadline_rank = (
        row_number().over(Window.partitionBy("span").orderBy("deadline", "source")) - 1
    )
    events_df = blocks_df.withColumn("urgency", deadline_rank).selectExpr(
        "span",
        f"stack(2, release, false, urgency, source, turn, span * {span_size} + urgency, true, 0, NULL,"
        " NULL) AS (time, is_slot, urgency, source, turn)",
    )
    for bit in reversed(range((span_size - 1).bit_length())):
        events_df = events_df.withColumn("half", shiftright("urgency", bit + 1))
        time_window = Window.partitionBy("span", "half").orderBy("time", "is_slot")
        running_window, preceding_window = (
            time_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
        )
        delta = expr(f"if(is_slot, -1, 1 - getbit(urgency, {bit}))")
        events_df = events_df.withColumn("balance", F.sum(delta).over(running_window))
        is_idle = col("balance") < least(
            F.min("balance").over(preceding_window), lit(0)
        )
        events_df = events_df.withColumn(
            "urgency", col("urgency") + is_idle.cast("int") * (1 << bit)
        )
    pair_window = Window.partitionBy("span", "urgency").orderBy("is_slot")
    paired_df = events_df.withColumn("offset", lead("time").over(pair_window))
    return paired_df.where("NOT is_slot").select("source", "turn", "offset")
