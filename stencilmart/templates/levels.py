"""Group a script's statements into dependency levels whose members can run concurrently.

A statement depends on every earlier one that references the same table, unless both only read it.
Window functions over each table's accesses count those dependencies and find the nearest ones,
which transitively imply the rest, so no self-join is needed. A dependency chain can be as long as
the script, and iterative joins would need one pass per step. Instead, the levels are computed in
a single pass over the nearest dependencies, keeping one integer per statement in memory.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_count,
    col,
    collect_list,
    count,
    desc,
    expr,
    struct,
    when,
)

from stencilmart.operators.joins import tiled_join
from stencilmart.operators.relational import union_all
from stencilmart.session import pickle_module_by_value
from stencilmart.sources.folders import ScratchFolder

pickle_module_by_value(__name__)

_STATEMENT_KEYS = ["template_id", "statement_no"]
_TABLE_KEYS = ["template_id", "table_name"]

# Sets of statements are encoded as bitmasks, one per block of 64 consecutive statements.
_BLOCK_EXPR = "statement_no DIV 64 AS block"
_STATEMENT_BIT = "shiftleft(1L, statement_no % 64)"
_EARLIER_STATEMENTS_MASK = "~shiftleft(-1L, statement_no % 64)"
_CONFLICT_MASK = "if(writes, touched, written)"


def compute_run_levels(actions: DataFrame) -> DataFrame:
    """Compute ``(template_id, statement_no, depends_on, level)`` from ``extract_table_actions``.

    Level 1 has no dependencies; any other statement is one level above its highest dependency.
    """
    scratch = ScratchFolder(actions.sparkSession, "run_levels")
    accesses = scratch.store(_build_table_accesses(actions))
    ranked = scratch.store(_rank_accesses_by_conflicts(accesses))
    parts = [
        accesses.selectExpr(*_STATEMENT_KEYS, "0L AS rivals", "1 AS level"),
        ranked.where("size(busier) = 0").select(*_STATEMENT_KEYS, "rivals"),
        _count_additional_conflicts(ranked.where("size(busier) > 0"), accesses),
        _compute_dependency_levels(accesses),
    ]
    statements = union_all(parts, fill_missing=True).groupBy(*_STATEMENT_KEYS)
    return statements.agg(
        expr("int(sum(rivals)) AS depends_on"), expr("max(level) AS level")
    )


def _build_table_accesses(actions: DataFrame) -> DataFrame:
    """Return one row per statement and table, with the previous and next write to that table.

    ``rivals`` counts the earlier accesses to the table that conflict with this one.
    """
    accesses = actions.repartition(*_TABLE_KEYS).groupBy(*_TABLE_KEYS, "statement_no")
    table_window = Window.partitionBy(*_TABLE_KEYS)
    preceding, following = (
        table_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("statement_no"), desc("statement_no"))
    )
    is_write = col("writes")
    write_no = expr("if(writes, statement_no, null)")
    conflict_count = when(is_write, count("*").over(preceding)).otherwise(
        count(write_no).over(preceding)
    )
    return accesses.agg(expr("bool_or(action != 'read') AS writes")).select(
        "*",
        count("*").over(table_window).alias("table_uses"),
        conflict_count.alias("rivals"),
        F.max(write_no).over(preceding).alias("last_write"),
        F.min(write_no).over(following).alias("next_write"),
    )


def _rank_accesses_by_conflicts(accesses: DataFrame) -> DataFrame:
    """Rank each statement's conflicting accesses, most frequently accessed table first.

    ``busier`` lists the statement's higher-ranked accesses.
    """
    window = Window.partitionBy(*_STATEMENT_KEYS).orderBy(
        desc("table_uses"), "table_name"
    )
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    higher_ranked = (
        collect_list(struct("table_name", "writes")).over(preceding).alias("busier")
    )
    return accesses.where("rivals > 0").select(
        *_TABLE_KEYS, "statement_no", "writes", "rivals", higher_ranked
    )


def _count_additional_conflicts(ranked: DataFrame, accesses: DataFrame) -> DataFrame:
    """Count each access's conflicts, excluding those of its statement's higher-ranked accesses.

    Counts are computed once per combination of tables, and only for blocks containing the least
    accessed one, so a recurring combination of hot tables costs no more than a single occurrence.
    """
    masks = accesses.groupBy(*_TABLE_KEYS, expr(_BLOCK_EXPR)).agg(
        expr(f"bit_or({_STATEMENT_BIT}) AS touched"),
        expr(f"bit_or(if(writes, {_STATEMENT_BIT}, 0)) AS written"),
    )
    combination_cols = [*_TABLE_KEYS, "writes", "busier"]
    combinations = ranked.select(*combination_cols).distinct()
    blocks = tiled_join(
        combinations, masks, _TABLE_KEYS, ["writes", "busier"], ["block"]
    )
    key = f"struct({', '.join(combination_cols)}) AS combination"
    higher_ranked = blocks.selectExpr(
        key, "template_id", "block", f"{_CONFLICT_MASK} AS own", "inline(busier)"
    )
    grouped = higher_ranked.join(masks, [*_TABLE_KEYS, "block"], "left").groupBy(
        "combination", "block"
    )
    new_conflicts = grouped.agg(
        expr(f"bit_and(own & ~coalesce({_CONFLICT_MASK}, 0)) AS fresh")
    )
    running_total = F.sum(bit_count("fresh")).over(
        Window.partitionBy("combination").orderBy("block")
    )
    new_conflicts = new_conflicts.withColumn(
        "before", running_total - bit_count("fresh")
    )
    joined = ranked.selectExpr(*_STATEMENT_KEYS, key, _BLOCK_EXPR).join(
        new_conflicts, ["combination", "block"]
    )
    return joined.selectExpr(
        *_STATEMENT_KEYS,
        f"before + bit_count(fresh & {_EARLIER_STATEMENTS_MASK}) AS rivals",
    )


def _compute_dependency_levels(accesses: DataFrame) -> DataFrame:
    """Return a lower bound on a statement's ``level`` for each of its nearest dependencies.

    Every access follows the previous write and a read also precedes the next write, so each access
    adds at most two edges.
    """
    last_write_edges = accesses.selectExpr(*_STATEMENT_KEYS, "last_write AS earlier")
    next_write_edges = accesses.where("NOT writes").select(
        "template_id", "next_write", "statement_no"
    )
    edges = last_write_edges.union(next_write_edges).dropna().repartition("template_id")
    schema = "template_id bigint, statement_no int, level int"
    return edges.sortWithinPartitions(*_STATEMENT_KEYS).mapInArrow(
        _propagate_levels, schema
    )


def _propagate_levels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_id, levels = None, array("i")
    for batch in batches:
        batch_levels = []
        for template_id, dst, src in zip(
            *(c.to_numpy().tolist() for c in batch.columns)
        ):
            if template_id != current_id:
                current_id, levels = template_id, array("i")
            levels.extend(repeat(1, dst + 1 - len(levels)))
            levels[dst] = max(levels[dst], levels[src] + 1)
            batch_levels.append(levels[dst])
        yield batch.select(_STATEMENT_KEYS).append_column(
            "level", pa.array(batch_levels, pa.int32())
        )
