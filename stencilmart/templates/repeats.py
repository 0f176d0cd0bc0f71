"""Expand repeat lines from their repeat tables and detect malformed repeat blocks.

``lines`` have a ``template_id``, a ``line_text`` and any additional key columns.
``repeat_rows`` are ``(template_id, spec_no, row_no, cells)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    expr,
    lit,
    regexp_count,
    transform,
)

from stencilmart.functions.text import (
    REPEAT_OPENER,
    fill_placeholders,
    has_repeat_opener,
    parse_repeat_block,
)
from stencilmart.operators.documents import chunk_no
from stencilmart.operators.joins import flag_matched, tiled_join, find_unmatched
from stencilmart.sources.folders import ScratchFolder

_REPEAT_TABLE_KEY = ["template_id", "spec_no"]

_REPEAT_ERROR_EXPR = """CASE WHEN unclosed THEN 'unclosed'
    WHEN several_blocks THEN 'several_blocks'
    WHEN NOT known THEN 'unknown_spec'
    WHEN text_outside THEN 'text_outside' END"""


class RepeatLines:
    """The few lines that open a repeat block, parsed once and materialized in ``scratch``."""

    def __init__(
        self,
        lines: DataFrame,
        repeat_rows: DataFrame,
        scratch: ScratchFolder | None = None,
    ) -> None:
        scratch = scratch or ScratchFolder(lines.sparkSession, "marked_lines")
        text = col("line_text")
        block = parse_repeat_block(text)
        blocks = lines.where(has_repeat_opener(text)).select(
            "*",
            block.spec_no.alias("spec_no"),
            block.body.alias("body"),
            block.body.isNull().alias("unclosed"),
            (regexp_count(text, lit(REPEAT_OPENER)) > 1).alias("several_blocks"),
            concat(block.before, block.after).rlike(r"[^ \t]").alias("text_outside"),
        )
        self._blocks = scratch.store(blocks)
        self._lines = self._blocks.select(*lines.columns)
        self._repeat_rows = repeat_rows
        self._identity = [column for column in lines.columns if column != "line_text"]

    def expanded(self, joined: bool = False) -> DataFrame:
        """Expand each line to one filled body per row of its repeat table, with that ``row_no``.

        Text outside the body is dropped, as is a line whose block is unclosed or matches no table.
        If the template has no repeat tables at all, the line is kept unchanged with ``row_no`` 0.

        If ``joined``, the non-empty bodies of each table chunk are concatenated into one row, with
        the chunk's first ``row_no`` and the number of those bodies in ``line_count``.
        """
        unchanged = find_unmatched(self._lines, self._repeat_rows, ["template_id"])
        unchanged = unchanged.withColumn("row_no", lit(0))
        chunks = self._filled_chunks()
        if not joined:
            expanded_lines = chunks.selectExpr(
                *self._identity, "inline(arrays_zip(row_no, line_text))"
            )
            return expanded_lines.unionByName(unchanged)
        passages = chunks.withColumn("kept", array_remove("line_text", "")).selectExpr(
            *self._identity,
            "row_no[0] AS row_no",
            r"array_join(kept, '\n') AS line_text",
            "size(kept) AS line_count",
        )
        return passages.unionByName(unchanged.withColumn("line_count", lit(1)))

    def _filled_chunks(self) -> DataFrame:
        """Return ``row_no`` and filled ``line_text`` arrays per line and repeat table chunk."""
        sorted_rows = expr("sort_array(collect_list(struct(row_no, cells))) AS rows")
        chunks = self._repeat_rows.groupBy(
            *_REPEAT_TABLE_KEY, chunk_no("row_no").alias("chunk_no")
        )
        chunks = chunks.agg(sorted_rows).select(
            *_REPEAT_TABLE_KEY, "chunk_no", "rows.row_no", "rows.cells"
        )
        bodies = self._blocks.where("NOT unclosed").select(
            *self._identity, "spec_no", "body"
        )
        bodies_with_chunks = tiled_join(
            bodies,
            chunks,
            _REPEAT_TABLE_KEY,
            self._identity,
            ["chunk_no"],
            unpacked=self._repeat_rows,
        )
        filled_text = transform(
            "cells", lambda cells: fill_placeholders(col("body"), cells)
        )
        return bodies_with_chunks.select(
            *self._identity, "row_no", filled_text.alias("line_text")
        )

    def problems(self) -> DataFrame:
        """Return the lines that would lose text or stay unexpanded, each with its first ``problem``.

        Problems are checked in order: 'unclosed', 'several_blocks', 'unknown_spec', 'text_outside'.
        """
        block_flags = self._blocks.drop("line_text", "body")
        checked = flag_matched(
            block_flags, self._repeat_rows, _REPEAT_TABLE_KEY, "known"
        )
        classified = checked.selectExpr(
            *self._identity, f"{_REPEAT_ERROR_EXPR} AS problem"
        )
        return classified.where("problem IS NOT NULL")


def get_non_repeat_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that :class:`RepeatLines` excludes, with ``row_no`` 0."""
    return lines.where(~has_repeat_opener(col("line_text"))).withColumn(
        "row_no", lit(0)
    )
