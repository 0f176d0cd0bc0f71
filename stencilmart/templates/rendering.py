"""Template rendering: fill parameters, expand repeat lines and concatenate lines into scripts.

``lines`` are ``(template_id, line_no, line_text)``, ``param_sets`` are ``(set_id, template_id,
params)`` and ``repeat_rows`` are ``(template_id, spec_no, row_no, cells)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, expr, transform, when

from stencilmart.functions.text import fill_each, has_repeat_opener
from stencilmart.operators.documents import assemble_documents, chunk_no
from stencilmart.operators.joins import tiled_join
from stencilmart.sources.folders import ScratchFolder
from stencilmart.templates.repeats import RepeatLines

SCRIPT_KEY = ["set_id", "template_id"]

_UNMARKED_RUNS_EXPR = """zip_with(
    array(0) || marks, marks || array(size(line_text) + 1),
    (after, until) -> struct(
        get(line_no, after) AS line_no,
        array_remove(slice(line_text, after + 1, until - after - 1), '') AS kept,
        get(line_no, until - 1) AS marked_no,
        get(line_text, until - 1) AS marked_text))"""


def _fill_chunks(lines: DataFrame, param_sets: DataFrame) -> DataFrame:
    """Return ``(set_id, template_id, line_no, line_text)`` per filled chunk, with lines as arrays."""
    sorted_lines = expr("sort_array(collect_list(struct(line_no, line_text))) AS lines")
    chunks = lines.groupBy("template_id", chunk_no().alias("chunk_no")).agg(
        sorted_lines
    )
    chunks = chunks.select(
        "template_id", "chunk_no", "lines.line_no", "lines.line_text"
    )
    joined = tiled_join(
        param_sets, chunks, ["template_id"], ["set_id"], ["chunk_no"], unpacked=lines
    )
    filled_text = fill_each(col("line_text"), col("params")).alias("line_text")
    return joined.select(*SCRIPT_KEY, "line_no", filled_text)


def fill_lines(lines: DataFrame, param_sets: DataFrame) -> DataFrame:
    """Fill each line once per parameter set; return ``(set_id, template_id, line_no, line_text)``."""
    chunks = _fill_chunks(lines, param_sets)
    return chunks.selectExpr(*SCRIPT_KEY, "inline(arrays_zip(line_no, line_text))")


def _merge_unmarked_runs(chunks: DataFrame) -> DataFrame:
    """Concatenate each run of consecutive non-repeat lines in a chunk into one ``line_text``.

    A run has the ``line_no`` of its first line, and ``line_count`` is its number of non-empty
    lines. Every chunk yields at least one run, which may be empty. If a repeat line ends a run, it
    is returned in the same row as ``marked_no`` and ``marked_text``.
    """
    positions = transform(
        "line_text", lambda text, index: when(has_repeat_opener(text), index + 1)
    )
    with_positions = chunks.withColumn("marks", array_compact(positions))
    return with_positions.selectExpr(
        *SCRIPT_KEY, f"inline({_UNMARKED_RUNS_EXPR})"
    ).selectExpr(
        *SCRIPT_KEY,
        "line_no",
        "0 AS row_no",
        r"array_join(kept, '\n') AS line_text",
        "size(kept) AS line_count",
        "marked_no",
        "marked_text",
    )


class ScriptRenderer:
    """Renders one script per parameter set.

    Parameters are filled first, so they may complete a repeat marker and they shadow repeat
    columns. Every line is filled once and materialized in ``scratch``. Only the few repeat lines
    are joined with the repeat tables. Expanded lines and all other lines are passed downstream as
    multi-line passages.
    """

    def __init__(
        self,
        lines: DataFrame,
        param_sets: DataFrame,
        repeat_rows: DataFrame,
        scratch: ScratchFolder | None = None,
    ) -> None:
        scratch = scratch or ScratchFolder(lines.sparkSession, "filled_lines")
        runs = scratch.store(_merge_unmarked_runs(_fill_chunks(lines, param_sets)))
        repeat_lines = runs.selectExpr(
            *SCRIPT_KEY, "marked_no AS line_no", "marked_text AS line_text"
        )
        self.marked = RepeatLines(repeat_lines, repeat_rows, scratch)
        expanded = self.marked.expanded(joined=True)
        self._passages = runs.drop("marked_no", "marked_text").unionByName(expanded)

    def passages(self) -> DataFrame:
        """Return possibly empty passages of whole lines, positioned by ``line_no`` and ``row_no``."""
        return self._passages

    def scripts(self) -> DataFrame:
        """Return ``(set_id, template_id, script, line_count)`` for every set that has a template."""
        return assemble_documents(
            self._passages, SCRIPT_KEY, ["row_no"]
        ).withColumnRenamed("text", "script")
