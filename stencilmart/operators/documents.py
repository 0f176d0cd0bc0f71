"""Assemble ordered lines into documents of any length and split them into pieces.

Input rows have the schema ``(*keys, line_no, line_text)``. They are first concatenated into chunks
with a fixed number of lines, so a long document is processed by many tasks. Splitting never
requires a whole document in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    length,
    lit,
    posexplode,
    row_number,
    size,
    split,
    struct,
    transform,
)

from stencilmart.functions.sql_text import (
    SPAN_OPENERS,
    has_code,
    find_unclosed_span,
    split_sql_statements,
)
from stencilmart.operators.joins import broadcast_if_few_rows
from stencilmart.session import target_task_count
from stencilmart.sources.folders import ScratchFolder

CHUNK_LINES = 1024


@dataclass(frozen=True)
class SplitRule:
    """A function that splits text into an array of pieces, and a predicate that filters them."""

    cut: Callable[[Column], Column]
    keep: Callable[[Column], Column]
    respects_quotes: bool = False


def separator_split_rule(separator: str = ";", min_length: int = 0) -> SplitRule:
    """Build a rule that splits on a literal separator and drops pieces under ``min_length``."""
    if not separator or "\n" in separator:
        raise ValueError("the separator must be text within one line")
    pattern = "".join(f"\\x{{{ord(character):x}}}" for character in separator)
    return SplitRule(
        lambda text: split(text, pattern), lambda p: length(p) >= min_length
    )


STATEMENT_SPLIT_RULE = SplitRule(split_sql_statements, has_code, respects_quotes=True)
"""Split on semicolons outside quotes and comments, and keep the pieces that contain code."""


def chunk_no(line_no_col: str = "line_no") -> Column:
    """Return the zero-based index of a line's chunk within its document."""
    return expr(f"(bigint({line_no_col}) - 1) div {CHUNK_LINES}")


def exclusive_running_sum(value_col: str, keys: Sequence[str], order_by: str) -> Column:
    """Sum a column over the preceding rows of a document. Intended for one row per chunk."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))


def _concat_ordered(text: str, order_by: str, where: str = "true") -> Column:
    parts = f"collect_list(if({where}, struct({order_by}, {text} AS text), null))"
    return expr(f"array_join(sort_array({parts}).text, '')")


def _text_and_count_aggs(lines: DataFrame, tie_break: Sequence[str]) -> list[Column]:
    lines_per_row = "line_count" if "line_count" in lines.columns else "1"
    order_by = ", ".join(["line_no", *tie_break])
    return [
        _concat_ordered(r"line_text || '\n'", order_by, where="line_text != ''").alias(
            "text"
        ),
        expr(f"sum(if(line_text = '', 0, {lines_per_row})) AS line_count"),
    ]


def build_text_chunks(
    lines: DataFrame, keys: Sequence[str], tie_break: Sequence[str] = ()
) -> DataFrame:
    """Concatenate non-empty lines into chunks, terminating each line with a newline.

    Returns ``(*keys, chunk_no, text, line_count)``. ``tie_break`` orders lines with the same
    ``line_no``. Input rows that already contain several lines give their count in ``line_count``.
    """
    chunks = lines.groupBy(*keys, chunk_no().alias("chunk_no"))
    return chunks.agg(*_text_and_count_aggs(lines, tie_break))


def assemble_documents(
    lines: DataFrame, keys: Sequence[str], tie_break: Sequence[str] = ()
) -> DataFrame:
    """Concatenate each document's non-empty lines into one ``(*keys, text, line_count)`` row.

    Input with a ``line_count`` column is already chunked, so its text is shuffled only once.
    """
    if "line_count" in lines.columns:
        return lines.groupBy(*keys).agg(*_text_and_count_aggs(lines, tie_break))
    documents = build_text_chunks(lines, keys, tie_break).groupBy(*keys)
    return documents.agg(
        _concat_ordered("text", "chunk_no").alias("text"),
        F.sum("line_count").alias("line_count"),
    )


def split_documents(
    lines: DataFrame,
    keys: Sequence[str],
    rule: SplitRule,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Split documents by ``rule`` into ``(*keys, piece_no, piece)``, numbering kept pieces from 1.

    Single-chunk documents are split within their row. Any longer documents are split per chunk,
    and pieces that span a chunk boundary are reassembled.
    """
    keys = list(keys)
    long_doc_keys = lines.where(f"line_no NOT BETWEEN 1 AND {CHUNK_LINES}").select(
        *keys
    )

    def build_chunks(df: DataFrame) -> DataFrame:
        repartitioned = df.repartition(
            target_task_count(lines.sparkSession), *keys, chunk_no()
        )
        return build_text_chunks(repartitioned, keys, tie_break).where("line_count > 0")

    if long_doc_keys.isEmpty():
        return _split_single_chunk_docs(build_chunks(lines), keys, rule)
    scratch = ScratchFolder(lines.sparkSession, "long_documents")
    long_doc_keys = broadcast_if_few_rows(scratch.store(long_doc_keys.distinct()))
    chunks = scratch.store(build_chunks(lines))
    short_doc_pieces = _split_single_chunk_docs(
        chunks.join(long_doc_keys, keys, "left_anti"), keys, rule
    )
    long_doc_pieces = _split_multi_chunk_docs(
        chunks.join(long_doc_keys, keys, "left_semi"), keys, rule, scratch
    )
    return short_doc_pieces.unionByName(long_doc_pieces)


def _split_single_chunk_docs(
    chunks: DataFrame, keys: list[str], rule: SplitRule
) -> DataFrame:
    pieces = posexplode(F.filter(rule.cut(col("text")), rule.keep)).alias(
        "index", "piece"
    )
    return chunks.select(*keys, pieces).selectExpr(
        *keys, "index + 1 AS piece_no", "piece"
    )


def _split_multi_chunk_docs(
    chunks: DataFrame, keys: list[str], rule: SplitRule, scratch: ScratchFolder
) -> DataFrame:
    chunk_keys = [*keys, "chunk_no"]
    if rule.respects_quotes:
        chunks = chunks.join(_find_open_spans(chunks, keys), chunk_keys)
    else:
        chunks = chunks.withColumn("opener", lit(""))
    # Prepend the opening delimiter so the chunk splits as it would within the full document.
    split_df = chunks.select(
        *chunk_keys, "opener", rule.cut(concat("opener", "text")).alias("parts")
    )
    split_df = scratch.store(split_df.withColumn("cuts", size("parts") - 1))
    starts = split_df.select(
        *chunk_keys, exclusive_running_sum("cuts", keys, "chunk_no").alias("start")
    )
    parts = split_df.join(starts, chunk_keys).select(
        "*", posexplode("parts").alias("index", "part")
    )
    text_without_opener = "if(index = 0, substr(part, length(opener) + 1), part)"
    pieces = parts.groupBy(*keys, expr("start + index AS position")).agg(
        _concat_ordered(text_without_opener, "chunk_no").alias("piece"),
        F.min("chunk_no").alias("chunk_no"),
    )
    filtered = scratch.store(pieces.where(rule.keep(col("piece"))))
    counts = filtered.groupBy(*chunk_keys).count()
    offsets = counts.select(
        *chunk_keys, exclusive_running_sum("count", keys, "chunk_no").alias("before")
    )
    piece_no = col("before") + row_number().over(
        Window.partitionBy(*chunk_keys).orderBy("position")
    )
    return filtered.join(offsets, chunk_keys).select(
        *keys, piece_no.cast("int").alias("piece_no"), "piece"
    )


def _find_open_spans(chunks: DataFrame, keys: list[str]) -> DataFrame:
    """Find the quote or comment open at the start of each chunk, as ``(*keys, chunk_no, opener)``.

    Each chunk's end state is computed in parallel for every possible start state. Only these four
    state transitions per chunk are then applied sequentially across the document.
    """
    openers = lit(list(SPAN_OPENERS))

    def get_end_state(opener: Column) -> Column:
        return array_position(openers, find_unclosed_span(concat(opener, "text"))).cast(
            "int"
        )

    def advance_state(acc: Column, chunk: Column) -> Column:
        return struct(
            element_at(chunk["ends"], acc["state"]).alias("state"),
            concat(acc["trail"], acc["state"].cast("string")).alias("trail"),
        )

    transitions = chunks.select(
        *keys, "chunk_no", transform(openers, get_end_state).alias("ends")
    )
    sorted_transitions = expr(
        "sort_array(collect_list(struct(chunk_no, ends))) AS chain"
    )
    start_states = aggregate(
        "chain", expr("struct(1 AS state, '' AS trail)"), advance_state
    )["trail"]
    documents = transitions.groupBy(*keys).agg(sorted_transitions)
    documents = documents.select(
        *keys, "chain.chunk_no", split(start_states, "").alias("state")
    )
    states = documents.selectExpr(*keys, "inline(arrays_zip(chunk_no, state))")
    opener = element_at(openers, col("state").cast("int"))
    return states.select(*keys, "chunk_no", opener.alias("opener"))
