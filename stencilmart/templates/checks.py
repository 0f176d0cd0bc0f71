"""Validate parameter sets and rendered scripts before anything is run or sent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, count, explode, when

from stencilmart.functions.sql_text import (
    has_code,
    has_balanced_parentheses,
    find_unclosed_span,
    split_sql_statements,
)
from stencilmart.functions.text import (
    find_used_bindings,
    has_any_marker,
    extract_placeholder_names,
)
from stencilmart.operators.documents import SplitRule, split_documents
from stencilmart.operators.joins import tiled_join
from stencilmart.templates.rendering import SCRIPT_KEY

_STATEMENTS_AND_OPEN_COMMENTS = SplitRule(
    split_sql_statements,
    lambda text: has_code(text) | (find_unclosed_span(text) == "/*"),
    respects_quotes=True,
)


def find_unresolved_placeholders(chunks: DataFrame) -> DataFrame:
    """Return ``(set_id, template_id, name, occurrences)`` for placeholders left after rendering.

    A placeholder cannot span lines, so the scripts do not need to be assembled.
    """
    names = explode(extract_placeholder_names(col("line_text"))).alias("name")
    grouped = chunks.select(*SCRIPT_KEY, names).groupBy(*SCRIPT_KEY, "name")
    return grouped.agg(count("*").alias("occurrences"))


def find_unused_parameters(lines: DataFrame, param_sets: DataFrame) -> DataFrame:
    """Return ``(set_id, entry_no, variable, reason)`` for entries that are never substituted.

    The reason is 'incomplete' for a null name or value, 'repeated' if an earlier complete entry
    has the same name, and otherwise 'unused', which often means that the name is misspelt.
    """
    placeholder_lines = lines.where(col("line_text").contains("${"))
    joined = tiled_join(
        param_sets, placeholder_lines, ["template_id"], ["set_id"], ["line_no"]
    )
    entry_no = explode(find_used_bindings(col("line_text"), col("params"))).alias(
        "entry_no"
    )
    used = joined.select("set_id", entry_no).distinct()
    names = "transform(params, p -> if(p.value IS NULL, null, p.variable)) AS complete_names"
    entries = param_sets.selectExpr("set_id", "params", names).selectExpr(
        "*", "posexplode(params)"
    )
    reason = """CASE WHEN complete_names[pos] IS NULL THEN 'incomplete'
        WHEN array_position(complete_names, col.variable) <= pos THEN 'repeated'
        ELSE 'unused' END AS reason"""
    entries = entries.selectExpr(
        "set_id", "pos + 1 AS entry_no", "col.variable", reason
    )
    return entries.join(used, ["set_id", "entry_no"], "left_anti")


def find_structural_problems(chunks: DataFrame) -> DataFrame:
    """Return ``(set_id, template_id, statement_no, problem)`` for dialect-independent SQL errors.

    A statement may have several of 'unclosed_quote', 'unclosed_comment', 'unbalanced_parentheses'
    and 'leftover_marker'. Grammar is not validated. ``chunks`` should already be materialized.
    """
    statements = split_documents(
        chunks, SCRIPT_KEY, _STATEMENTS_AND_OPEN_COMMENTS, ["row_no"]
    )
    statement = col("piece")
    unclosed_delimiter = col("left_open")
    checks = {
        "unclosed_quote": unclosed_delimiter.isin("'", '"'),
        "unclosed_comment": unclosed_delimiter == "/*",
        "unbalanced_parentheses": ~has_balanced_parentheses(statement),
        "leftover_marker": has_any_marker(statement),
    }
    problems = array_compact(
        array(*(when(check, name) for name, check in checks.items()))
    )
    return statements.withColumn("left_open", find_unclosed_span(statement)).select(
        *SCRIPT_KEY,
        col("piece_no").alias("statement_no"),
        explode(problems).alias("problem"),
    )
