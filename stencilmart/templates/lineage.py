"""Extract table-level lineage from script templates and check table cleanup."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    inline,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from stencilmart.operators.documents import separator_split_rule, split_documents

# SQL keywords that precede a table name, as regexes over space-separated tokens.
_ACTION_PATTERNS = (
    "create table(?: if not exists(?= ))?+",
    "drop table(?: if exists(?= ))?+",
    "insert into",
    "update",
    "delete from",
    "join",
    "(?<! delete )from",
)
_TABLE_REFERENCE_PATTERN = f"(?i) (?=((?:{'|'.join(_ACTION_PATTERNS)}) [^ ]++))"


def extract_table_actions(
    lines: DataFrame,
    keys: Sequence[str] = ("template_id",),
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct ``(*keys, statement_no, action, table_name)`` of templates or scripts.

    Templates are not yet valid SQL, so this matches keywords: line comments are stripped, every
    semicolon ends a statement, and the token after a known keyword is a table name. The action is
    'create', 'drop', 'insert', 'update', 'delete' or 'read'.
    """

    def ascii_lower(reference: Column) -> Column:
        return translate(reference, string.ascii_uppercase, string.ascii_lowercase)

    def parse_reference(reference: Column) -> Column:
        keyword = substring_index(reference, " ", 1)
        return struct(
            when(keyword.isin("from", "join"), "read")
            .otherwise(keyword)
            .alias("action"),
            substring_index(reference, " ", -1).alias("table_name"),
        )

    code = lines.withColumn("line_text", regexp_replace("line_text", r"--[^\n]*", ""))
    statements = split_documents(code, keys, separator_split_rule(";"), tie_breakers)
    normalized = regexp_replace(expr("' ' || piece || ' '"), r"[ \t\n,()]+", " ")
    references = transform(
        regexp_extract_all(normalized, lit(_TABLE_REFERENCE_PATTERN), 1), ascii_lower
    )
    actions = inline(array_distinct(transform(references, parse_reference)))
    return statements.select(*keys, col("piece_no").alias("statement_no"), actions)


def find_cleanup_problems(actions: DataFrame) -> DataFrame:
    """Find tables a template does not drop after their last create, or drops but never creates."""
    lifetimes = actions.where("action IN ('create', 'drop')").groupBy(
        "template_id", "table_name"
    )
    lifetimes = lifetimes.agg(
        expr("max(if(action = 'create', statement_no, null)) AS last_create"),
        expr("min(if(action = 'drop', statement_no, null)) AS first_drop"),
        expr("max(if(action = 'drop', statement_no, null)) AS last_drop"),
    )
    return lifetimes.where("(last_drop > last_create) IS NOT TRUE").selectExpr(
        "template_id",
        "table_name",
        "if(last_create IS NULL, 'never_created', 'left_behind') AS problem",
        "coalesce(last_create, first_drop) AS statement_no",
    )
