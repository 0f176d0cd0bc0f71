"""Split scripts into SQL statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, lit

from stencilmart.functions.sql_text import BLANKS
from stencilmart.operators.documents import (
    STATEMENT_SPLIT_RULE,
    separator_split_rule,
    split_documents,
)

MAX_FRAGMENT_LENGTH = 10
"""Fragments of up to this many characters are treated as stray semicolons and whitespace."""


def split_on_semicolons(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split on every ``;`` into untrimmed ``(*keys, statement_no, statement)``; drop short fragments."""
    pieces = split_documents(
        lines, keys, separator_split_rule(";", min_length=MAX_FRAGMENT_LENGTH + 1)
    )
    return pieces.withColumnsRenamed({"piece_no": "statement_no", "piece": "statement"})


def split_runnable_statements(
    lines: DataFrame, keys: Sequence[str], tie_break: Sequence[str] = ()
) -> DataFrame:
    """Split on ``;`` outside quotes and comments into ``(*keys, statement_no, statement)``.

    Every statement that contains code is kept, trimmed and with its comments intact.
    """
    pieces = split_documents(lines, keys, STATEMENT_SPLIT_RULE, tie_break)
    statement = btrim("piece", lit(BLANKS)).alias("statement")
    return pieces.select(*keys, col("piece_no").alias("statement_no"), statement)
