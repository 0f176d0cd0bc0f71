"""Split SQL text into statements at semicolons outside quotes and comments.

A quoted string ends at the next matching quote, ``--`` at the end of the line and ``/*`` at the
next ``*/``; an unclosed span extends to the end of the text. Backslashes are not escape
characters. The patterns never backtrack and behave the same in Java and Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

SPAN_OPENERS = ("", "'", '"', "/*")
"""Delimiters that can remain open at the end of a line: none, either quote, or a block comment."""

BLANKS = " \t\n"

_COMMENT = r"--[^\n]*+|/\*.*?(?:\*/|(?!.))"
LEADING_COMMENTS_PATTERN = rf"(?s)\A(?:[ \t\n]++|{_COMMENT})*+"
STATEMENT_PATTERN = (
    rf"""(?s)(?=.)((?:[^;'"/-]++|'[^']*+'?|"[^"]*+"?|{_COMMENT}|[/-])*+);?"""
)

# Spark SQL also has backticks, and a backslash escapes the next character unless a string is raw.
_SPARK_QUOTES = (
    r"""`[^`]*+`?|\b[rR](?:'[^']*+'?|"[^"]*+"?)|'(?:\\.|[^'])*+'?|"(?:\\.|[^"])*+"?"""
)
SPARK_QUOTE_OR_COMMENT_PATTERN = f"{_SPARK_QUOTES}|{_COMMENT}"
SPARK_STATEMENT_PATTERN = rf"(?s)(?=.)((?:{SPARK_QUOTE_OR_COMMENT_PATTERN}|[^;])*+);?"

_ALL_BUT_OPENER = (
    r"""(?s)[^'"/-]++|'[^']*+'|"[^"]*+"|--[^\n]*+|/\*.*?\*/|('|"|/\*).*+|."""
)
_ALL_BUT_PARENTHESES = rf"""(?s)[^()'"/-]++|'[^']*+'?|"[^"]*+"?|{_COMMENT}|[/-]"""


def split_sql_statements(text: Column) -> Column:
    """Split newline-terminated SQL text at semicolons outside quotes and comments."""
    return regexp_extract_all(text, lit(STATEMENT_PATTERN), 1)


def find_unclosed_span(text: Column) -> Column:
    """Return the delimiter from :data:`SPAN_OPENERS` that is still open at the end of the text."""
    return regexp_replace(text, _ALL_BUT_OPENER, "$1")


def has_code(piece: Column) -> Column:
    """Check whether a SQL fragment contains anything besides comments and whitespace."""
    return piece.rlike(LEADING_COMMENTS_PATTERN + ".")


def has_balanced_parentheses(piece: Column) -> Column:
    """Check whether the parentheses outside quotes and comments are balanced."""

    def update_depth(depth: Column, paren: Column) -> Column:
        return when(depth < 0, depth).when(paren == "(", depth + 1).otherwise(depth - 1)

    parens = regexp_extract_all(
        regexp_replace(piece, _ALL_BUT_PARENTHESES, ""), lit("."), 0
    )
    return aggregate(parens, lit(0), update_depth) == 0
