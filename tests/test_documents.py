"""Tests for document assembly and splitting against a pure-Python reference implementation."""

from __future__ import annotations

import random

import pytest

from stencilmart.operators import documents
from stencilmart.operators.documents import (
    assemble_documents,
    separator_split_rule,
    split_documents,
)
from stencilmart.plans.scripts import parse_script_steps
from stencilmart.templates.statements import (
    split_on_semicolons,
    split_runnable_statements,
)
from tests.odd_tables import SQL_TOKENS
from tests.support import assert_rows, scan_statements

KEY_COLUMNS = ["template_id"]


@pytest.fixture(scope="module")
def garbled():
    """Generate synthetic documents from random SQL tokens."""
    rng = random.Random(7)

    def generate_line() -> str:
        return "".join(rng.choices(SQL_TOKENS, k=rng.randint(0, 4)))

    return {
        key: [generate_line() for _ in range(rng.randint(1, 25))] for key in range(400)
    }


def make_numbered_rows(texts: dict[int, list[str]]) -> list[tuple]:
    return [
        (key, pos, text)
        for key, parts in texts.items()
        for pos, text in enumerate(parts, 1)
    ]


def join_script_lines(lines: list[str]) -> str:
    return "".join(f"{line}\n" for line in lines if line)


@pytest.mark.parametrize("chunk_lines", [1, 4, 1024])
def test_splitting_is_independent_of_chunk_size(
    frame, garbled, monkeypatch, chunk_lines
):
    monkeypatch.setattr(documents, "CHUNK_LINES", chunk_lines)
    lines = frame("template_lines", *make_numbered_rows(garbled))
    scripts = {key: join_script_lines(parts) for key, parts in garbled.items()}
    naive_splits = {
        key: [p for p in text.split(";") if len(p) > 10]
        for key, text in scripts.items()
    }
    quote_aware_splits = {key: scan_statements(text) for key, text in scripts.items()}

    assert_rows(
        assemble_documents(lines, KEY_COLUMNS).drop("line_count"), scripts.items()
    )
    assert_rows(
        split_on_semicolons(lines, KEY_COLUMNS), make_numbered_rows(naive_splits)
    )
    assert_rows(
        split_runnable_statements(lines, KEY_COLUMNS),
        make_numbered_rows(quote_aware_splits),
    )


def test_parse_script_steps_matches_reference_splitter(garbled):
    for script in map(join_script_lines, garbled.values()):
        steps = parse_script_steps(script, spark_sql=False)
        assert [step.sql for step in steps] == scan_statements(script)


def test_only_empty_lines_are_dropped(frame):
    lines = frame(
        "template_lines", *make_numbered_rows({1: ["a", "", " ", "b"], 2: ["", ""]})
    )
    assert_rows(
        assemble_documents(lines, KEY_COLUMNS), [(1, "a\n \nb\n", 3), (2, "", 0)]
    )


def test_min_fragment_length_is_measured_in_code_points(frame):
    lines = frame("template_lines", (1, 1, "🎈" * 10 + ";" + "🎈" * 11 + ";"))
    assert_rows(split_on_semicolons(lines, KEY_COLUMNS), [(1, 1, "🎈" * 11)])


@pytest.mark.parametrize("separator", [".", "\\E|", "🎈"])
def test_separator_is_matched_literally(frame, separator):
    lines = frame("template_lines", (1, 1, f"a{separator}b"))
    assert_rows(
        split_documents(lines, KEY_COLUMNS, separator_split_rule(separator)),
        [(1, 1, "a"), (1, 2, "b\n")],
    )


def test_statement_with_many_quotes_and_comments_stays_intact(frame):
    statement = "/**/ " * 50_000 + "select " + "';' - " * 50_000 + "1"
    lines = frame("template_lines", (1, 1, f"{statement};x"))
    assert_rows(
        split_runnable_statements(lines, KEY_COLUMNS), [(1, 1, statement), (1, 2, "x")]
    )
