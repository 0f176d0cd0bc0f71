"""Tests for secret detection. All credentials here are fake and grant no access."""

from __future__ import annotations

import random
import re

import pytest

from stencilmart.llm import queries
from stencilmart.llm.guess_cost import GuessModel
from tests.llm.brute_force import sha256

ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def build_expected_report(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    counts = (sum(span[2] == kind for span in spans) for kind, _, _ in SECRET_PATTERNS)
    return (
        doc_id,
        *counts,
        sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)),
    )


@pytest.mark.parametrize(
    "value, segments",
    [
        ("", []),
        ("P@ssw0rd", ["word"]),
        ("dragon1987-06-21", ["word", "date"]),
        ("xyzxyzxyzxyz", ["repeat"]),
        ("zxcvbnm", ["walk"]),
        ("k#9Qmonkeyasdfgh", ["brute", "word", "walk"]),
        ("Zr8!vN2q", ["brute"]),
    ],
)
def test_finds_minimum_cost_segmentation(value, segments):
    assert GuessModel().cheapest(value)[1] == segments


def test_patterns_and_dictionary_words_lower_guess_cost():
    model = GuessModel()
    assert model.cheapest("summer2019")[0] < 20 < 40 < model.cheapest("rmemsu9120")[0]
    assert (
        GuessModel(["zebrafish"]).cheapest("zebrafish")[0]
        < 5
        < model.cheapest("zebrafish")[0]
    )
    assert model.cheapest("ab" * 50_000)[0] < 30
