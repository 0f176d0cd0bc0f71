"""Tests for column expressions: scoring, IDs, lookback windows and placeholder substitution."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

from pyspark.sql.functions import col, lit

from stencilmart.audience.scoring import apply_model
from stencilmart.audience.settings import FEATURES, Model
from stencilmart.functions.dates import in_lookback
from stencilmart.functions.keys import key_shard, parse_id
from stencilmart.functions.scoring import (
    any_positive,
    count_positive,
    linear_score,
    logistic,
)
from stencilmart.functions.text import fill_placeholders, fill_named
from stencilmart.sources.dataset import BINDINGS_TYPE
from tests.support import assert_rows, collect_sorted_rows


def test_scores_match_decimal_arithmetic_for_all_feature_combinations(frame):
    def round_half_up(number: Decimal, places: int) -> Decimal:
        return number.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)

    model = Model()
    combinations = list(product(range(21), range(21), (0, 1), (0, 1)))
    expected = []
    with localcontext(prec=60):
        for features in combinations:
            terms = zip(
                [model.intercept, *model.weights.values()], [1, *features], strict=True
            )
            z = round_half_up(
                sum(Decimal(str(weight)) * value for weight, value in terms), 5
            )
            denominator = round_half_up(Decimal(1 + math.exp(-z)), 5)
            expected.append((*features, z, float(round_half_up(1 / denominator, 6))))
    features = frame(", ".join(f"{name} int" for name in FEATURES), *combinations)
    assert collect_sorted_rows(apply_model(features, model)) == expected


def test_linear_score_rounds_ties_away_from_zero(frame):
    scores = frame("x int", (1,), (-1,), (None,)).select(
        linear_score({"x": 0.000015}, 0)
    )
    assert_rows(scores, [(0.00002,), (-0.00002,), (None,)])


def test_logistic_saturates_at_zero_and_one(frame):
    scores = frame("z double", (-1e6,), (1e6,), (None,)).select(logistic(col("z")))
    assert collect_sorted_rows(scores) == [(0.0,), (1.0,), (None,)]


def test_positive_counts_treat_null_as_zero(frame):
    df = frame("a int, b int, c int", (2, None, 1), (0, -1, None))
    assert_rows(df.select(count_positive("abc"), any_positive("abc")), [(2, 1), (0, 0)])


def test_parse_id_accepts_only_ascii_digits_with_optional_space_padding(frame):
    cases = {" 007 ": 7, "9" * 18: 10**18 - 1}
    cases |= dict.fromkeys(["1" * 19, "7\t", "7\n", "-7", "7.0", "٧", "", None])
    df = frame("text string", *((text,) for text in cases))
    assert_rows(df.select("text", parse_id("text")), cases.items())


def test_negative_keys_map_to_non_negative_shards(frame):
    shards = frame("id bigint", (-7,), (7,), (None,)).select(key_shard("id", 5))
    assert_rows(shards, [(3,), (2,), (None,)])


def test_lookback_excludes_run_date_for_timestamps(frame):
    in_window = [(datetime(2025, 4, 21),), (datetime(2025, 4, 30, 23, 59),)]
    out_of_window = [(datetime(2025, 4, 20, 23, 59),), (datetime(2025, 5, 1),), (None,)]
    df = frame("at timestamp_ntz", *in_window, *out_of_window)
    assert_rows(df.where(in_lookback("at", date(2025, 5, 1), 10)), in_window)


def test_fill_placeholders_substitutes_literally_in_binding_order(frame):
    cases = [
        ("${a}-${c}", [("a", "${b}"), ("b", "$1\\")], "$1\\-${c}"),
        ("${a}", [("b", "x"), ("a", "${b}")], "${b}"),
        ("${a}", [("a", "first"), ("a", "second")], "first"),
        ("${a}", [("a", "${a}${a}")], "${a}${a}"),
        ("${a}", [None, ("a", None), (None, "x")], "${a}"),
        ("${abc}", [("a.c", "x"), ("ABC", "x")], "${abc}"),
        ("${a}", None, "${a}"),
    ]
    df = frame(f"text string, bindings {BINDINGS_TYPE}, expected string", *cases)
    assert df.where(
        ~fill_placeholders(col("text"), col("bindings")).eqNullSafe(df.expected)
    ).isEmpty()


def test_fill_named_keeps_placeholder_when_value_is_null(frame):
    df = frame("a string, b int", ("${b}!", 1), (None, None))
    filled = fill_named(lit("${a} ${b}"), {"a": col("a"), "b": col("b")})
    assert_rows(df.select(filled), [("1! 1",), ("${a} ${b}",)])
