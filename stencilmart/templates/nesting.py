"""Resolve parameters whose values reference other parameters in the same set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    coalesce,
    expr,
    forall,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from stencilmart.functions.text import PLACEHOLDER, placeholder

_TOKEN_PATTERN = rf"{PLACEHOLDER}|[^$]+|\$"
_RESULTS_TYPE = "array<struct<resolved: string, depth: int>>"


def _get_first_bindings(param_sets: DataFrame) -> DataFrame:
    """Return each set's bound ``names``, with the first non-null value of each in ``texts``."""
    non_null = (
        "filter(params, p -> p.variable IS NOT NULL AND p.value IS NOT NULL) AS usable"
    )
    entries = param_sets.selectExpr("set_id", non_null).select(
        "set_id", "usable.variable", "usable.value"
    )
    first_value = "element_at(value, int(array_position(variable, name)))"
    with_names = entries.withColumn("names", array_distinct("variable"))
    return with_names.selectExpr(
        "set_id", "names", f"transform(names, name -> {first_value}) AS texts"
    )


def _tokenize(text: Column) -> Column:
    """Split a value at its placeholders; ``link`` is the referenced variable's index, or -1."""

    def build_token(part: Column) -> Column:
        variable_index = array_position("markers", part).cast("int") - 1
        return struct(part.alias("text"), variable_index.alias("link"))

    parts = when(text.contains("${"), regexp_extract_all(text, lit(_TOKEN_PATTERN), 0))
    return transform(parts.otherwise(array(text)), build_token)


def _resolve_ready_variables(results: Column, depth: Column) -> Column:
    """Resolve variables whose dependencies are all resolved. ``depth`` is the iteration number."""

    def lookup_value(token: Column) -> Column:
        return get(results, token["link"])["resolved"]

    def try_resolve(tokens: Column, previous: Column) -> Column:
        is_ready = forall(
            tokens, lambda token: (token["link"] < 0) | lookup_value(token).isNotNull()
        )
        parts = transform(
            tokens, lambda token: coalesce(lookup_value(token), token["text"])
        )
        result = struct(array_join(parts, "").alias("resolved"), depth.alias("depth"))
        return coalesce(previous, when(is_ready, result))

    made_progress = coalesce(array_max(results["depth"]), lit(-1)) == depth - 1
    return when(made_progress, zip_with("tokens", results, try_resolve)).otherwise(
        results
    )


def resolve_parameters(param_sets: DataFrame) -> DataFrame:
    """Return ``(set_id, variable, resolved, depth, cyclic)`` for every bound variable in each set.

    Values may reference variables in any order and to any depth; unknown placeholders stay as text.
    A variable that is in or depends on a cycle never resolves, and is returned as ``cyclic`` with
    nulls. Each set is one row, so resolution needs no shuffle.
    """
    bindings = _get_first_bindings(param_sets).withColumn(
        "markers", transform("names", placeholder)
    )
    tokenized = bindings.withColumn("tokens", transform("texts", _tokenize))
    unresolved = expr("transform(names, name -> null)").cast(_RESULTS_TYPE)
    max_depth = size(F.filter("texts", lambda text: text.contains("${")))
    results = aggregate(
        sequence(lit(0), max_depth), unresolved, _resolve_ready_variables
    )
    variables = tokenized.withColumn("results", results).selectExpr(
        "set_id", "inline(arrays_zip(names, results))"
    )
    return variables.selectExpr(
        "set_id", "names AS variable", "results.*", "results IS NULL AS cyclic"
    )
