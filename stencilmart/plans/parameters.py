"""Read typed parameters from files and bind them to queries."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stencilmart.functions.sql_text import SPARK_QUOTE_OR_COMMENT_PATTERN
from stencilmart.sources.tables import TableFamily
from stencilmart.sources.tsv import read_control_table, write_control_table

ParameterTypes = Mapping[str, Callable[[str], Any]]
"""Maps each variable to a parser that raises ``ValueError`` on invalid input."""

_HEADER = ("variable", "value")
_MARKER_PATTERN = re.compile(
    rf"(?s){SPARK_QUOTE_OR_COMMENT_PATTERN}|(?<![\w:`)\]]):([A-Za-z_]\w*)"
)
_LIST_MARKER_PATTERN = re.compile(
    rf"(?s){SPARK_QUOTE_OR_COMMENT_PATTERN}|\b(?i:in)\s*\(\s*:(\w+)\s*\)"
)


class ParameterError(ValueError):
    """A parameter is missing, unknown or not of its declared type."""


def parse_date(text: str) -> date:
    """Parse a date such as ``2025-05-01``, optionally in single quotes."""
    return date.fromisoformat(text.strip().strip("'"))


def parse_int_list(text: str) -> tuple[int, ...]:
    """Parse a list such as ``0, 100``, optionally in parentheses. Blank input returns ``()``."""
    return tuple(
        map(int, parse_text_list(text.strip().removeprefix("(").removesuffix(")")))
    )


def parse_text_list(text: str) -> tuple[str, ...]:
    """Parse a list such as ``leaf, brand``. Blank input returns ``()``."""
    return tuple(item.strip() for item in text.split(",")) if text.strip() else ()


def parse_number(text: str) -> float:
    """Parse a finite decimal number."""
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text!r} is not finite")
    return number


PARSERS_BY_TYPE = {
    "text": str,
    "int": int,
    "number": parse_number,
    "date": parse_date,
    "int_list": parse_int_list,
    "text_list": parse_text_list,
}


def parse_annotated_bindings(bindings: Iterable[tuple[str, str]]) -> dict[str, Any]:
    """Parse bindings whose variables carry a type annotation, such as ``sites:int_list``.

    The type must be a key of :data:`PARSERS_BY_TYPE` and defaults to text. If a variable is
    duplicated, its first occurrence is used.
    """
    parsers, unannotated_bindings = {}, []
    for variable, text in bindings:
        name, _, type_name = variable.partition(":")
        if type_name and type_name not in PARSERS_BY_TYPE:
            raise ParameterError(
                f"the type of {name} must be one of {', '.join(PARSERS_BY_TYPE)}"
            )
        parsers.setdefault(name, PARSERS_BY_TYPE[type_name or "text"])
        unannotated_bindings.append((name, text))
    return parse_typed_bindings(unannotated_bindings, parsers)


def read_bindings(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Read a ``variable``/``value`` TSV file as string pairs, in file order."""
    rows = read_control_table(spark, path)
    if rows and not set(_HEADER) <= set(rows[0]):
        raise ParameterError(f"{path} needs the columns {' and '.join(_HEADER)}")
    return [(row["variable"], row["value"]) for row in rows]


def parse_typed_bindings(
    bindings: Sequence[tuple[str, str]],
    parsers: ParameterTypes,
    optional: Collection[str] = (),
) -> dict[str, Any]:
    """Parse bindings into their declared types, using the first occurrence of each variable."""
    raw_values = dict(reversed(bindings))
    if missing := set(parsers) - set(optional) - set(raw_values):
        raise ParameterError(f"no value for {', '.join(sorted(missing))}")
    if unknown := set(raw_values) - set(parsers):
        raise ParameterError(f"undeclared parameter {', '.join(sorted(unknown))}")
    values = {}
    for variable, text in raw_values.items():
        try:
            values[variable] = parsers[variable](text)
        except ValueError as error:
            raise ParameterError(f"bad value for {variable}: {error}") from error
    return values


def read_parameters(
    spark: SparkSession,
    path: str,
    parsers: ParameterTypes,
    optional: Collection[str] = (),
) -> dict[str, Any]:
    """Read a parameter file, raising on missing or undeclared variables and invalid values."""
    return parse_typed_bindings(read_bindings(spark, path), parsers, optional)


def format_value(value: object) -> str:
    """Format a value for a parameter file. Lists are joined with commas."""
    return (
        ", ".join(map(str, value)) if isinstance(value, (list, tuple)) else str(value)
    )


def write_parameters(
    spark: SparkSession, path: str, values: Mapping[str, object]
) -> str:
    """Write a new parameter file and return its path."""
    write_control_table(
        spark, path, _HEADER, [(k, format_value(v)) for k, v in values.items()]
    )
    return path


def check_markers_bound(sql: str, bound_names: Collection[str]) -> None:
    """Raise if a ``:name`` parameter marker outside quotes and comments is unbound."""
    if unbound := set(_MARKER_PATTERN.findall(sql)) - {"", *bound_names}:
        raise ParameterError(f"no value for :{', :'.join(sorted(unbound))}")


def run_query(
    spark: SparkSession, sql: str, values: Mapping[str, Any], **tables: DataFrame
) -> DataFrame:
    """Run SQL, binding ``values`` to ``:name`` markers and ``tables`` to ``{name}`` placeholders.

    Values are bound after parsing, so they cannot change the query's structure. In
    ``column IN (:name)``, a list or tuple expands to one marker per item to allow predicate
    pushdown; anywhere else it is bound as an array.
    """
    sql_args = {k: list(v) if isinstance(v, tuple) else v for k, v in values.items()}

    def expand_list_marker(match: re.Match) -> str:
        if not isinstance(items := sql_args.get(match[1]), list):
            return match[0]
        item_args = {f"{match[1]}__{index}": item for index, item in enumerate(items)}
        sql_args.update(item_args)
        return f"IN ({', '.join(f':{name}' for name in item_args) or 'SELECT null WHERE false'})"

    try:
        return spark.sql(
            _LIST_MARKER_PATTERN.sub(expand_list_marker, sql), args=sql_args, **tables
        )
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        raise ParameterError(
            f"no value for :{error.getMessageParameters()['name']}"
        ) from error


def run_on_family(
    family: TableFamily,
    sql: str,
    table_names: Collection[str],
    values: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL against a table family, binding ``IDENTIFIER(:name)`` for each of ``table_names``."""
    identifiers = {name: family.table(name).sql_name for name in table_names}
    return run_query(family.spark, sql, {**(values or {}), **identifiers})
