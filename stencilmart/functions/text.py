"""Column expressions for substituting placeholders and parsing repeat blocks.

Patterns containing ``${`` are passed as literals and never embedded in SQL strings, where Spark's
variable substitution would strip them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)

# Template syntax: placeholders, and the brace and angle-bracket forms of repeat block tags.
PLACEHOLDER = r"\$\{([A-Za-z0-9_]+)\}"
REPEAT_OPENER = r"\$\{repeat order=[0-9]+\}|<repeat order=[0-9]+>"
BRACE_CLOSER = "${/repeat}"
ANGLE_CLOSER = "</repeat>"


def placeholder(name: Column) -> Column:
    """Build the ``${name}`` placeholder for a template variable."""
    return concat(lit("${"), name, lit("}"))


def _apply_binding(text: Column, entry: Column) -> Column:
    return coalesce(replace(text, placeholder(entry["variable"]), entry["value"]), text)


def fill_placeholders(text: Column, bindings: Column) -> Column:
    """Substitute placeholders from an ``array<struct<variable, value>>``, one pass per binding.

    Names and values are treated literally. Bindings are applied in order, so the first binding
    for a name takes precedence and a value may reference later variables. Bindings containing a
    null are skipped, a null array is treated as empty, and unknown placeholders are left unchanged.
    """
    return coalesce(aggregate(bindings, text, _apply_binding), text)


def find_used_bindings(text: Column, bindings: Column) -> Column:
    """Return the 1-based positions of the bindings that :func:`fill_placeholders` substitutes."""

    def build_state(text: Column, position: Column, used: Column) -> Column:
        return struct(
            text.alias("text"), position.alias("position"), used.alias("used")
        )

    def update_state(state: Column, entry: Column) -> Column:
        text = state["text"]
        position = state["position"]
        used = state["used"]
        is_used = (
            text.contains(placeholder(entry["variable"])) & entry["value"].isNotNull()
        )
        used = when(is_used, array_append(used, position)).otherwise(used)
        return build_state(_apply_binding(text, entry), position + 1, used)

    return aggregate(
        bindings, build_state(text, lit(1), array().cast("array<int>")), update_state
    )["used"]


def fill_each(lines: Column, bindings: Column) -> Column:
    """Apply :func:`fill_placeholders` to each element of a non-empty array of newline-free lines.

    The lines are joined and processed as one string, which takes far fewer steps, unless a binding
    itself contains a newline.
    """
    bindings_have_newline = concat_ws(
        "", bindings["variable"], bindings["value"]
    ).contains("\n")
    filled_per_line = transform(lines, lambda line: fill_placeholders(line, bindings))
    filled_in_bulk = split(fill_placeholders(array_join(lines, "\n"), bindings), "\n")
    return when(bindings_have_newline, filled_per_line).otherwise(filled_in_bulk)


def fill_named(text: Column, values: Mapping[str, Column]) -> Column:
    """Like :func:`fill_placeholders`, but for names known at plan time, so Spark can use codegen."""
    for name, value in values.items():
        marker = lit("${" + name + "}")
        text = replace(text, marker, coalesce(value.cast("string"), marker))
    return text


def extract_placeholder_names(text: Column) -> Column:
    """Extract all placeholder names from the text, including duplicates."""
    return regexp_extract_all(text, lit(PLACEHOLDER), 1)


def has_repeat_opener(text: Column) -> Column:
    """Check whether a line opens a repeat block."""
    return text.contains("repeat order=") & text.rlike(REPEAT_OPENER)


def has_any_marker(text: Column) -> Column:
    """Check whether the text contains a placeholder or an opening or closing repeat tag."""
    return text.rlike(
        rf"{PLACEHOLDER}|(?:\$\{{|<)repeat order=|\$\{{/repeat\}}|{ANGLE_CLOSER}"
    )


@dataclass(frozen=True)
class RepeatBlock:
    """The parts of a line, split around its first repeat block.

    ``body`` and ``after`` are null if the block is unclosed. ``spec_no``, the repeat table number,
    is null if it overflows an int.
    """

    before: Column
    spec_no: Column
    body: Column
    after: Column


def parse_repeat_block(text: Column) -> RepeatBlock:
    """Parse the first repeat block in a line that satisfies :func:`has_repeat_opener`."""
    opener = regexp_extract(text, REPEAT_OPENER, 0)
    closer = when(opener.startswith("<"), lit(ANGLE_CLOSER)).otherwise(
        lit(BRACE_CLOSER)
    )
    parts = split(text, REPEAT_OPENER, 2)
    rest = get(parts, 1)
    closer_pos = nullif(F.position(closer, rest), lit(0))
    return RepeatBlock(
        before=get(parts, 0),
        spec_no=regexp_extract(opener, "[0-9]+", 0).try_cast("int"),
        body=substr(rest, lit(1), closer_pos - 1),
        after=substr(rest, closer_pos + length(closer)),
    )
