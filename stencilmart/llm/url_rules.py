"""URL allow and block rules, matched with a sort-merge range join in pure Spark SQL.

Reversing its labels turns ``example.net`` into the key ``net.example.``, and the keys of all its
subdomains fall between that key and ``net.example/``. These intervals are nested or disjoint, so
URLs and rules are sorted together and a single sweep maintains a stack of open intervals, with one
slot per nesting depth. The key space is range-partitioned so that the sweeps run in parallel.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    last,
    length,
    lit,
    raise_error,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from stencilmart.functions.keys import range_shard
from stencilmart.session import target_task_count

RULE_SCHEMA = "action string, host string, path string"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 8
_MAX_RANGES = 50_000
_MAX_BOUND_CHARS = 300


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def parse_url(url: Column) -> tuple[Column, Column]:
    """Extract the lowercased host after the first ``://`` and the path; both empty if no match."""
    host, path = (
        coalesce(regexp_extract(url, _URL_PATTERN, group), lit("")) for group in (1, 2)
    )
    return _ascii_lower(host), path


def reversed_host_key(host: Column) -> Column:
    """Return the host with its labels reversed and no trailing dot."""
    return array_join(reverse(split(host, r"\.")), ".")


def _build_host_intervals(rules: DataFrame) -> DataFrame:
    """Group rules into one row per host, with its ``[key, end)`` interval, depth and rules."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    action_error = raise_error(lit("the action of a URL rule must be allow or block"))
    action = when(col("action").isin("allow", "block"), col("action")).otherwise(
        action_error
    )
    name = concat(host, path)
    rule = struct(
        length(name).alias("length"),
        action.alias("action"),
        name.alias("name"),
        path.alias("path"),
    )
    by_host = rules.where("host != '' AND action IS NOT NULL").groupBy(
        reversed_host_key(host).alias("labels")
    )
    return by_host.agg(collect_set(rule).alias("rules")).selectExpr(
        "labels || '.' AS key",
        "labels || '/' AS end",
        "size(split(labels, '[.]')) AS depth",
        "rules",
    )


def _sample_range_bounds(probes: DataFrame) -> list[str]:
    """Sample sorted bounds for evenly sized URL ranges. They affect balance, not the result."""
    num_ranges = min(
        _RANGES_PER_TASK * target_task_count(probes.sparkSession), _MAX_RANGES
    )
    keys = probes.select(substring("key", 1, _MAX_BOUND_CHARS).alias("key"))
    sample = (
        keys.orderBy(xxhash64("key")).limit(num_ranges * _SAMPLES_PER_RANGE).collect()
    )
    return sorted(row.key for row in sample)[::_SAMPLES_PER_RANGE]


def _open_intervals(depths: list[int]) -> Column:
    """Return each row's interval stack: the latest interval at each depth, if it is still open."""
    window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    entries = (when(col("depth") == depth, struct("end", "rules")) for depth in depths)
    latest_by_depth = array(
        *(last(entry, ignorenulls=True).over(window) for entry in entries)
    )
    return F.filter(latest_by_depth, lambda interval: col("key") < interval.end)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the applied ``rule`` and the ``verdict``.

    ``rules`` follows :data:`RULE_SCHEMA` and may be large, as it is sort-merged, not broadcast. A
    rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match (host plus path) takes precedence, and block wins ties. If no rule matches, as
    with a null or empty URL, ``rule`` is null and the verdict is ``default``. A null rule path
    matches every path. Rules are deduplicated, and those without a host or action are ignored.

    Each input row, including duplicates and regardless of URL length, produces one output row with
    its other columns unchanged. Existing columns with the output names are overwritten.
    ``id_column`` is nullable and only salts the key to spread a skewed host or URL across ranges.
    """
    host, path = parse_url(col("url"))
    salted_key = concat(
        reversed_host_key(host), lit("./"), F.hex(F.hash("url", id_column))
    )
    probes = pages.select(
        struct("*").alias("page"), salted_key.alias("key"), path.alias("path")
    )
    intervals = _build_host_intervals(rules)
    bounds = _sample_range_bounds(probes)
    depths = sorted(
        row.depth for row in intervals.select("depth").distinct().collect()
    ) or [1]
    first_range, last_range = (
        range_shard(col(column), bounds, "string") for column in ("key", "end")
    )
    interval_starts = intervals.withColumn(
        "range", explode(sequence(first_range, last_range))
    )
    events = probes.withColumn("range", first_range).unionByName(
        interval_starts, allowMissingColumns=True
    )
    candidates = events.withColumn("stack", _open_intervals(depths)).where(
        "depth IS NULL"
    )
    matching_rules = F.filter(
        flatten("stack.rules"), lambda rule: col("path").startswith(rule.path)
    )
    best_matches = candidates.select(
        "page", "path", array_max(matching_rules).alias("winner")
    )
    page = (
        col("page")
        .withField("host", parse_url(col("page.url"))[0])
        .withField("path", col("path"))
        .withField("rule", col("winner.name"))
        .withField("verdict", coalesce("winner.action", lit(default)))
    )
    return best_matches.select(page.alias("page")).select("page.*")
