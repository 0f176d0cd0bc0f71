"""Tests for URL filtering with nested allow and block rules."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.errors import PySparkException

from stencilmart.llm import queries
from stencilmart.llm.url_rules import RULE_SCHEMA, apply_url_rules
from tests.llm.brute_force import ascii_lower
from tests.support import assert_rows, get_physical_plan

RESULT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def compute_expected_verdict(page_id, url, rules, default="allow"):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(rule_host + prefix), action, rule_host + prefix)
        for action, rule_host, prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, default, None))
    return page_id, host, path, rule, verdict


def test_sample_urls_match_reference_without_python_udfs(spark, sample):
    pages = (
        spark.read.parquet(f"{sample}/pages.parquet").select("page_id", "url").collect()
    )
    verdicts_df = queries.url_verdicts(spark, sample)
    plan = get_physical_plan(verdicts_df)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition|html", plan)
    assert_rows(
        verdicts_df,
        [compute_expected_verdict(*page, queries.URL_RULES) for page in pages],
    )


def test_handles_many_nested_rules_and_skewed_urls(frame):
    rng = random.Random(5)

    def random_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "b", "é"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(rng.choices(["/", "/x", "y"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(150)
    ]
    urls = [
        f"http://{random_host().upper()}/{random_path()}?q=/x" for _ in range(600)
    ] + ["ftp://b.a/x"] * 300
    pages_df = frame("page_id bigint, url string", *enumerate(urls))
    result_df = apply_url_rules(
        pages_df, frame(RULE_SCHEMA, *rules), default="block"
    ).select(RESULT_COLUMNS)
    assert_rows(
        result_df,
        [compute_expected_verdict(*page, rules, "block") for page in enumerate(urls)],
    )


def test_handles_edge_case_rows(frame):
    schema = "page_id bigint, url string, host int, key string, `page.path` string"
    urls = [None, "", "example.net/", "://", "http://net", "http://notexample.net/en/"]
    urls += [
        "x://A.Example.NET/en/#/",
        "http://example.net:80/",
        "http://a.org/fr/" + "x" * 10**6,
    ]
    rows = [*enumerate(urls), (None, "http://net/?u=http://a.org/fr/"), (2, urls[2])]
    rules_df = frame(
        RULE_SCHEMA, *queries.URL_RULES * 2, (None, "org", "/"), ("block", None, None)
    )
    pages_df = frame(schema, *((*row, 1, "mine", None) for row in rows))
    expected = [
        (*compute_expected_verdict(*row, queries.URL_RULES), "mine") for row in rows
    ]
    assert_rows(
        apply_url_rules(pages_df, rules_df).select(*RESULT_COLUMNS, "key"), expected
    )
    default_verdicts_df = apply_url_rules(pages_df, frame(RULE_SCHEMA))
    assert_rows(
        default_verdicts_df.select(RESULT_COLUMNS),
        [compute_expected_verdict(*row, []) for row in rows],
    )
    assert apply_url_rules(frame(schema), rules_df).collect() == []
    with pytest.raises(PySparkException, match="allow or block"):
        apply_url_rules(pages_df, frame(RULE_SCHEMA, ("deny", "net", "/"))).collect()
