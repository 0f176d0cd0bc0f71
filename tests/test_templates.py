"""Tests for template rendering, nested parameters, run levels and script validation."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from stencilmart.audience.templated import TEMPLATE
from stencilmart.sources.dataset import load_folder_tables
from stencilmart.sources.folders import read_text
from stencilmart.templates import queries
from stencilmart.templates.checks import find_structural_problems
from stencilmart.templates.expected_sql import RENDERED_SCRIPTS, TABLE_ACTIONS
from stencilmart.templates.job import (
    TemplateError,
    TemplateFolders,
    read_output,
    render_one,
    run_render_job,
)
from stencilmart.templates.levels import compute_run_levels
from stencilmart.templates.nesting import resolve_parameters
from stencilmart.templates.rendering import ScriptRenderer
from tests.support import assert_rows, connect_duckdb, get_physical_plan

ACTIONS_SCHEMA = (
    "template_id bigint, statement_no int, action string, table_name string"
)


def test_renders_single_template_from_handwritten_files(spark, tmp_path):
    template_path = tmp_path / "job.sql"
    ranks_path = tmp_path / "ranks.tsv"
    template_path.write_text(
        "select ${key}\n\n<repeat order=${n}>, c${i} as ${key}${i}</repeat>\n"
    )
    ranks_path.write_text("i\tkey\n1\tshadowed\n2\tshadowed\n")
    script = render_one(
        spark, str(template_path), [("key", "id"), ("n", "1")], [str(ranks_path)]
    )
    assert script == "select id\n, c1 as id1\n, c2 as id2\n"
    with pytest.raises(TemplateError, match=r"line 3: unknown_spec; unbound \$\{key\}"):
        render_one(spark, str(template_path), [("n", "2")], [str(ranks_path)])


def test_render_job_reports_errors_and_overwrites_output(spark, frame, tmp_path):
    inputs = TemplateFolders.under(str(tmp_path))
    output = str(tmp_path / "output")
    tables = {
        "template_lines": frame(
            "template_lines", (1, 1, "${a}"), (1, 2, "<repeat order=1>open")
        ),
        "repeat_rows": frame("repeat_rows", (1, 1, 1, [])),
    }
    for rows in (
        [(9, 1, [("a", "stale")])],
        [(5, 1, [("a", "")]), (6, None, None), (7, 2, [])],
    ):
        inputs.export(tables | {"param_sets": frame("param_sets", *rows)})
        scripts_df = run_render_job(spark, inputs, output)
    assert_rows(scripts_df, [(5, 1, "", 0)])
    assert_rows(
        read_output(spark, output, "malformed_repeats"), [(5, 1, 2, "unclosed")]
    )
    assert_rows(
        read_output(spark, output, "sets_without_template"), [(6, None), (7, 2)]
    )


def resolve(
    params: dict[str, str], name: str, ancestors: tuple[str, ...] = ()
) -> tuple | None:
    if name in ancestors:
        return None
    pattern = r"\$\{([A-Za-z0-9_]+)\}"
    references = set(re.findall(pattern, params[name])) & set(params)
    resolved = {ref: resolve(params, ref, (*ancestors, name)) for ref in references}
    if None in resolved.values():
        return None
    text = re.sub(pattern, lambda match: resolved.get(match[1], match)[0], params[name])
    return text, max((depth + 1 for _, depth in resolved.values()), default=0)


def test_nested_parameters_match_recursive_reference(spark, folder):
    expected = []
    for set_id, _, entries in load_folder_tables(spark, folder)["param_sets"].collect():
        valid_entries = [
            entry for entry in entries or [] if entry and None not in list(entry)
        ]
        params = dict(reversed(valid_entries))
        for name in params:
            result = resolve(params, name)
            expected.append((set_id, name, *(result or (None, None)), result is None))
    assert_rows(queries.resolve_nested_params(spark, folder), expected)


def test_unused_parameters_match_python_reference(spark, folder):
    tables = load_folder_tables(spark, folder)
    templates = defaultdict(list)
    expected = []
    for template_id, _, text in tables["template_lines"].collect():
        templates[template_id].append(text)
    for set_id, template_id, entries in tables["param_sets"].collect():
        lines, seen = templates[template_id], set()
        for entry_no, entry in enumerate(entries or [], 1):
            name, value = entry or (None, None)
            if name is None or value is None:
                expected.append((set_id, entry_no, name, "incomplete"))
                continue
            if not any(f"${{{name}}}" in line for line in lines):
                expected.append(
                    (set_id, entry_no, name, "repeated" if name in seen else "unused")
                )
            lines = [line.replace(f"${{{name}}}", value) for line in lines]
            seen.add(name)
    assert_rows(queries.unused_parameters(spark, folder), expected)


def test_nesting_has_no_depth_limit(frame):
    chain = [(f"v{i}", f"${{v{i + 1}}}.") for i in range(300)] + [("v300", "")]
    root_df = resolve_parameters(frame("param_sets", (1, 1, chain))).where(
        "variable = 'v0'"
    )
    assert_rows(root_df, [(1, "v0", "." * 300, 300, False)])


def test_run_levels_match_pairwise_reference(frame):
    rng, actions, expected = random.Random(5), [], []
    for template_id in range(5):
        preceding = []
        for statement_no in range(1, 150):
            action_types = rng.choices(["read", "read", "insert"], k=3)
            accesses = {(action, rng.choice("abcdefg")) for action in action_types}
            upstream_levels = [
                level
                for prior_accesses, level in preceding
                if any(
                    t == u and {a, b} != {"read"}
                    for a, t in accesses
                    for b, u in prior_accesses
                )
            ]
            preceding.append((accesses, max(upstream_levels, default=0) + 1))
            actions += [(template_id, statement_no, *access) for access in accesses]
            expected.append(
                (template_id, statement_no, len(upstream_levels), preceding[-1][1])
            )
    assert_rows(compute_run_levels(frame(ACTIONS_SCHEMA, *actions)), expected)


def test_run_levels_scale_to_long_dependency_chain(spark):
    expr = "inline(array(('insert', 'a'), ('update', 'b'))) AS (action, table_name)"
    df = spark.range(1, 100_001).selectExpr(
        "1L AS template_id", "int(id) statement_no", expr
    )
    valid_df = compute_run_levels(df).where(
        "level = statement_no AND depends_on = statement_no - 1"
    )
    assert valid_df.count() == 100_000


def test_run_levels_scale_to_many_temp_tables_and_two_hot_tables(spark):
    create_expr = "array(('create', concat('t', id DIV 2)))"
    access_expr = (
        "array(('read', concat('t', id DIV 2)), ('insert', 'a'), ('update', 'b'))"
    )
    expr = (
        f"inline(if(id % 2 = 0, {create_expr}, {access_expr})) AS (action, table_name)"
    )
    df = spark.range(60_000).selectExpr(
        "1L AS template_id", "int(id + 1) statement_no", expr
    )
    depth = "if(statement_no % 2 = 0, statement_no DIV 2, 0)"
    valid_df = compute_run_levels(df).where(
        f"depends_on = {depth} AND level = {depth} + 1"
    )
    assert valid_df.count() == 60_000


def test_expand_repeats_reports_malformed_blocks(spark, odd_folder, query_database):
    queries.expand_repeats(spark, odd_folder)
    malformed_df = query_database.table("malformed_repeats").read()
    assert not malformed_df.isEmpty()
    assert_rows(malformed_df, queries.repeat_block_errors(spark, odd_folder))


def find_structural_errors(script: str) -> list[tuple[int, str]]:
    """Tokenize a script and return its structural errors as (statement number, error) pairs."""
    statements, errors = [[]], []
    for token in re.findall(
        r"""(?s)'[^']*'?|"[^"]*"?|--[^\n]*|/\*.*?\*/|/\*.*|.""", script
    ):
        if token == ";":
            statements.append([])
        else:
            statements[-1].append(token)
    for tokens in filter(None, statements):
        last = tokens[-1]
        depths = list(accumulate((t == "(") - (t == ")") for t in tokens))
        marker_pattern = (
            r"(?a)\$\{\w+\}|\$\{repeat order=|<repeat order=|\$\{/repeat\}|</repeat>"
        )
        checks = {
            "unclosed_quote": last[0] in "'\"" and last.count(last[0]) == 1,
            "unclosed_comment": last.startswith("/*") and not last[2:].endswith("*/"),
            "unbalanced_parentheses": min(depths) < 0 or depths[-1] != 0,
            "leftover_marker": re.search(marker_pattern, "".join(tokens)),
        }
        has_code = any(
            t.strip(" \t\n") and not t.startswith(("--", "/*")) for t in tokens
        )
        if has_code or checks["unclosed_comment"]:
            errors.append([name for name, failed in checks.items() if failed])
    return [
        (statement_no, name)
        for statement_no, names in enumerate(errors, 1)
        for name in names
    ]


def test_structural_errors_match_tokenizer_reference(spark, folder):
    scripts = connect_duckdb(folder).sql(RENDERED_SCRIPTS).fetchall()
    expected = [
        (*row[:2], *error)
        for row in scripts
        for error in find_structural_errors(row[2])
    ]
    assert_rows(queries.check_script_structure(spark, folder), expected)


def test_bundled_template_is_well_formed_after_substitution(spark, frame):
    rendered = re.sub(r"\$\{[^}]*\}", "x", read_text(spark, TEMPLATE))
    schema = "set_id int, template_id int, line_no int, row_no int, line_text string"
    chunks_df = frame(
        schema, (1, 1, 1, 0, rendered), (2, 1, 1, 0, "commit; a)(')'; /* open")
    )
    expected = [(2, 1, 2, "unbalanced_parentheses"), (2, 1, 3, "unclosed_comment")]
    assert_rows(find_structural_problems(chunks_df), expected)


def test_conflict_groups_match_connected_components_reference(spark, folder):
    conn = connect_duckdb(folder)
    conn.sql(RENDERED_SCRIPTS).create("rendered")
    lines_sql = """(SELECT set_id AS template_id, generate_subscripts(parts, 1) AS line_no,
        unnest(parts) AS line_text
        FROM (SELECT *, split(script, chr(10)) AS parts FROM rendered))"""
    actions = conn.sql(TABLE_ACTIONS.replace("template_lines", lines_sql)).fetchall()
    groups = {
        set_id: set_id
        for (set_id,) in conn.sql("SELECT set_id FROM rendered").fetchall()
    }
    sets_by_table = defaultdict(set)
    shared_counts = Counter()
    for set_id, _, _, table in actions:
        sets_by_table[table].add(set_id)
    for table in {table for _, _, action, table in actions if action != "read"}:
        if len(sets_by_table[table]) > 1:
            shared_counts.update(sets_by_table[table])
            merged = {groups[set_id] for set_id in sets_by_table[table]}
            groups = {
                set_id: min(merged) if gid in merged else gid
                for set_id, gid in groups.items()
            }
    sizes = Counter(groups.values())
    expected = [
        (set_id, gid, sizes[gid], shared_counts[set_id])
        for set_id, gid in groups.items()
    ]
    assert_rows(queries.script_conflict_groups(spark, folder), expected)


def test_renderer_substitutes_once_and_shuffles_repeated_lines_in_chunks(frame):
    template_lines = ["head ${p}", "<repeat order=1>${v}</repeat>", "tail"]
    values = [f"row {i}" if i % 7 else "" for i in range(1, 2501)]
    renderer = ScriptRenderer(
        frame(
            "template_lines",
            *((1, i, text) for i, text in enumerate(template_lines, 1)),
        ),
        frame("param_sets", (5, 1, [("p", "x")])),
        frame(
            "repeat_rows",
            *((1, 1, i, [("v", value)]) for i, value in enumerate(values, 1)),
        ),
    )
    expected_lines = ["head x", *filter(None, values), "tail"]
    assert_rows(
        renderer.scripts(),
        [(5, 1, "\n".join(expected_lines) + "\n", len(expected_lines))],
    )
    assert renderer.passages().count() == 5
    plan = get_physical_plan(renderer.scripts())
    assert "params" not in plan
    assert plan.count("hashpartitioning(set_id") == 1
