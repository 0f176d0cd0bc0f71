"""Tests for typed parameters, multi-step scripts, the audit log and external databases."""

from __future__ import annotations

import uuid
from datetime import date

import pytest

from stencilmart.plans.audit import AuditLog
from stencilmart.plans.parameters import (
    ParameterError,
    parse_date,
    parse_int_list,
    read_parameters,
    run_query,
    parse_typed_bindings,
)
from stencilmart.plans.queries import param_query
from stencilmart.plans.scripts import (
    Step,
    StepFailedError,
    run_script,
    run_steps,
    parse_script_steps,
)
from stencilmart.session import session_option
from tests.support import assert_rows, get_physical_plan

PARAM_TYPES = {"day": parse_date, "sites": parse_int_list, "label": str}


def test_parameters_are_bound_as_values(spark, tmp_path):
    # The label is a synthetic SQL injection payload.
    label = "x' OR 1=1; -- ${gone} :day {t}"
    path = tmp_path / "run.tsv"
    rows = ["day\t'2025-05-01'", "sites\t(0,100)", f"label\t{label}", "label\tsecond"]
    path.write_text("\n".join(["variable\tvalue", *rows]))
    params = read_parameters(spark, str(path), PARAM_TYPES)
    result_df = run_query(
        spark, "SELECT :day - 1, array_contains(:sites, 100), :label", params
    )
    assert_rows(result_df, [(date(2025, 4, 30), True, label)])


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"day": None}, "no value for day"),
        ({"day": "May"}, "bad value for day"),
        ({"sites": "0) OR (1"}, "bad value for sites"),
        ({"typo": "1"}, "undeclared parameter typo"),
    ],
)
def test_rejects_invalid_parameters(change, complaint):
    raw_params = {"day": "2025-05-01", "sites": "0", "label": ""} | change
    with pytest.raises(ParameterError, match=complaint):
        parse_typed_bindings(
            [item for item in raw_params.items() if item[1] is not None], PARAM_TYPES
        )


def test_rejects_unbound_parameter_marker(spark):
    with pytest.raises(ParameterError, match=":missing"):
        run_query(spark, "SELECT :given, :missing", {"given": 1})


def test_run_script_returns_last_result_and_overwrites_log(spark, tmp_path):
    script = tmp_path / "job.sql"
    log_path = str(tmp_path / "log")
    script.write_text("select 1; select 2; select 3")
    run_script(spark, str(script), log_path)
    script.write_text(
        "select 1;; -- one; two\n/* ; */ select 'a;${b}' AS x, 2 AS x;\n-- the end"
    )
    assert_rows(run_script(spark, str(script), log_path), [("a;${b}", 2)])
    audit_df = AuditLog(spark, log_path).read()
    assert_rows(
        audit_df.select("step_no", "status", "row_count"), [(1, "ok", 1), (2, "ok", 1)]
    )
    transcript_df = (
        AuditLog(spark, log_path)
        .transcript()
        .where("row_no > 0")
        .select("statement_no", "reply")
    )
    assert_rows(transcript_df, [(1, "1"), (2, "a;${b}\t2")])
    assert all(log_path in path for path in transcript_df.inputFiles())


def test_result_preserves_row_order_and_types(spark):
    steps = parse_script_steps(
        "select id, repeat('x', int(id % 99)) from range(3000) order by id desc"
    )
    with session_option(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        result_df = run_steps(spark, steps)
    assert len(result_df.inputFiles()) > 1
    assert [row.id for row in result_df.collect()] == list(range(2999, -1, -1))
    special_types_df = run_steps(
        spark,
        parse_script_steps("select make_interval(0, 1, 0, 2) gap, null, array(null)"),
    )
    assert [dtype for _, dtype in special_types_df.dtypes] == [
        "interval",
        "void",
        "array<void>",
    ]
    assert_rows(
        special_types_df.selectExpr("date '2025-05-01' + gap"), [(date(2025, 6, 3),)]
    )


def test_audit_log_records_full_statements_errors_and_row_counts(
    spark, family, tmp_path
):
    table = family.table("t").sql_name
    script = tmp_path / "job.sql"
    log_path = str(tmp_path / "log")
    statements = [
        f"create table {table} using parquet as select * from range(3) /* {'long ' * 40}*/",
        f"with more as (select id from range(4)) -- insert into x\ninsert into {table} table more",
        f"insert overwrite {table} values (1), (2)",
        r"select raise_error('first line\nsecond line')",
    ]
    script.write_text(";".join(statements))
    with pytest.raises(StepFailedError):
        run_script(spark, str(script), log_path)
    audit_df = AuditLog(spark, log_path).read()
    assert_rows(
        audit_df.select("statement", "row_count"), zip(statements, [3, 4, 2, None])
    )
    assert (
        "first line\nsecond line" in audit_df.where("status = 'failed'").first().error
    )


def test_list_parameter_filter_is_pushed_down(spark, odd_folder):
    assert "In(site, [0,100])" in get_physical_plan(param_query(spark, odd_folder))


def test_scripts_support_spark_sql_quoting_and_compound_blocks(spark):
    quoted_script = r"select 0; select 'it\'s;' AS `a;b`, r'\' AS c;"
    assert_rows(run_steps(spark, parse_script_steps(quoted_script)), [("it's;", "\\")])
    block_script = (
        "-- counts up\nBEGIN DECLARE n INT DEFAULT 1; SET n = n + 1; SELECT n; END;\n"
    )
    assert_rows(run_steps(spark, parse_script_steps(block_script)), [(2,)])


def test_empty_script_returns_none(spark):
    assert run_steps(spark, parse_script_steps(" ;\n-- nothing\n;")) is None


@pytest.mark.parametrize(
    "broken", ["SELECT * FROM no_such_table", "SELECT 1 / id FROM range(1)"]
)
def test_on_error_stop_skips_remaining_steps_and_continue_runs_them(
    spark, family, tmp_path, broken
):
    table = family.table("t")
    log = AuditLog(spark, str(tmp_path))
    create_sql = (
        f"CREATE TABLE {table.sql_name} USING parquet AS SELECT * FROM range(3)"
    )
    steps = [Step("broken", broken), Step("store", create_sql)]
    with pytest.raises(StepFailedError, match="step 1"):
        run_steps(spark, steps, log, "stop")
    assert not table.exists()
    run_steps(spark, steps, log, "continue")
    assert_rows(
        log.read().selectExpr(
            "on_error", "step_name", "status", "row_count", "error > ''"
        ),
        [
            ("stop", "broken", "failed", None, True),
            ("stop", "store", "skipped", None, None),
            ("continue", "broken", "failed", None, True),
            ("continue", "store", "ok", 3, None),
        ],
    )
