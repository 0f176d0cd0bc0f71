"""Run SQL statements sequentially and log each outcome."""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from stencilmart.functions.sql_text import (
    BLANKS,
    LEADING_COMMENTS_PATTERN,
    STATEMENT_PATTERN,
    SPARK_STATEMENT_PATTERN,
    SPARK_QUOTE_OR_COMMENT_PATTERN,
)
from stencilmart.plans.audit import AuditLog, StepOutcome
from stencilmart.plans.parameters import ParameterError, check_markers_bound, run_query
from stencilmart.plans.replies import StoredResult, write_result
from stencilmart.session import session_option
from stencilmart.sources.folders import ScratchFolder, publish_version, read_text
from stencilmart.sources.jdbc import ExternalDatabase

StatementExecutor = Callable[[str], DataFrame | int | None]
"""Runs one statement and returns its result set or, if known, the number of rows written."""

_WRITE_PATTERN = re.compile(
    rf"(?is){SPARK_QUOTE_OR_COMMENT_PATTERN}"
    r"|\b(?:(?P<adds>insert\s+into(?:\s+table\b)?|create\s+table\s+if\s+not\s+exists)"
    r"|insert\s+overwrite(?:\s+table\b)?+(?!\s+(?:local\s+)?directory\b)"
    r"|(?<!show\s)create(?:\s+or\s+replace)?\s+table)"
    r"\s+(?P<table>identifier\s*\((?:'[^']*'|\([^()]*\)|[^()'])*\)|(?:`[^`]*`|[\w.])+)"
    r"(?P<in_part>\s+partition\s*\()?"
)


@dataclass(frozen=True)
class Step:
    """A SQL statement with a human-readable name for the audit log."""

    name: str
    sql: str


class StepFailedError(RuntimeError):
    """A job stopped at a failed step."""

    def __init__(self, outcome: StepOutcome) -> None:
        super().__init__(
            f"step {outcome.step_no} ({outcome.step_name}) failed: {outcome.error}"
        )
        self.outcome = outcome


def parse_script_steps(script: str, spark_sql: bool = True) -> list[Step]:
    """Split a script on semicolons outside quotes and comments, skipping empty statements.

    If ``spark_sql`` is true, quoting follows Spark's rules and a script that starts with ``BEGIN``
    is one compound statement. Otherwise quoting follows standard SQL, where a backslash is not an
    escape character. Each step is named after the first word of its statement.
    """
    script = script.replace("\r\n", "\n")
    if spark_sql and re.match(rf"{LEADING_COMMENTS_PATTERN}(?i:begin)\b", script):
        return [Step("compound statement", script)]
    steps = []
    for statement in re.findall(
        SPARK_STATEMENT_PATTERN if spark_sql else STATEMENT_PATTERN, script
    ):
        if code := re.sub(LEADING_COMMENTS_PATTERN, "", statement):
            steps.append(
                Step(re.match(r"\w*", code)[0].lower(), statement.strip(BLANKS))
            )
    return steps


def make_spark_executor(
    spark: SparkSession, values: Mapping[str, Any] | None = None
) -> StatementExecutor:
    """Return a function that runs Spark SQL statements with ``values`` bound to ``:name`` markers.

    Spark does not report affected rows for a write, so the target table is counted before and
    after. This cannot give a row count for a statement that overwrites only some partitions.
    """

    def run_sql(sql: str) -> DataFrame:
        # Disable variable substitution, which would silently remove any ${...} from the statement.
        with session_option(spark, "spark.sql.variable.substitute", "false"):
            return run_query(spark, sql, values or {})

    def count_rows(table: str) -> int:
        try:
            return run_sql(f"SELECT * FROM {table}").count()
        except AnalysisException:
            return 0

    def execute(sql: str) -> DataFrame | int | None:
        write_match = next(
            (match for match in _WRITE_PATTERN.finditer(sql) if match["table"]), None
        )
        count_before = (
            count_rows(write_match["table"])
            if write_match and write_match["adds"]
            else 0
        )
        result_df = run_sql(sql)
        if result_df.columns:
            return result_df
        is_countable = write_match and (
            write_match["adds"] or not write_match["in_part"]
        )
        return count_rows(write_match["table"]) - count_before if is_countable else None

    return execute


def run_steps(
    spark: SparkSession,
    steps: Sequence[Step],
    log: AuditLog | None = None,
    on_error: str = "stop",
    execute: StatementExecutor | None = None,
) -> DataFrame | None:
    """Run steps sequentially and return the last query result, or ``None`` if a later step failed.

    Each result is materialised in the log when its step runs, with row order preserved, so it
    reflects the data at that point and stays readable if later steps drop its source tables.
    With ``on_error="stop"``, the steps after a failure are logged as skipped and
    :class:`StepFailedError` is raised; with ``"continue"`` they still run.
    """
    if on_error not in ("stop", "continue"):
        raise ValueError("on_error must be 'stop' or 'continue'")
    execute = execute or make_spark_executor(spark)
    run_folder = ScratchFolder(spark, "run")
    log = log or AuditLog(spark, run_folder.path)
    last_result = None
    fatal_error = None
    for step_no, step in enumerate(steps, 1):
        outcome = StepOutcome(run_folder.name, on_error, step_no, step.name, step.sql)
        if fatal_error is None:
            start_time = time.monotonic()
            try:
                stored_result, outcome = _run_step(spark, execute, outcome, log)
                last_result = stored_result or last_result
            except (PySparkException, Py4JJavaError, ParameterError) as error:
                last_result, outcome = None, replace(
                    outcome, status="failed", error=_describe(error)
                )
                fatal_error = StepFailedError(outcome) if on_error == "stop" else None
            outcome = replace(outcome, seconds=time.monotonic() - start_time)
        log.append(outcome)
    if fatal_error is not None:
        raise fatal_error
    return last_result and last_result.read()


def run_script(
    spark: SparkSession,
    script_file: str,
    log_folder: str | None = None,
    on_error: str = "stop",
    values: Mapping[str, Any] | None = None,
    database: ExternalDatabase | None = None,
    output: str | None = None,
) -> DataFrame | None:
    """Run a script file with :func:`run_steps`. Its log supersedes the one in ``log_folder``.

    The script runs in ``database`` if given, otherwise in Spark with ``values`` bound to its
    ``:name`` markers. In Spark, an unbound marker raises before any statement runs. The last query
    result is returned and, if ``output`` is given, published there as a new version that
    :class:`StoredResult` can read.
    """
    if database is not None and values:
        raise ValueError(
            "values are bound only in Spark; render them into the script instead"
        )
    script = read_text(spark, script_file)
    if database is None:
        check_markers_bound(script, values or {})
    steps = parse_script_steps(script, spark_sql=database is None)
    log = None if log_folder is None else AuditLog.replacing(spark, log_folder)
    with (
        database.statements()
        if database
        else nullcontext(make_spark_executor(spark, values))
    ) as execute:
        result_df = run_steps(spark, steps, log, on_error, execute)
    if output is not None:
        if result_df is None:
            raise ValueError(f"{script_file} left no reply to write to {output}")
        with publish_version(spark, output) as version_path:
            write_result(result_df, version_path)
    return result_df


def _run_step(
    spark: SparkSession, execute: StatementExecutor, outcome: StepOutcome, log: AuditLog
) -> tuple[StoredResult | None, StepOutcome]:
    result = execute(outcome.statement)
    if not isinstance(result, DataFrame):
        return None, replace(outcome, status="ok", row_count=result)
    result_name = f"{outcome.run_id}-{outcome.step_no:06d}"
    write_result(result, log.reply_path(result_name))
    stored_result = StoredResult(spark, log.reply_path(result_name))
    return stored_result, replace(
        outcome, status="ok", row_count=stored_result.count(), reply_name=result_name
    )


def _describe(error: Exception) -> str:
    return str(error).strip() or type(error).__name__
