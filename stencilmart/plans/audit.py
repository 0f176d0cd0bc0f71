"""A persistent audit log of a job's step outcomes and query results."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from stencilmart.operators.relational import union_all
from stencilmart.plans.replies import StoredResult
from stencilmart.sources.folders import latest_version_path, publish_version, write_text

_AUDIT_SCHEMA = (
    "run_id string, on_error string, step_no int, step_name string, statement string, "
    "status string, row_count bigint, error string, reply_name string, seconds double"
)


@dataclass(frozen=True)
class StepOutcome:
    """The audit record for one step. ``status`` is 'ok', 'failed' or 'skipped'.

    ``row_count`` is the number of rows written or returned, if known. ``reply_name`` is the
    folder within the log that holds the query result.
    """

    run_id: str
    on_error: str
    step_no: int
    step_name: str
    statement: str
    status: str = "skipped"
    row_count: int | None = None
    error: str | None = None
    reply_name: str | None = None
    seconds: float | None = None


class AuditLog:
    """A folder of JSON Lines files and query results, readable without the job's session or tables.

    Writing an outcome does not launch a Spark job, so logging still works when jobs are failing.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._path = latest_version_path(spark, folder)

    @classmethod
    def replacing(cls, spark: SparkSession, folder: str) -> AuditLog:
        """Publish a new, empty log version that supersedes the one in ``folder``."""
        with publish_version(spark, folder) as version_path:
            return cls(spark, version_path)

    def append(self, outcome: StepOutcome) -> None:
        """Write one step outcome to the log immediately."""
        file_name = f"{outcome.run_id}-{outcome.step_no:06d}.json"
        write_text(
            self._spark, f"{self._path}/{file_name}", json.dumps(asdict(outcome)) + "\n"
        )

    def read(self) -> DataFrame:
        """Return the step outcomes of all runs in the log."""
        return self._spark.read.schema(_AUDIT_SCHEMA).json(self._path)

    def reply_path(self, result_name: str) -> str:
        """Return a stored result's path. Spark readers skip its underscore-prefixed parent."""
        return f"{self._path}/_replies/{result_name}"

    def transcript(self) -> DataFrame:
        """Return one run's full log as ``(statement_no, row_no, statement, row_count, reply)``.

        Row 0 describes the statement, and its result rows follow as tab-separated text.
        """
        outcomes_df = self.read().withColumnRenamed("step_no", "statement_no")
        header_exprs = (
            "statement_no",
            "0L AS row_no",
            "statement",
            "row_count",
            "string(null) AS reply",
        )
        dfs = [outcomes_df.selectExpr(*header_exprs)]
        for statement_no, result_name in (
            outcomes_df.select("statement_no", "reply_name").dropna().collect()
        ):
            lines_df = StoredResult(self._spark, self.reply_path(result_name)).lines()
            dfs.append(lines_df.selectExpr(f"{statement_no} AS statement_no", "*"))
        return union_all(dfs, fill_missing=True)
