"""SQL template version of the scoring job: render the script, run it and publish the audience."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stencilmart.audience.job import (
    OPTIONAL_PARAMETERS,
    RUN_PARAMETERS,
    parse_job_parameters,
)
from stencilmart.plans.parameters import ParameterError, format_value, read_bindings
from stencilmart.plans.scripts import run_script
from stencilmart.resources import resource_path
from stencilmart.session import target_task_count
from stencilmart.sources.folders import write_text
from stencilmart.sources.tsv import read_control_table
from stencilmart.templates.job import render_one

TEMPLATE = resource_path("audience_template.sql")
TEN_RANK_FILES = (resource_path("browse_ranks.tsv"), resource_path("bid_ranks.tsv"))


def _resolve_rank_limit(
    spark: SparkSession, repeat_files: Sequence[str], requested: int | None
) -> int:
    """Return the ``requested`` rank limit, defaulting to the highest rank in the repeat tables."""
    rows = (row for path in repeat_files for row in read_control_table(spark, path))
    max_available = max(
        (int(row["rank"]) for row in rows if "rank" in row), default=requested or 0
    )
    if requested and requested > max_available:
        raise ParameterError(
            f"max_rank is {requested}, but the repeat tables end at rank {max_available}"
        )
    return requested or max_available


def run_templated_job(
    spark: SparkSession,
    parameter_file: str,
    work_folder: str,
    repeat_files: Sequence[str] = TEN_RANK_FILES,
    template_file: str = TEMPLATE,
) -> DataFrame:
    """Score the pending queue without modifying it and return ``<prefix>sql_audience``.

    Scoring job parameters are type-checked before being substituted into SQL, and the model
    supplies ``intercept`` and ``w_<feature>``. Extra variables for a custom template are passed
    through unchanged. A script with an unbound placeholder is not run. The rendered script and the
    log are kept in ``work_folder``. Tables suffixed with this run's id are dropped afterwards, even
    on failure.
    """
    bindings = read_bindings(spark, parameter_file)
    job_bindings = [
        binding
        for binding in bindings
        if binding[0] in RUN_PARAMETERS | OPTIONAL_PARAMETERS
    ]
    family, settings = parse_job_parameters(spark, job_bindings)
    run_id = uuid.uuid4().hex
    requested_rank = settings.max_rank if "max_rank" in dict(job_bindings) else None
    validated_params = {
        **{name: value for name, value in vars(settings).items() if name != "model"},
        **{
            f"w_{feature}": weight for feature, weight in settings.model.weights.items()
        },
        "intercept": settings.model.intercept,
        "max_rank": _resolve_rank_limit(spark, repeat_files, requested_rank),
        "run_id": run_id,
        "tasks": target_task_count(spark),
    }
    bindings = [
        *((name, format_value(value)) for name, value in validated_params.items()),
        *bindings,
    ]

    script_file = f"{work_folder}/scripts/{run_id}.sql"
    write_text(
        spark, script_file, render_one(spark, template_file, bindings, repeat_files)
    )
    try:
        run_script(spark, script_file, f"{work_folder}/log")
    finally:
        for staging_table in family.with_prefix("").existing_tables(
            ending=f"_{run_id}"
        ):
            staging_table.drop()
    return family.table("sql_audience").read()
