"""Streaming job that renders a script for each incoming parameter set."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stencilmart.operators.joins import broadcast_if_few_rows, find_unmatched
from stencilmart.operators.relational import union_all
from stencilmart.session import run_concurrently
from stencilmart.sources.dataset import Tables
from stencilmart.sources.tables import Table
from stencilmart.streaming.runner import MicroBatch, StreamConfig
from stencilmart.templates.rendering import SCRIPT_KEY, ScriptRenderer


def render_param_set_stream(
    param_sets: DataFrame, tables: Tables, scripts: Table, config: StreamConfig
) -> StreamingQuery:
    """Append ``(set_id, status, script)`` for every set, with status 'rendered' or 'no_template'.

    The static tables are filtered to the templates that each micro-batch references.
    """
    scripts.ensure(
        "set_id bigint, status string, script string, delivery bigint", ["delivery"]
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.store(batch.rows)
        template_ids = broadcast_if_few_rows(batch_df.select("template_id"))
        tasks = (
            partial(
                batch.store, tables[name].join(template_ids, "template_id", "left_semi")
            )
            for name in ("template_lines", "repeat_rows")
        )
        lines, repeat_rows = run_concurrently(scripts.spark, tasks)
        rendered = ScriptRenderer(lines, batch_df, repeat_rows, batch.scratch).scripts()
        unmatched = find_unmatched(batch_df.select(*SCRIPT_KEY), lines, ["template_id"])
        results = [
            rendered.selectExpr("set_id", "'rendered' AS status", "script"),
            unmatched.selectExpr(
                "set_id", "'no_template' AS status", "string(null) AS script"
            ),
        ]
        scripts.replace_partition([batch.number], union_all(results))

    return config.start(param_sets, process_batch, [scripts])
