"""Ingest TSV browse extracts into a date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stencilmart.sources.dataset import SCHEMAS
from stencilmart.sources.tables import Table
from stencilmart.sources.tsv import read_options
from stencilmart.streaming.runner import MicroBatch, StreamConfig

REQUIRED_COLUMNS = ("user_id", "category_id", "browse_date", "site")


def load_browses(
    source_dir: str, target: Table, quarantine: Table, checkpoint: str
) -> None:
    """Load the files in ``source_dir`` that have not yet been processed with this checkpoint.

    Rows that cannot be parsed or have a null in :data:`REQUIRED_COLUMNS` are quarantined with their
    source file and a ``reason``. A file with an invalid header fails the load. Each micro-batch
    writes its own partitions, keyed by checkpoint and batch number. Retries are therefore
    idempotent, loads with other checkpoints append, and old dates are never rewritten.
    """
    schema = SCHEMAS["browses"]
    target.ensure(f"{schema}, load_id string", ["browse_date", "load_id"])
    quarantine.ensure(
        f"{schema}, raw_line string, file string, reason string, load_id string",
        ["load_id"],
    )
    null_checks = ", ".join(
        f"if({column} IS NULL, 'no {column}', null)" for column in REQUIRED_COLUMNS
    )
    reason_expr = f"if(raw_line IS NULL, nullif(concat_ws(', ', {null_checks}), ''), 'unparsable') AS reason"
    reader = target.spark.readStream.schema(f"{schema}, raw_line string")
    reader = reader.options(
        **read_options(multiline=False), columnNameOfCorruptRecord="raw_line"
    )
    stream = reader.csv(source_dir).selectExpr(
        "*", "_metadata.file_path AS file", reason_expr
    )

    def write_batch(batch: MicroBatch) -> None:
        load_id = lit(f"{batch.stream_id}_{batch.number}")
        parsed = batch.store(batch.rows).withColumn("load_id", load_id)
        target.replace_partitions(parsed.where("reason IS NULL"))
        quarantine.replace_partitions(parsed.where("reason IS NOT NULL"))

    StreamConfig(checkpoint).start(stream, write_batch).awaitTermination()


def build_load_report(target: Table, quarantine: Table) -> DataFrame:
    """Count loaded rows, quarantined rows and distinct loaded users per browse date."""
    loaded = target.read().select("browse_date", "user_id")
    combined = loaded.unionByName(
        quarantine.read().select("browse_date"), allowMissingColumns=True
    )
    return combined.groupBy("browse_date").agg(
        expr("count(user_id) AS loaded_rows"),
        expr("count_if(user_id IS NULL) AS quarantined_rows"),
        expr("count(DISTINCT user_id) AS users"),
    )
