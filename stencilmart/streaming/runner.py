"""Read incoming files as a stream and apply each micro-batch to stored tables.

Spark's checkpoint records which files belong to each batch ID and replays interrupted batches.
Every job here is idempotent per micro-batch, so a restart neither loses nor duplicates data.
No job sets a watermark, so late rows are never dropped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stencilmart.sources.dataset import SCHEMAS
from stencilmart.sources.folders import ScratchFolder, read_text
from stencilmart.sources.tables import Table

_OWNER_PROPERTY = "stream_id"


class CheckpointMismatchError(RuntimeError):
    """Raised when a table was written under another checkpoint, whose batch IDs would collide."""


def read_input_stream(
    spark: SparkSession, table_name: str, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the schema of the given input table."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", "true"
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(input_dir)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of a checkpointed stream, with a scratch folder scoped to the batch."""

    stream_id: str
    number: int
    rows: DataFrame
    scratch: ScratchFolder

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame so that it can be reused without recomputation."""
        return self.scratch.store(df)


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming job.

    Without an ``interval`` such as ``"5 minutes"``, the job processes available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        owned_tables: Sequence[Table] = (),
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a streaming query that calls ``process_batch`` for each micro-batch.

        The ``owned_tables`` belong to the checkpoint that first wrote to them and reject any
        other. Files superseded by one batch are removed at the start of the next, which gives
        readers one trigger interval to finish.
        """
        spark = stream.sparkSession

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            stream_id = json.loads(read_text(spark, f"{self.checkpoint}/metadata"))[
                "id"
            ]
            for table in owned_tables:
                _claim_table(table, stream_id)
                table.remove_superseded()
            with ScratchFolder(spark, "delivery") as scratch:
                process_batch(MicroBatch(stream_id, batch_id, batch_df, scratch))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(on_batch).outputMode(output_mode)
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def _claim_table(table: Table, stream_id: str) -> None:
    owner = table.properties().get(_OWNER_PROPERTY)
    if owner is None:
        table.set_property(_OWNER_PROPERTY, stream_id)
    elif owner != stream_id:
        raise CheckpointMismatchError(
            f"{table.sql_name} belongs to another checkpoint, {owner}"
        )
