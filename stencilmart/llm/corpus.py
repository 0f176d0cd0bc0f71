"""Read corpus tables, and deduplicate and filter documents by ``doc_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct, to_json

from stencilmart.operators.joins import broadcast_if_few_rows
from stencilmart.sources.folders import ScratchFolder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table stored at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate on ``doc_id``, which operators that compare documents require to be unique.

    For each duplicated id, keep the row whose text sorts last, breaking ties on the other
    columns. All rows with a null id are kept. Only the ids and the rows with a duplicated id are
    shuffled.
    """
    id_counts = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count()
    duplicate_ids = id_counts.where("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    row = struct(docs["*"])
    ranked = docs.select(
        "doc_id", row.alias("row"), struct("text", to_json(row)).alias("rank")
    )
    duplicate_ids = broadcast_if_few_rows(duplicate_ids)
    duplicate_groups = ranked.join(duplicate_ids, "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    deduplicated = duplicate_groups.agg(max_by("row", "rank").alias("row")).select(
        "row.*"
    )
    return (
        ranked.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduplicated)
    )


def filter_accepted(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag in ``filter_results`` is false, preserving the schema."""
    rejected = filter_results.where("NOT kept").select("doc_id")
    rejected = broadcast_if_few_rows(
        ScratchFolder(docs.sparkSession, "rejected").store_narrow(rejected)
    )
    return docs.join(rejected, docs["doc_id"] == rejected["doc_id"], "left_anti")
