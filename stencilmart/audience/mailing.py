"""Audience preparation for mailing: budgets, one batch per user, control groups and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, lit, when

from stencilmart.audience.intake import join_campaign
from stencilmart.functions.keys import hash_shard
from stencilmart.functions.text import fill_named
from stencilmart.operators.ranking import top_n_per_group
from stencilmart.sources.folders import latest_version_path, publish_version
from stencilmart.sources.tables import write_parquet

MESSAGE_FIELDS = {
    "user": "user_id",
    "event": "event_name",
    "concept": "concept_name",
    "date": "event_date",
}
"""Mapping of message template placeholders to column names, in substitution order."""

_ARM_HASH_BUCKETS = 1_000_000


def select_top_users(audience: DataFrame, budget: int) -> DataFrame:
    """Return the top ``budget`` users per batch with their rank in ``place``; lower ids win ties."""
    return top_n_per_group(
        audience, ["batch_id"], [desc("prob_score"), "user_id"], budget
    )


def select_best_batch_per_user(audience: DataFrame) -> DataFrame:
    """Return each user's highest-scoring batch (lowest id on ties) and their batch count."""
    best_batch = expr(
        "min(struct(-prob_score AS distance, batch_id, prob_score)) AS best"
    )
    by_user = audience.where("batch_id IS NOT NULL").groupBy("user_id")
    best_per_user = by_user.agg(best_batch, count("*").alias("batches"))
    return best_per_user.select(
        "user_id", "best.batch_id", "best.prob_score", "batches"
    )


def assign_arms(
    audience: DataFrame, control_share: float = 0.1, experiment: str = "campaign-lift"
) -> DataFrame:
    """Add an ``arm`` column that assigns each user to 'control' or 'treated'.

    The assignment hashes only the experiment name and user id, so it is stable across batches and
    runs, and independent of the other users in the audience.
    """
    bucket = hash_shard(_ARM_HASH_BUCKETS, lit(experiment), "user_id")
    is_control = bucket < round(control_share * _ARM_HASH_BUCKETS)
    return audience.withColumn("arm", when(is_control, "control").otherwise("treated"))


def render_messages(
    audience: DataFrame, batches: DataFrame, template: str
) -> DataFrame:
    """Render ``template`` for every member of a registered batch; see :data:`MESSAGE_FIELDS`."""
    substitutions = {name: col(column) for name, column in MESSAGE_FIELDS.items()}
    message = fill_named(lit(template), substitutions).alias("message")
    return join_campaign(audience, batches, "inner").select(
        "batch_id", "user_id", message
    )


def export_messages(messages: DataFrame, export_dir: str) -> None:
    """Publish messages as Parquet partitioned by ``batch_id``, replacing the previous export."""
    with publish_version(messages.sparkSession, export_dir) as version_path:
        write_parquet(messages, version_path, ["batch_id"])


def read_messages(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the messages from the latest export."""
    reader = spark.read.schema("user_id bigint, message string, batch_id bigint")
    return reader.parquet(latest_version_path(spark, export_dir)).select(
        "batch_id", "user_id", "message"
    )
