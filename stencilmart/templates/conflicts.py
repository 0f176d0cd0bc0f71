"""Detect rendered scripts that must not run concurrently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stencilmart.operators.components import connected_components
from stencilmart.operators.joins import join_group_summaries
from stencilmart.sources.folders import ScratchFolder
from stencilmart.templates.lineage import extract_table_actions


def find_conflict_groups(chunks: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Return ``(set_id, group_id, group_size, shared_tables)`` from materialized script chunks.

    Two scripts conflict if both reference a table that at least one of them writes. Groups are the
    connected components of the conflict graph. Every script using a written table conflicts with
    its writer, so an edge to the table's first script gives the same groups without a self-join.
    """
    actions = extract_table_actions(chunks, ["set_id"], ["row_no"]).groupBy(
        "set_id", "table_name"
    )
    accesses = scratch.store(actions.agg(expr("any(action != 'read') AS writes")))
    tables = accesses.groupBy("table_name").agg(
        expr("count(*) AS size"),
        expr("any(writes) AS written"),
        expr("min(set_id) AS first"),
    )
    shared = join_group_summaries(
        accesses, scratch.store(tables.where("size > 1")), "table_name"
    )
    edges = scratch.store(shared.where("written").select("set_id", "first"))
    components = connected_components(edges, scratch).withColumnRenamed(
        "node", "set_id"
    )
    scripts = chunks.select("set_id").distinct().join(components, "set_id", "left")
    members = scripts.join(
        edges.groupBy("set_id").count(), "set_id", "left"
    ).selectExpr(
        "set_id",
        "coalesce(component, set_id) AS group_id",
        "coalesce(count, 0) AS shared_tables",
    )
    members = scratch.store(members)
    group_sizes = members.groupBy("group_id").agg(expr("count(*) AS size"))
    joined = join_group_summaries(members, group_sizes, "group_id")
    return joined.selectExpr(
        "set_id", "group_id", "size AS group_size", "shared_tables"
    )
