"""Near-duplicate detection using b-bit MinHash, verified against the full shingle sets.

Documents that share an LSH bucket are candidates, but a bucket's pairs are never materialized:

1. Documents with identical shingle sets are deduplicated.
2. Each candidate is compared with one *leader*, the most central document in its buckets. This
   resolves most of any group, however large, with one comparison per document.
3. A bucket stays unresolved only if its documents did not all match the same leader. In these
   buckets, documents with too many unique shingles to reach the similarity threshold are pruned.
4. The rest are compared with the other documents in their buckets, in tiles of bounded size that
   emit only links between documents not yet connected.

No step drops a link between candidates that would change the resulting groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, first

from stencilmart.llm.batches import apply_text_udf
from stencilmart.llm.corpus import deduplicate_by_id
from stencilmart.llm.minhash import SKETCH_FIELDS, MinHash
from stencilmart.operators.components import connected_components
from stencilmart.operators.joins import broadcast_if_few_rows, join_group_summaries
from stencilmart.session import target_task_count
from stencilmart.sources.folders import ScratchFolder

TILE_SHINGLES = 400_000
"""Approximate maximum number of shingles on each side of a tile."""

_SHINGLES_PER_ROW = 256
_NARROWEST_SHARE = 16


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept, including among exact duplicates. Texts are never truncated. Null or empty texts have no
    shingles and no links. Rows are deduplicated by id; rows with a null id are kept and never
    linked. Other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs).select(col("doc_id").cast("bigint"), "text")
    output_folder = ScratchFolder(spark, "near_duplicates")
    sketch = apply_text_udf(minhash.sketches, SKETCH_FIELDS, "text").alias("sketch")
    with ScratchFolder(spark, "minhash") as scratch:
        sketches = scratch.store(
            docs.select("doc_id", sketch).select("doc_id", "sketch.*")
        )
        is_linkable = expr("doc_id IS NOT NULL AND n_shingles > 0")
        unique_sketches = scratch.store_narrow(
            _deduplicate_sketches(sketches.where(is_linkable))
        )
        links = _find_links(
            scratch.store(_find_candidates(unique_sketches, docs, minhash, scratch)),
            minhash,
            scratch,
        )
        components = connected_components(links, scratch).withColumnRenamed(
            "node", "doc_id"
        )
        digest_components = unique_sketches.join(
            components, "doc_id", "left"
        ).selectExpr(
            "set_digest", "size", "coalesce(component, doc_id) AS component_id"
        )
        members = sketches.select("doc_id", "n_shingles", "set_digest")
        grouped = join_group_summaries(
            members.where(is_linkable),
            scratch.store_narrow(digest_components),
            "set_digest",
        )
        singletons = members.where(~is_linkable).selectExpr(
            "doc_id", "n_shingles", "doc_id"
        )
        grouped = grouped.select("doc_id", "n_shingles", "component_id")
        groups = output_folder.store_narrow(grouped.union(singletons))
    return groups.withColumn("kept", expr("doc_id <=> component_id"))


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one sketch per distinct shingle set, with its smallest id and document count."""
    sketch_cols = (
        first(name).alias(name) for name in ("n_shingles", "signature", "buckets")
    )
    by_digest = sketches.groupBy("set_digest")
    return by_digest.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("size"), *sketch_cols
    )


def _find_candidates(
    sketches: DataFrame, docs: DataFrame, minhash: MinHash, scratch: ScratchFolder
) -> DataFrame:
    """Return documents with shared ``buckets``, their shingles and total bucket size (``reach``)."""
    memberships = sketches.selectExpr("doc_id", "explode(buckets) AS bucket")
    shared_buckets = (
        memberships.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    by_doc = join_group_summaries(
        memberships, scratch.store_narrow(shared_buckets), "bucket"
    ).groupBy("doc_id")
    candidates = by_doc.agg(
        collect_list("bucket").alias("buckets"), F.sum("size").alias("reach")
    )
    signatures = sketches.select("doc_id", "n_shingles", "signature")
    candidates = scratch.store_narrow(candidates.join(signatures, "doc_id"))
    texts = docs.join(
        broadcast_if_few_rows(candidates.select("doc_id")), "doc_id", "left_semi"
    )

    def compute_shingle_sets(batch: pa.Array) -> list[tuple]:
        return list(zip(minhash.shingle_sets(batch)))

    shingles = apply_text_udf(compute_shingle_sets, "shingles array<bigint>", "text")[
        "shingles"
    ].alias("shingles")
    return texts.join(candidates, "doc_id").select(*candidates.columns, shingles)


def _find_links(
    candidates: DataFrame, minhash: MinHash, scratch: ScratchFolder
) -> DataFrame:
    """Find enough verified links between candidates to connect every group."""
    leader_links = scratch.store_narrow(
        _compare_members(_assign_leaders(candidates, scratch), candidates, minhash)
    )
    unresolved = _find_unresolved_buckets(candidates, leader_links, scratch)
    remaining = scratch.store_narrow(
        _filter_by_overlap_bound(unresolved, candidates, minhash.percent)
    )
    return leader_links.union(_compare_members(remaining, candidates, minhash))


def _assign_leaders(candidates: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Assign candidates to one comparison group (``circle``) per leader, which is its probe."""
    priority_expr = "struct(reach, -doc_id AS age, doc_id, n_shingles) AS own"
    memberships = candidates.selectExpr(priority_expr, "explode(buckets) AS bucket")
    bucket_leaders = memberships.groupBy("bucket").agg(
        F.max("own").alias("head"), count("*").alias("size")
    )
    by_doc = join_group_summaries(
        memberships, scratch.store_narrow(bucket_leaders), "bucket"
    ).groupBy("own")
    assignments = by_doc.agg(F.max("head").alias("leader")).where("leader != own")
    exploded = assignments.selectExpr(
        "leader.doc_id AS circle", "explode(array(own, leader)) AS member"
    )
    members = exploded.select("circle", "member.doc_id", "member.n_shingles").distinct()
    role_exprs = "doc_id AS label", "doc_id = circle AS probes"
    return scratch.store_narrow(members.selectExpr("*", *role_exprs))


def _find_unresolved_buckets(
    candidates: DataFrame, leader_links: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Return the documents in buckets with more than one ``label`` (matched leader or own id).

    Buckets whose most central documents share a label form one comparison group (``circle``), so
    documents that collide in every band are processed once. Members with another label are probes.
    """
    memberships = candidates.join(leader_links, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "reach",
        "coalesce(linked_to, doc_id) AS label",
        "explode(buckets) AS bucket",
    )
    bucket_stats = memberships.groupBy("bucket").agg(
        expr("count(*) AS size"),
        expr("min(label) < max(label) AS is_open"),
        expr("max_by(label, struct(reach, -doc_id)) AS circle"),
        expr("min(n_shingles) AS smallest"),
    )
    unresolved = join_group_summaries(
        memberships, scratch.store_narrow(bucket_stats), "bucket"
    ).where("is_open")
    by_member = unresolved.groupBy("circle", "doc_id", "n_shingles", "label")
    return scratch.store_narrow(by_member.agg(F.min("smallest").alias("smallest")))


def _filter_by_overlap_bound(
    members: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    """Keep members with enough shared shingles to match the smallest document in their buckets."""
    member_docs = candidates.join(
        broadcast_if_few_rows(members.select("doc_id")), "doc_id", "left_semi"
    )
    by_shingle = member_docs.selectExpr(
        "doc_id", "explode(shingles) AS shingle"
    ).groupBy("shingle")
    doc_freqs = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    unique_counts = (
        doc_freqs.where("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    max_overlap = "(n_shingles - coalesce(private, 0))"
    min_union = f"(n_shingles + greatest(smallest - {max_overlap}, 0))"
    eligible = members.join(unique_counts, "doc_id", "left")
    eligible = eligible.where(f"100 * {max_overlap} >= {percent} * {min_union}")
    return eligible.drop("private", "smallest").selectExpr(
        "*", "label != circle AS probes"
    )


def _compare_members(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Link members flagged as ``probes`` to similar members of their comparison group (``circle``).

    Members with the same ``label`` are already connected. Each group is split into a grid of tiles,
    with probes partitioned across rows and all members across columns. A small probe set is cheap
    to replicate, so it gets narrower columns, which spread the group over more tasks.
    """
    weight = f"n_shingles + {_SHINGLES_PER_ROW}"
    min_column_weight = TILE_SHINGLES // _NARROWEST_SHARE
    probe_weight = f"sum(if(probes, {weight}, 0))"
    column_weight = (
        f"greatest(least({probe_weight}, {TILE_SHINGLES}), {min_column_weight})"
    )
    grids = members.groupBy("circle").agg(
        expr("count(*) AS size"),
        expr("min(label) < max(label) AS mixed"),
        expr(
            f"int(least(count_if(probes), ceil({probe_weight} / {TILE_SHINGLES}))) AS height"
        ),
        expr(f"int(least(count(*), ceil(sum({weight}) / {column_weight}))) AS width"),
    )
    assigned = (
        join_group_summaries(members, grids, "circle")
        .where("mixed")
        .selectExpr(
            "*",
            "if(probes, int(pmod(xxhash64(doc_id), height)), -1) AS own_row",
            "pmod(hash(doc_id), width) AS own_column",
        )
    )
    tiles_expr = """inline(array_union(
        transform(sequence(0, height - 1), y -> named_struct('y', y, 'x', own_column)),
        if(probes, transform(sequence(0, width - 1), x -> named_struct('y', own_row, 'x', x)),
           array())))"""
    with_shingles = assigned.join(
        candidates.select("doc_id", "signature", "shingles"), "doc_id"
    )
    tile_keys = ["circle", "y", "x"]
    replicated = with_shingles.selectExpr("*", tiles_expr).selectExpr(
        *tile_keys,
        "doc_id",
        "label",
        "signature",
        "shingles",
        "y = own_row AS is_probe",
        "x = own_column AS is_target",
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, minhash)

    by_tile = replicated.repartition(
        target_task_count(members.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return by_tile.applyInArrow(compare_tile, "doc_id bigint, linked_to bigint")


def _find_tile_links(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Return a tile's verified links, skipping pairs that are already connected.

    Signatures prefilter each probe's targets, so only likely matches need an exact intersection.
    """
    doc_ids = tile["doc_id"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    signatures = minhash.unpack(tile["signature"].to_pylist())
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy()
    encoded = shingles.flatten().dictionary_encode()
    shingle_sets = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    targets = np.flatnonzero(tile["is_target"].to_numpy())
    min_estimate = minhash.least_estimate
    links: list[tuple[int, int]] = []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        unlinked = targets[labels[targets] != labels[probe]]
        candidates = unlinked[
            minhash.estimate(signatures[probe], signatures[unlinked]) >= min_estimate
        ]
        if not len(candidates):
            continue
        in_probe = np.zeros(len(encoded.dictionary), bool)
        in_probe[shingle_sets[probe]] = True
        is_shared = in_probe[
            np.concatenate([shingle_sets[target] for target in candidates])
        ]
        overlap = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        matches = candidates[
            100 * overlap
            >= minhash.percent * (sizes[probe] + sizes[candidates] - overlap)
        ]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        links += [(target, probe) for target in matches[first_indices]]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    id_pairs = doc_ids[np.array(links, np.int64).reshape(-1, 2)]
    return pa.table({"doc_id": id_pairs[:, 0], "linked_to": id_pairs[:, 1]})
