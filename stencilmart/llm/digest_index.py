"""Incremental exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stencilmart.llm.batches import apply_text_udf
from stencilmart.llm.corpus import deduplicate_by_id
from stencilmart.operators.joins import join_group_summaries
from stencilmart.session import target_task_count
from stencilmart.sources.dataset import create_local_df
from stencilmart.sources.folders import ScratchFolder
from stencilmart.sources.tables import Table

_BUCKET_COUNT_KEY = "digest_buckets"


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 of the ASCII-lowercased UTF-8 text, treating null as an empty string."""

    def hash_batch(texts: pa.Array) -> list[tuple]:
        encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return [(hashlib.sha256(data.lower()).digest(),) for data in encoded]

    return apply_text_udf(hash_batch, "digest binary", text)["digest"]


class DigestIndex:
    """A table mapping each text's ``digest`` to the ``keep_id`` of its canonical document.

    The table is bucketed and sorted by digest, so incoming batches are sort-merge joined to it
    without shuffling the index. Concurrent writers are not supported.
    """

    def __init__(self, table: Table, buckets: int | None = None) -> None:
        """Open or create the index. A new index defaults to one bucket per shuffle partition."""
        self.table = table
        if not table.exists():
            buckets = buckets or target_task_count(table.spark)
            empty_df = create_local_df(table.spark, [], "digest binary, keep_id bigint")
            table.create_keyed(empty_df, "digest", buckets).set_property(
                _BUCKET_COUNT_KEY, str(buckets)
            )
        self._buckets = int(table.properties()[_BUCKET_COUNT_KEY])

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return rows whose ``digest`` is not in the index, partitioned to match its buckets."""
        return self._merge(digests_df, "left_anti")

    def admit(self, docs_df: DataFrame) -> DataFrame:
        """Index a batch's new texts and return the deduplication result for each document.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (documents in the batch with that text),
        ``kept`` and ``digest``. An already indexed text keeps its canonical document; among new
        duplicates, the largest ``doc_id`` is kept. The operation is idempotent: retrying a batch,
        for example after a failure, appends nothing and returns the same results.

        Texts of any length are hashed in full on the map side, with null treated as empty. Rows
        that share an id count as one document. A row with a null id is kept as its own group and
        is not indexed. Other columns are ignored, and an empty batch returns no rows.
        """
        spark = docs_df.sparkSession
        digest = text_digest("text").alias("digest")
        with ScratchFolder(spark, "digests") as scratch:
            hashed_df = scratch.store(
                deduplicate_by_id(docs_df).select(col("doc_id").cast("bigint"), digest)
            )
            with_id_df = hashed_df.where("doc_id IS NOT NULL")
            null_id_df = hashed_df.where("doc_id IS NULL")
            agg_exprs = F.max("doc_id").alias("last_id"), count("*").alias("size")
            digests_df = scratch.store_narrow(
                with_id_df.groupBy("digest").agg(*agg_exprs)
            )
            self.table.append(self.unseen(digests_df.select("digest", "last_id")))
            groups_df = scratch.store_narrow(
                self._merge(digests_df.select("digest", "size"), "inner")
            )
            results_df = join_group_summaries(
                with_id_df, groups_df, "digest"
            ).selectExpr(
                "doc_id",
                "keep_id",
                "size AS group_size",
                "doc_id = keep_id AS kept",
                "digest",
            )
            singletons_df = null_id_df.selectExpr(
                "doc_id", "doc_id", "1L", "true", "digest"
            )
            return ScratchFolder(spark, "verdicts").store_narrow(
                results_df.union(singletons_df)
            )

    def _merge(self, digests_df: DataFrame, how: str) -> DataFrame:
        partitioned_df = digests_df.repartition(self._buckets, "digest")
        return partitioned_df.join(self.table.read().hint("merge"), "digest", how)
