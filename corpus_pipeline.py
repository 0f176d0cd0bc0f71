"""Build a cleaned, deduplicated, decontaminated and mixed training corpus from raw documents.

Each stage takes the previous stage's output and returns a subset of its rows with the same
schema; the last stage adds each row's ``position`` in the training order. The input directory
contains the ``documents``, ``labels`` and ``benchmark`` tables.

All stages process texts of any length without truncation, treat null text as empty, pass other
columns through regardless of their names or null values, and return no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stencilmart.llm.corpus import filter_accepted, deduplicate_by_id, read_table
from stencilmart.llm.decontamination import decontaminate
from stencilmart.llm.minhash import MinHash
from stencilmart.llm.mixing import compute_median_capped_weights, mix_sources
from stencilmart.llm.near_duplicates import find_near_duplicate_groups
from stencilmart.llm.queries import create_digest_index, toxicity_model
from stencilmart.sources.folders import ScratchFolder


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the toxicity model fitted on the labels in ``sf_dir``.

    The filter depends only on the text, so duplicate rows are all kept or all dropped. Empty text
    gets the lowest score.
    """
    return toxicity_model(spark, sf_dir).keep_clean(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    Null and empty texts count as duplicates of each other. Rows are also deduplicated by id, and
    rows with a null id are kept.
    """
    return filter_accepted(
        deduplicate_by_id(docs), create_digest_index(spark).admit(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% similarity of five-word shingles.

    Texts with no words and rows with a null id are kept. Rows are also deduplicated by id.
    """
    groups = find_near_duplicate_groups(docs, MinHash(shingle_words=5, percent=80))
    return filter_accepted(deduplicate_by_id(docs), groups)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a whole benchmark item or ten consecutive words of one.

    The filter depends only on the text, so duplicate rows are all kept or all dropped. Texts with
    no words are kept.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, downsampling those with more text than the median source.

    Rows with a null source are dropped. Duplicate rows and rows with a null id each get their own
    ``position``, which overwrites any existing column of that name.
    """
    return mix_sources(docs, compute_median_capped_weights(docs))


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    scratch = ScratchFolder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
