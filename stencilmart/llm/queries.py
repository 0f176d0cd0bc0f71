"""Predefined reports that apply each corpus operator to the tables in a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    lower,
    regexp_replace,
    sha2,
    transform,
    trim,
)

from stencilmart.llm.corpus import read_table
from stencilmart.llm.decontamination import find_contamination
from stencilmart.llm.digest_index import DigestIndex
from stencilmart.llm.html_text import extract_main_text
from stencilmart.llm.minhash import MinHash
from stencilmart.llm.mixing import compute_median_capped_weights, schedule_mix
from stencilmart.llm.near_duplicates import find_near_duplicate_groups
from stencilmart.llm.repeated_passages import remove_repeated_passages
from stencilmart.llm.token_counts import count_tokens
from stencilmart.llm.toxicity import ToxicityModel
from stencilmart.llm.url_rules import RULE_SCHEMA, apply_url_rules
from stencilmart.sources.dataset import create_local_df
from stencilmart.sources.tables import TableFamily

URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
CONTEXT_TOKENS = 1024
HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 5 = 0"
"""SQL predicate selecting the 20% of documents held out from model training."""


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_blocks"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each page's URL is allowed and which rule matched."""
    rules = create_local_df(spark, URL_RULES, RULE_SCHEMA)
    verdicts = apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    return count_tokens(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def create_digest_index(spark: SparkSession) -> DigestIndex:
    """Create an empty digest index in its own scratch database."""
    return DigestIndex(TableFamily.scratch(spark, "corpus").table("digests"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact duplicates with a new digest index and map each document to its retained copy."""
    verdicts = create_digest_index(spark).admit(read_table(spark, folder, "documents"))
    return verdicts.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity of three-word shingles."""
    documents = read_table(spark, folder, "documents")
    return find_near_duplicate_groups(documents, MinHash(shingle_words=3, percent=85))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark and summarize the matching items."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_expr = (
        "array_join(array_sort(transform(matches, m -> string(m.item_id))), ',')"
    )
    return find_contamination(documents.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(hits, 0L, (total, span) -> total + span.end - span.start) AS n_hit",
        "bigint(size(matches)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "size(hits) > 0 AS contaminated",
        "bigint(coalesce(array_max(matches.length), 0)) AS longest_match",
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the folder's labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, folder, "labels").where(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    return ToxicityModel().fit(read_table(spark, folder, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's toxicity score and whether it is in the holdout set."""
    scored = toxicity_model(spark, folder).score(read_table(spark, folder, "documents"))
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "size(clauses) AS n_clauses",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position in a mix that caps sources at the median text volume."""
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "source", "text"
    )
    return schedule_mix(
        documents.drop("text"), compute_median_capped_weights(documents)
    )


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed as repeated passages per document and checksum the remaining text."""
    single_spaced = regexp_replace("text", r"[\t-\r][\t-\r ]*| [\t-\r ]+", " ")
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(single_spaced), 256).alias("kept_sha256"),
    )
