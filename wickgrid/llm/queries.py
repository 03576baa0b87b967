"""Queries that run each text operator, with its production settings, on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.llm.co_training import score_quality
from wickgrid.llm.collisions import SimilaritySettings
from wickgrid.llm.decontamination import flag_leaks
from wickgrid.llm.host_rules import apply_host_rules
from wickgrid.llm.labels import is_held_out
from wickgrid.llm.mixing import schedule_sources, compute_tempered_targets
from wickgrid.llm.near_duplicates import group_near_duplicates
from wickgrid.llm.revisits import (
    deduplicate_responses,
    build_response_records,
    resolve_revisits,
)
from wickgrid.llm.secret_scan import SecretScan
from wickgrid.llm.site_templates import extract_main_text
from wickgrid.llm.token_store import describe_tokens, write_tokens
from wickgrid.llm.toxicity import score_toxicity
from wickgrid.llm.warc_files import read_archives, write_archives
from wickgrid.sources.scratch import new_scratch_path, stage
from wickgrid.sources.tables import load_table

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""


def host_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule counts and whether the document and its source pass the quality rules."""
    return apply_host_rules(load_table(spark, sf_dir, "documents"))


def secret_ownership(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect credentials in each document, marking real-looking values unique to one source as live."""
    scan_results = SecretScan(load_table(spark, sf_dir, "documents")).documents()
    digest = F.sha2("base_spans", 256).alias("base_sha256")
    return scan_results.select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        digest,
        "spans",
        "n_live_values",
        "n_example_values",
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to deduplicated WARC archives, read them back and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "warc")
    write_archives(
        deduplicate_responses(
            build_response_records(load_table(spark, sf_dir, "pages"))
        ),
        archive_dir,
    )
    records = resolve_revisits(stage(read_archives(spark, archive_dir, payloads=False)))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return flag_leaks(
        load_table(spark, sf_dir, "documents"), load_table(spark, sf_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity from its nearest labelled neighbours, holding out 20% of the labels."""
    train_labels = load_table(spark, sf_dir, "labels").filter(~is_held_out())
    return score_toxicity(load_table(spark, sf_dir, "documents"), train_labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "n_neighbours",
        F.to_json("evidence").alias("evidence"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    return group_near_duplicates(
        load_table(spark, sf_dir, "documents"),
        SimilaritySettings(shingle_words=3, percent=85),
    )


def write_and_describe_tokens(
    docs: DataFrame, order: Column | None = None
) -> DataFrame:
    """Tokenize documents into a token store in the shared scratch directory, then read it back and summarize each."""
    store_dir = new_scratch_path(docs.sparkSession, "tokens")
    write_tokens(docs, store_dir, metadata=["lang", "source"], order=order)
    return describe_tokens(docs.sparkSession, store_dir)


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's offset, token count and checksum in a token store of the full corpus."""
    return write_and_describe_tokens(load_table(spark, sf_dir, "documents")).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def source_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a block and slot in a data mixture that downweights the largest sources."""
    docs = load_table(spark, sf_dir, "documents").select("doc_id", "source")
    return schedule_sources(docs, compute_tempered_targets(docs))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing site template boilerplate."""
    return extract_main_text(load_table(spark, sf_dir, "pages"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with two co-trained classifiers, holding out 20% of the labels."""
    train_labels = load_table(spark, sf_dir, "labels").filter(~is_held_out())
    return score_quality(
        load_table(spark, sf_dir, "documents"), train_labels
    ).withColumn("held_out", is_held_out())
