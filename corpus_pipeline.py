"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the SparkSession, the previous stage's output, and the input table directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wickgrid.llm.co_training import drop_low_quality
from wickgrid.llm.decontamination import drop_leaks
from wickgrid.llm.mixing import mix_sources, compute_tempered_targets
from wickgrid.llm.near_duplicates import drop_near_duplicates
from wickgrid.llm.queries import write_and_describe_tokens
from wickgrid.llm.token_store import get_storage_order_key
from wickgrid.session import get_or_create_session
from wickgrid.sources.scratch import new_scratch_path
from wickgrid.sources.tables import load_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained quality classifier."""
    return drop_low_quality(docs, load_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate group (five-word shingles, Jaccard threshold 0.8)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, load_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources in read order, downsampling the largest to their temperature-scaled target shares."""
    return mix_sources(docs, compute_tempered_targets(docs))


def encode_to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store in the mixed table's storage order and return each document's position and checksum.

    This preserves the source interleaving for a trainer that reads the files sequentially. Documents that are not
    read from a Parquet table have no storage order and are written in ID order.
    """
    return write_and_describe_tokens(docs, get_storage_order_key(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_targets),
    ("token_output", encode_to_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes a Parquet table named after the stage under ``output_dir``, which should be a new directory.
    By default, the tables are written to the shared scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for stage_name, apply_stage in STAGES:
        apply_stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.parquet(f"{output_dir}/{stage_name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables",
        help="the folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    args = parser.parse_args()
    run(get_or_create_session("corpus pipeline"), args.tables, args.output)


if __name__ == "__main__":
    main()
