"""Corpus pipeline: quality filtering, line and near-duplicate deduplication, source mixing, and tokenization.

Each stage is materialized as Parquet and read by the next, so no stage is recomputed and losing an executor only
affects its running tasks. The first stage drops null and empty texts. Null ids, languages and sources are
retained. The second stage deduplicates rows by id and text, and copies created by source mixing keep the
original document id. Extra columns pass through, and an empty corpus produces an empty result.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from stallbook.cli import main
from stallbook.llm.corpus import read_table, shuffles_freed
from stallbook.llm.line_dedup import drop_duplicate_lines
from stallbook.llm.mixing import build_size_table
from stallbook.llm.near_duplicates import drop_near_duplicates
from stallbook.llm.quality import drop_low_quality
from stallbook.llm.queries import plan_default_mix, with_token_digests
from stallbook.scratch import create_scratch_folder, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines within edit distance 1 of an earlier line, and documents with no remaining lines."""
    return drop_duplicate_lines(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, including each document at most twice."""
    return plan_default_mix(build_size_table(docs)).take(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, the token count, and digests of the ids and the decoded text."""
    return with_token_digests(docs).drop("text", "decoded")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in a folder, removing temporary data after each stage."""
    docs = read_table(spark, sf_dir)
    scratch_dir = create_scratch_folder(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope(spark), shuffles_freed(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    sys.exit(main(job_groups={"The corpus pipeline": (run,)}))
