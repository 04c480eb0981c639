"""Detect duplicate files within a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join
from stallbook.scratch import materialize
from stallbook.sources.deliveries import read_files, read_lines, with_parsed_headers


def find_duplicate_files(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return files with the same delivery, feed, column names and records as a previously received file.

    Contents are compared using two sums of salted line hashes. Sums support partial aggregation, so a
    file's lines never need to be shuffled to a single task.
    """
    checksums = [
        F.sum(F.xxhash64(F.lit(salt), "raw_line").cast("decimal(38,0)"))
        for salt in (1, 2)
    ]
    checksums_df = lines_df.groupBy("file_id").agg(
        F.count("*").alias("line_count"), F.array(*checksums).alias("sums")
    )
    fingerprint = F.struct(
        "delivery_id", "feed", "column_names", "line_count", "sums"
    ).alias("identity")
    fingerprints_df = materialize(
        with_parsed_headers(files_df)
        .join(checksums_df, "file_id")
        .select("file_id", "received_at", fingerprint)
    )
    originals_df = (
        fingerprints_df.groupBy("identity")
        .agg(
            F.min_by("file_id", F.struct("received_at", "file_id")).alias(
                "original_file_id"
            ),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
    )
    return (
        lookup_join(fingerprints_df, originals_df, "identity")
        .filter(F.col("file_id") != F.col("original_file_id"))
        .select(
            "file_id",
            "identity.delivery_id",
            "identity.feed",
            "original_file_id",
            "identity.line_count",
        )
    )


def csv_resent_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The files that repeat an earlier file of their delivery, and would double its rows if both were loaded."""
    return find_duplicate_files(
        read_lines(spark, feed_dir), read_files(spark, feed_dir)
    )
