"""Pre-load checks on deliveries: completeness, headers and column types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.fields import (
    INTEGER_PATTERN,
    NULL_MARKERS,
    NUMBER_PATTERN,
    clean_name_column,
    split_header,
)
from stallbook.functions.money import zero_if_null
from stallbook.sources.deliveries import (
    is_well_formed,
    read_files,
    read_lines,
    split_lines,
)
from stallbook.sources.feeds import FEEDS

# Ordered from narrowest to widest. A column takes the widest type required by any of its values.
INFERRED_TYPES = ["integer", "float", "text"]


def missing_feeds() -> Column:
    """Aggregate a delivery's files into a comma-separated list of its missing feeds."""
    missing_names = [
        F.when(~F.bool_or(F.col("feed") == feed), feed) for feed in sorted(FEEDS)
    ]
    return F.concat_ws(",", *missing_names).alias("missing_feeds")


def filter_complete_deliveries(files_df: DataFrame) -> DataFrame:
    """Keep only files from deliveries that contain all nine feeds."""
    complete_df = (
        files_df.groupBy("delivery_id")
        .agg(missing_feeds())
        .filter(F.col("missing_feeds") == "")
    )
    return files_df.join(complete_df, "delivery_id", "left_semi")


def csv_delivery_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Report the file count, line count and missing feeds for each delivery."""
    line_counts_df = read_lines(spark, feed_dir).groupBy("file_id").count()
    return (
        read_files(spark, feed_dir)
        .join(line_counts_df, "file_id", "left")
        .groupBy("delivery_id")
        .agg(
            F.count("*").alias("file_count"),
            zero_if_null(F.sum("count")).alias("line_count"),
            missing_feeds(),
        )
        .withColumn("is_complete", F.col("missing_feeds") == "")
    )


def csv_header_normalize(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Map each delivered file's raw header fields to their normalized column names."""
    fields_df = read_files(spark, feed_dir).select(
        "file_id",
        F.posexplode(split_header(F.col("header_line"))).alias("index", "raw_name"),
    )
    return fields_df.select(
        "file_id",
        (F.col("index") + 1).alias("field_position"),
        "raw_name",
        clean_name_column(F.col("raw_name")).alias("column_name"),
    )


def csv_type_inference(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Infer each delivered file's column types from all of its well-formed lines.

    Integer columns with nulls are inferred as ``float``, matching tools that have no nullable integer type.
    """
    split_df = split_lines(read_lines(spark, feed_dir), read_files(spark, feed_dir))
    fields_df = split_df.select(
        "file_id",
        "column_names",
        F.posexplode(F.when(is_well_formed(), F.col("fields"))).alias("index", "text"),
    )
    text = F.col("text")
    is_null = text.isin(*NULL_MARKERS)
    type_index = (
        F.when(is_null, 1)
        .when(~text.rlike(NUMBER_PATTERN), 2)
        .when(text.rlike(INTEGER_PATTERN), 0)
        .otherwise(1)
    )
    return fields_df.groupBy(
        "file_id",
        (F.col("index") + 1).alias("field_position"),
        F.get("column_names", "index").alias("column_name"),
    ).agg(
        F.count_if(~is_null).alias("value_count"),
        F.count_if(is_null).alias("null_count"),
        F.get(F.lit(INFERRED_TYPES), F.max(type_index)).alias("inferred_type"),
    )
