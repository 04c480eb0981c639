"""Single-scan column profiling for any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.sketches import build_hll_sketch
from stallbook.session import create_local_dataframe


def value_counts(df: DataFrame, value_col: str, count_col: str) -> DataFrame:
    """Count the rows for each non-null value."""
    return (
        df.filter(F.isnotnull(value_col))
        .groupBy(value_col)
        .agg(F.count("*").alias(count_col))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, its non-null, null and exact distinct counts, and its mode as a string.

    Columns are unpivoted first so that one aggregation covers them all. Ties resolve to the smallest string.
    """
    string_df = df.select(*[F.col(name).cast("string") for name in df.columns])
    counts = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    is_not_null = F.isnotnull("value")
    stats = counts.groupBy("column_name").agg(
        F.sum(F.when(is_not_null, F.col("count"))).alias("non_null_count"),
        F.sum(F.when(~is_not_null, F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.min(
            F.when(is_not_null, F.struct((-F.col("count")).alias("rarity"), "value"))
        ).alias("top"),
    )
    schema_df = create_local_dataframe(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )
    return (
        schema_df.join(stats, "column_name", "left")
        .fillna(0, ["non_null_count", "null_count", "distinct_count"])
        .withColumns(
            {"top_value": F.col("top.value"), "top_count": -F.col("top.rarity")}
        )
        .drop("top")
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count per column. Only sketches are shuffled."""
    stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.hll_sketch_estimate(build_hll_sketch(name)).alias("approx_distinct"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*stats).alias("figures")).select(F.inline("figures"))
