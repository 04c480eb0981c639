"""Exact ranks and running totals without processing a whole table or group in one task.

A regular window sorts each group in a single task. Here, rows are first split into range partitions
of roughly equal size. Each partition is sorted independently, and a row's running total is its
cumulative sum within the partition plus the totals of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.scratch import materialize


def with_running_totals(
    df: DataFrame,
    key: Column,
    weights: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total for each named weight, ordered by ``key`` within each group.

    The group total is added as ``<name>_total``. Keys must be unique within a group.
    """
    return with_partitioned_running_totals(
        materialize_range_partitions(df, key, group_cols), key, weights
    )


def materialize_range_partitions(
    df: DataFrame, key: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Range-partition by group and ``key``, adding a ``_slice`` struct of the group columns and partition ID.

    Range boundaries are sampled and vary between runs, so the result is materialized to keep them stable.
    """
    partitioned_df = df.repartitionByRange(*group_cols, key).withColumn(
        "_slice", F.spark_partition_id()
    )
    return materialize(partitioned_df).withColumn(
        "_slice", F.struct(*group_cols, F.col("_slice").alias("number"))
    )


def with_partitioned_running_totals(
    partitioned_df: DataFrame, key: Column, weights: Mapping[str, Column]
) -> DataFrame:
    """Like ``with_running_totals``, for the output of ``materialize_range_partitions`` with the same ``key``."""
    # This window processes only one row per range partition of a group.
    group_window = Window.partitionBy(
        F.col("_slice").withField("number", F.lit(0))
    ).orderBy("_slice.number")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_totals = partitioned_df.groupBy("_slice").agg(
        *[F.sum(weight).alias(name) for name, weight in weights.items()]
    )
    offsets = partition_totals.select(
        "_slice",
        F.struct(
            *[
                F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
                for name in weights
            ]
        ).alias("_before"),
        *[F.sum(name).over(full_window).alias(f"{name}_total") for name in weights],
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.col("_before")[name] + F.sum(weight).over(running_window)
        for name, weight in weights.items()
    }
    totals_df = partitioned_df.join(offsets, "_slice").withColumns(running_totals)
    return totals_df.select(
        *partitioned_df.drop("_slice").columns,
        *weights,
        *[f"{name}_total" for name in weights],
    )
