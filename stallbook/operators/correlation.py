"""Pearson and Spearman correlation of two columns, from a single scan that counts each distinct pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join
from stallbook.operators.running_totals import with_running_totals
from stallbook.scratch import materialize


def correlate(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Return one row with the complete pair count, Pearson and Spearman correlations, and linear fit of y on x.

    Tied values get their mean rank. A statistic is null if a constant column makes it undefined.
    """
    complete_pairs = df.select(
        F.col(x_col).cast("double").alias("x"), F.col(y_col).cast("double").alias("y")
    ).dropna()
    pair_counts = materialize(complete_pairs.groupBy("x", "y").count())
    centred_values = _centred_values(pair_counts)
    for axis in ("x", "y"):
        axis_values = (
            centred_values.filter(F.col("axis") == axis)
            .select("value", F.struct("*"))
            .toDF(axis, f"on_{axis}")
        )
        pair_counts = lookup_join(pair_counts, axis_values, axis)

    def sum_products(left: str, right: str) -> Column:
        return F.sum(F.col("count") * F.col(left) * F.col(right))

    def correlation(left: str, right: str) -> Column:
        return F.try_divide(
            sum_products(left, right),
            F.sqrt(sum_products(left, left)) * F.sqrt(sum_products(right, right)),
        )

    x_varies, y_varies = (F.min(axis) < F.max(axis) for axis in ("x", "y"))
    slope = F.when(
        x_varies,
        F.try_divide(
            sum_products("on_x.offset", "on_y.offset"),
            sum_products("on_x.offset", "on_x.offset"),
        ),
    )
    return pair_counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("pair_count"),
        F.when(x_varies & y_varies, correlation("on_x.offset", "on_y.offset")).alias(
            "pearson"
        ),
        F.when(
            x_varies & y_varies, correlation("on_x.rank_offset", "on_y.rank_offset")
        ).alias("spearman"),
        slope.alias("slope"),
        (F.max("on_y.mean") - slope * F.max("on_x.mean")).alias("intercept"),
    )


def _centred_values(pair_counts: DataFrame) -> DataFrame:
    """Return the mean-centred value and rank for each distinct value of each axis."""
    unpivoted_df = pair_counts.unpivot("count", ["x", "y"], "axis", "value")
    counts = unpivoted_df.groupBy("axis", "value").agg(F.sum("count").alias("count"))
    weights = {"through": F.col("count"), "sum": F.col("count") * F.col("value")}
    mean = F.col("sum_total") / F.col("through_total")
    mean_rank = F.col("through") - (F.col("count") - 1) / 2
    return with_running_totals(counts, F.col("value"), weights, ["axis"]).select(
        "axis",
        "value",
        mean.alias("mean"),
        (F.col("value") - mean).alias("offset"),
        (mean_rank - (F.col("through_total") + 1) / 2).alias("rank_offset"),
    )
