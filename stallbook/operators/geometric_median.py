"""Geometric medians for groups of any size, with a verified error bound.

A group's points are never collected in one task. They are aggregated into the cells of a log-polar grid
around an approximate centre, leaving at most a few thousand weighted centroids per group for Weiszfeld's
algorithm. Replacing points with centroids cannot increase the sum of distances, so a lower bound for
the centroids also holds for the points. A final scan checks the actual sum against that bound. The rare
groups that exceed the tolerance are retried on a finer grid centred on the previous estimate.
Unverified results are never returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join
from stallbook.scratch import materialize

# The total distance may exceed the optimum by the relative tolerance, plus the absolute tolerance per point.
RELATIVE_TOLERANCE = 0.009
ABSOLUTE_TOLERANCE = 5e-7

# Cell sizes relative to the distance from the centre. The last is fine enough for any input.
CELL_SIZES = (0.1, 0.02, 0.004)


def geometric_medians(
    points: DataFrame, group_col: str, x_col: str, y_col: str
) -> DataFrame:
    """Return ``point_count``, the median (``x_col``, ``y_col``) and ``mean_distance`` for each non-null group."""
    points = points.select(
        F.col(group_col).alias("group"),
        F.col(x_col).alias("x"),
        F.col(y_col).alias("y"),
    )
    centres = points.groupBy("group").agg(
        *[F.percentile_approx(axis, 0.5, 100).alias(f"at_{axis}") for axis in "xy"]
    )
    centres = materialize(centres)
    within_tolerance = (
        F.col("mean_distance")
        <= (1 + RELATIVE_TOLERANCE) * F.col("lower_bound") + ABSOLUTE_TOLERANCE
    )
    converged_dfs = []
    for cell_size in CELL_SIZES:
        estimates = materialize(
            _evaluate_medians(
                points, materialize(_solve_on_grid(points, centres, cell_size))
            )
        )
        converged_dfs.append(estimates.filter(within_tolerance))
        centres = estimates.filter(~within_tolerance)
        if centres.isEmpty():
            break
    else:
        unconverged_groups = [row["group"] for row in centres.orderBy("group").take(10)]
        raise ArithmeticError(
            f"no median could be proven accurate for {group_col} {unconverged_groups}"
        )
    medians = reduce(DataFrame.union, converged_dfs).select(
        "group", "point_count", "at_x", "at_y", "mean_distance"
    )
    return medians.toDF(group_col, "point_count", x_col, y_col, "mean_distance")


def _solve_on_grid(
    points: DataFrame, centres: DataFrame, cell_size: float
) -> DataFrame:
    dx = F.col("x") - F.col("at_x")
    dy = F.col("y") - F.col("at_y")
    ring = F.floor(F.log1p(F.hypot(dx, dy) / ABSOLUTE_TOLERANCE) / cell_size)
    sector = F.floor(F.atan2(dy, dx) / cell_size)
    cells = (
        lookup_join(points, centres, "group")
        .groupBy("group", "at_x", "at_y", ring, sector)
        .agg(
            F.struct(F.avg("x"), F.avg("y"), F.count("*").cast("double")).alias("cell")
        )
        .groupBy("group", "at_x", "at_y")
        .agg(F.collect_list("cell").alias("cells"))
    )
    group_type = points.schema["group"].dataType.simpleString()
    return cells.mapInArrow(
        _make_weiszfeld_solver(),
        f"group {group_type}, at_x double, at_y double, lower_bound double",
    )


def _evaluate_medians(points: DataFrame, medians: DataFrame) -> DataFrame:
    distance = F.hypot(F.col("x") - F.col("at_x"), F.col("y") - F.col("at_y"))
    return (
        lookup_join(points, medians, "group")
        .groupBy(*medians.columns)
        .agg(F.count("*").alias("point_count"), F.avg(distance).alias("mean_distance"))
    )


def _make_weiszfeld_solver(
    rtol: float = RELATIVE_TOLERANCE / 3,
    atol: float = ABSOLUTE_TOLERANCE / 10,
    max_iterations: int = 20_000,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a solver vectorized over all groups in a batch. It is a closure, so executors need only numpy."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            num_groups = batch.num_rows
            xs, ys, weights = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            group_ids = np.repeat(
                np.arange(num_groups), batch["cells"].value_lengths().to_numpy()
            )
            # Represent 2D points as complex numbers and normalize each group's weights to sum to one.
            centroids, weights = (
                xs + 1j * ys,
                weights / np.bincount(group_ids, weights, num_groups)[group_ids],
            )
            median = batch["at_x"].to_numpy() + 1j * batch["at_y"].to_numpy()
            lower_bound = np.zeros(num_groups)

            def weighted_mean(values: np.ndarray) -> np.ndarray:
                return np.bincount(group_ids, weights * values, num_groups)

            for _ in range(max_iterations):
                offset = centroids - median[group_ids]
                distance = np.abs(offset)
                cost = weighted_mean(distance)
                # Clamp the distance to avoid division by zero when the median coincides with a centroid.
                inv_distance = 1 / np.maximum(
                    distance, (cost * rtol / 2 + atol)[group_ids]
                )
                neg_gradient = weighted_mean(
                    offset.real * inv_distance
                ) + 1j * weighted_mean(offset.imag * inv_distance)
                # The unit vectors, centred and rescaled, form a feasible dual solution, which gives a lower bound.
                correction = neg_gradient.real * weighted_mean(
                    offset.real
                ) + neg_gradient.imag * weighted_mean(offset.imag)
                lower_bound = np.maximum(
                    lower_bound,
                    (weighted_mean(distance**2 * inv_distance) - correction)
                    / (1 + np.abs(neg_gradient)),
                )
                unconverged = cost > (1 + rtol) * lower_bound + atol
                if not unconverged.any():
                    break
                median[unconverged] += (
                    neg_gradient[unconverged] / weighted_mean(inv_distance)[unconverged]
                )
                active_mask = unconverged[group_ids]
                centroids, weights, group_ids = (
                    centroids[active_mask],
                    weights[active_mask],
                    group_ids[active_mask],
                )
            yield pa.record_batch(
                {
                    "group": batch["group"],
                    "at_x": median.real,
                    "at_y": median.imag,
                    "lower_bound": lower_bound,
                }
            )

    return solve
