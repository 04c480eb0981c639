"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

Based on Rousseeuw and Van Driessen (1999). A concentration step (C-step) selects the fraction of a group's points
closest to the current estimate and uses their mean and covariance as the next one; each step lowers the determinant.
Here a step is one aggregation: Spark sums the points' moments in narrow bins of Mahalanobis distance, and only those
sums, at most a few thousand rows regardless of group size, go to a single task. The bin at the cutoff gets a
fractional weight, which also resolves ties. A ridge term keeps the covariance nonsingular, as in Boudt et al. (2020).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.corpus import with_join_hint, materialize

# Bin width on the ln(1 + squared distance) scale.
DISTANCE_BIN_WIDTH = 0.01
# An estimate has converged once a step reduces its log determinant by less than this.
TOLERANCE = 0.02

_ESTIMATE_SCHEMA = "group string, start string, centre array<double>, whitening array<double>, log_det double, settled boolean"


def fit_mcd(
    points: DataFrame, resolutions: Sequence[float], support: float
) -> DataFrame:
    """Fit the ``centre`` and ``whitening`` for ``mahalanobis_distance`` to each ``group`` (string) of ``point`` arrays.

    ``support`` is the fraction of a group used for the estimate. ``resolutions`` gives the noise floor of each axis;
    their squares are added to the variances. Runs twice, initialized from the medians and from the classical
    estimate, and returns the result with the smaller determinant.
    """
    n_dims = len(resolutions)
    estimates = materialize(_build_initial_estimates(points, resolutions))
    ridge = np.diag(np.square(resolutions))
    correction = _consistency_factor(support, n_dims)

    def update_estimate(bins: pa.Table) -> pa.Table:
        return _run_concentration_step(bins, ridge, support, correction)

    # The loop terminates because the ridge bounds the determinant from below and every unconverged step lowers it.
    while n_unconverged := (unconverged := estimates.filter("NOT settled")).count():
        bins = _aggregate_distance_bins(
            points.join(with_join_hint(unconverged, n_unconverged), "group"), n_dims
        )
        updated = bins.groupBy("group", "start").applyInArrow(
            update_estimate, _ESTIMATE_SCHEMA
        )
        estimates = materialize(estimates.filter("settled").unionByName(updated))
    best = F.min_by(
        F.struct("centre", "whitening"), F.struct(F.round("log_det", 6), "start")
    ).alias("best")
    return estimates.groupBy("group").agg(best).select("group", "best.*")


def mahalanobis_distance(n_dims: int) -> Column:
    """Return the Mahalanobis distance of ``point`` from ``centre``; ``whitening`` is the inverse Cholesky factor."""
    deviations = [f"(point[{axis}] - centre[{axis}])" for axis in range(n_dims)]
    whitened = [
        " + ".join(
            f"whitening[{row * n_dims + column}] * {deviations[column]}"
            for column in range(row + 1)
        )
        for row in range(n_dims)
    ]
    return F.sqrt(F.expr(" + ".join(f"({term}) * ({term})" for term in whitened)))


def _build_initial_estimates(
    points: DataFrame, resolutions: Sequence[float]
) -> DataFrame:
    """Build two initial estimates per group. Values are quantized before taking medians to keep cardinality low."""
    steps = [resolution / 8 for resolution in resolutions]
    medians = [
        F.median(F.rint(F.col("point")[axis] / step)) * step
        for axis, step in enumerate(steps)
    ]
    return (
        points.groupBy("group")
        .agg(F.array(*medians).alias("centre"))
        .select(
            "group",
            F.explode(F.lit(["medians", "classical"])).alias("start"),
            "centre",
            F.lit(np.diag(1 / np.array(resolutions)).ravel().tolist()).alias(
                "whitening"
            ),
            F.lit(math.inf).alias("log_det"),
            F.lit(False).alias("settled"),
        )
    )


def _aggregate_distance_bins(points: DataFrame, n_dims: int) -> DataFrame:
    pairs = combinations_with_replacement(range(n_dims), 2)
    terms = [
        "1D",
        *[f"point[{axis}]" for axis in range(n_dims)],
        *[f"point[{a}] * point[{b}]" for a, b in pairs],
    ]
    distance_bin = F.floor(
        F.log1p(F.pow(mahalanobis_distance(n_dims), 2)) / DISTANCE_BIN_WIDTH
    ).alias("ring")
    moments = F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")
    return points.groupBy("group", "start", "log_det", distance_bin).agg(
        moments.alias("moments")
    )


def _run_concentration_step(
    bins: pa.Table, ridge: np.ndarray, support: float, correction: float
) -> pa.Table:
    n_dims = len(ridge)
    previous = bins.slice(0, 1).select(["group", "start", "log_det"]).to_pylist()[0]
    moments = (
        bins.sort_by("ring")["moments"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(bins), -1)
    )
    # The first step of the classical run uses all points.
    fraction = (
        1.0
        if previous["start"] == "classical" and math.isinf(previous["log_det"])
        else support
    )
    counts = moments[:, 0]
    weights = np.clip((fraction * counts.sum() - np.cumsum(counts)) / counts + 1, 0, 1)
    means = weights @ moments / (weights @ counts)
    centre = means[1 : n_dims + 1]
    products = np.empty((n_dims, n_dims))
    upper = np.triu_indices(n_dims)
    products[upper] = products.T[upper] = means[n_dims + 1 :]
    cholesky_factor = np.linalg.cholesky(
        correction * (products - np.outer(centre, centre)) + ridge
    )
    log_det = 2 * float(np.log(np.diag(cholesky_factor)).sum())
    updated = {
        "centre": centre,
        "whitening": np.linalg.inv(cholesky_factor).ravel(),
        "log_det": log_det,
    }
    return pa.Table.from_pylist(
        [previous | updated | {"settled": previous["log_det"] - log_det < TOLERANCE}]
    )


def _consistency_factor(support: float, n_dims: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``support`` fraction.

    The chi-squared quantile and CDF use the Wilson-Hilferty cube-root approximation.
    """
    if support == 1:
        return 1.0

    def wilson_hilferty(dof: int) -> NormalDist:
        return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))

    quantile = n_dims * wilson_hilferty(n_dims).inv_cdf(support) ** 3
    return support / wilson_hilferty(n_dims + 2).cdf(
        (quantile / (n_dims + 2)) ** (1 / 3)
    )
