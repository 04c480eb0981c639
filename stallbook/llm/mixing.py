"""Resample sources to target mixture weights using entropy balancing.

Based on Hainmueller (2012). Among all sampling rates that meet each source's target word count, this finds those
closest in relative entropy to sampling every document once. The dual problem is convex and has one variable per
source, its exponential tilt. A document's rate is ``exp(tilt * size)``, capped at the maximum number of copies. Each
document has one source, so the Hessian is diagonal and a single aggregation computes a Newton step for all sources.

Rates are then rounded by Pareto order sampling (Rosén, 1997): a document gets an extra copy with probability close
to the fractional part of its rate, and each source's sampled word count adds up to its target.

Per-source state stays in DataFrames, so this scales to millions of sources. This module never shuffles document text
unless the sources table is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.corpus import (
    WORD_PATTERN,
    with_join_hint,
    pack_rows,
    materialize,
    text_or_empty,
    unpack_rows,
)
from stallbook.operators.running_totals import with_running_totals
from stallbook.session import create_local_dataframe

# Newton's method stops once every target is met within this relative tolerance; rounding absorbs the residual.
TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 100
# The line search evaluates these multiples of the Newton step in a single pass.
_STEP_SIZES = [2 ** (power / 2) for power in range(-16, 13)]
# Documents are bucketed by rounding priority to bound the number of rows sorted per source.
_NUM_PRIORITY_BUCKETS = 1 << 16


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add the word count as ``size`` (0 for null text). Mixing also works with other measures, such as token counts."""
    return docs.withColumn(
        "size", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    )


def build_size_table(docs: DataFrame) -> DataFrame:
    """Materialize the columns that ``plan_mix`` needs, to avoid rescanning the text."""
    return materialize(with_word_counts(docs).select("doc_id", "source", "size"))


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan holding each source's target size, tilt and priority cutoff for rounding rates up."""

    sources: DataFrame
    max_copies: int
    length_power: float
    seed: int

    def with_copies(self, doc_sizes: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, ``rate`` and ``copies`` to rows with the ``build_size_table`` columns.

        Rows with no words, or whose source is not in the plan, get zero copies. The random draw depends only on ID,
        size and seed, so reruns are deterministic and rows that match on those values, including null IDs, get the
        same number of copies.
        """
        rows = _with_random_draws(doc_sizes, self.seed).join(
            with_join_hint(self.sources), "origin", "left"
        )
        rows = rows.withColumn(
            "rate", _sampling_rate(F.col("tilt"), self.max_copies, self.length_power)
        )
        is_rounded_up = F.coalesce(
            _rounding_priority() <= F.col("last_priority"), F.lit(False)
        )
        output_cols = {name: F.col(name) for name in ("source_size", "target", "rate")}
        return unpack_rows(
            rows,
            **output_cols,
            copies=(F.floor("rate") + is_rounded_up.cast("long")).cast("int"),
        )

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the resampled corpus with one row per copy, preserving all input columns, including the ID."""
        rows = pack_rows(
            docs, doc_id=F.col("doc_id"), source=F.col("source"), text=F.col("text")
        )
        rows_with_copies = self.with_copies(with_word_counts(rows).drop("text"))
        return unpack_rows(
            rows_with_copies.select(
                "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
            )
        )


def plan_mix(
    doc_sizes: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    scale: float = 1.0,
    max_copies: int = 2,
    length_power: float = 1.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``scale`` times the total word count, allocated across sources by ``weights``.

    ``doc_sizes`` has ``doc_id``, ``source`` and ``size`` columns and is scanned twice. ``weights`` is a mapping or a
    DataFrame with ``source`` and ``weight`` columns. Null is treated as a regular source, and sources without a
    positive weight are excluded. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed to the other sources by weight. A source's sampled word count differs from its target by at most
    half the words in one priority bucket, which usually holds a single document.

    The tilt is applied to ``size ** length_power``. With 1, documents are weighted equally in the entropy, so
    downsampling and upsampling mostly affect long documents. With 0, words are weighted equally and each source has a
    uniform rate.
    """
    if scale < 0 or max_copies < 1:
        raise ValueError(
            "scale must not be negative, and max_copies must be 1 at least"
        )
    if not isinstance(weights, DataFrame):
        weights = create_local_dataframe(
            doc_sizes.sparkSession, weights.items(), "source string, weight double"
        )
    rows = _with_random_draws(doc_sizes, seed).drop("row")
    size_histogram = materialize(
        rows.groupBy("origin", "size").agg(F.sum("size").alias("words"))
    )
    targets = _compute_source_targets(size_histogram, weights, scale, max_copies)
    tilts = _solve_dual(size_histogram, targets, max_copies, length_power)
    doc_rates = rows.join(with_join_hint(tilts), "origin").withColumn(
        "rate", _sampling_rate(F.col("tilt"), max_copies, length_power)
    )
    return MixPlan(
        materialize(tilts.join(_find_priority_cutoffs(doc_rates), "origin", "left")),
        max_copies,
        length_power,
        seed,
    )


def _with_random_draws(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Pack rows and add a seeded uniform ``draw``. ``origin`` wraps the source in a struct for null-safe joins."""
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    rows = pack_rows(doc_sizes, origin=F.struct("source"), size=size)
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row.doc_id", "size"), 12) + 0.5
    ) / 2**52
    return rows.withColumn("draw", draw)


def _compute_source_targets(
    size_histogram: DataFrame, weights: DataFrame, scale: float, max_copies: int
) -> DataFrame:
    """Compute targets by water-filling: each source gets its weight times a common multiplier, up to its cap."""
    weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        size_histogram.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .join(weights, "origin", "left")
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    total_target = scale * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = max_copies * F.col("source_size")
    weight = F.col("weight")
    # Sources reach their caps in this order. Assuming the wrong number of capped sources underestimates the multiplier.
    sort_key = F.struct(cap / weight, "origin")
    running_totals = with_running_totals(
        sources.filter(weight > 0), sort_key, {"caps": cap, "weights": weight}
    )
    candidate_multiplier = (total_target - F.col("caps") + cap) / (
        F.col("weights_total") - F.col("weights") + weight
    )
    multiplier = running_totals.agg(F.max(candidate_multiplier)).first()[0] or 0.0
    return sources.select(
        "origin", "source_size", F.least(cap, weight * multiplier).alias("target")
    )


def _solve_dual(
    size_histogram: DataFrame, targets: DataFrame, max_copies: int, length_power: float
) -> DataFrame:
    """Add each source's ``tilt`` using Newton's method. The dual gradient is the expected word count minus the target."""
    target, tilt, gradient, curvature = map(
        F.col, ("target", "tilt", "gradient", "curvature")
    )
    # Sources whose target is zero or at the cap have an infinite tilt and skip the search.
    boundary_tilt = F.when(target <= 0, float("-inf")).when(
        target >= max_copies * F.col("source_size"), float("inf")
    )
    initial_state = {
        "tilt": F.coalesce(boundary_tilt, F.lit(0.0)),
        "step": F.lit(0.0),
        "solved": boundary_tilt.isNotNull(),
    }
    state = materialize(targets.withColumns(initial_state))
    for _ in range(MAX_NEWTON_STEPS):
        unsolved = state.filter(~F.col("solved"))
        if not (n_unsolved := unsolved.count()):
            return state.drop("step", "solved")
        candidate_tilts = F.array_distinct(
            F.transform(
                F.lit(_STEP_SIZES), lambda step_size: tilt + step_size * F.col("step")
            )
        )
        candidates = size_histogram.join(
            with_join_hint(unsolved, n_unsolved), "origin"
        ).withColumn("tilt", F.explode(candidate_tilts))
        rate = _sampling_rate(tilt, max_copies, length_power)
        rate_derivative = F.when(
            (rate < max_copies) | (tilt == 0), rate * F.pow("size", length_power)
        ).otherwise(0.0)
        derivatives = candidates.groupBy("origin", "source_size", "target", "tilt").agg(
            (F.sum(rate * F.col("words")) - target).alias("gradient"),
            F.sum(rate_derivative * F.col("words")).alias("curvature"),
        )
        has_converged = F.abs(gradient) <= TOLERANCE * target
        update = F.struct(
            "tilt",
            (-F.try_divide(gradient, curvature)).alias("step"),
            has_converged.alias("solved"),
        )
        # Rank unconverged points with zero curvature last, since their next Newton step is undefined.
        best_update = F.min_by(
            update, F.struct(~has_converged & (curvature <= 0), F.abs(gradient), "tilt")
        ).alias("best")
        updated_state = (
            derivatives.groupBy("origin", "source_size", "target")
            .agg(best_update)
            .select("*", "best.*")
            .drop("best")
        )
        state = materialize(state.filter("solved").unionByName(updated_state))
    raise RuntimeError(f"the rates did not converge in {MAX_NEWTON_STEPS} Newton steps")


def _sampling_rate(tilt: Column, max_copies: int, length_power: float) -> Column:
    capped_rate = F.least(
        F.exp(tilt * F.pow("size", length_power)), F.lit(float(max_copies))
    )
    return F.when((F.col("size") > 0) & tilt.isNotNull(), capped_rate).otherwise(0.0)


def _rounding_priority() -> Column:
    """Return the Pareto sampling priority bucket, or null if the rate is an integer.

    A larger fractional part or a smaller random draw gives a lower bucket, which is rounded up first.
    """
    draw, fraction = F.col("draw"), F.col("rate") % 1
    odds_numerator = draw * (1 - fraction)
    odds_denominator = fraction * (1 - draw)
    return F.when(
        fraction > 0,
        F.floor(
            _NUM_PRIORITY_BUCKETS * odds_numerator / (odds_numerator + odds_denominator)
        ),
    )


def _find_priority_cutoffs(doc_rates: DataFrame) -> DataFrame:
    """For each source, find the last priority bucket whose extra copies bring its word count closer to the target."""
    buckets = doc_rates.groupBy(
        "origin", "target", _rounding_priority().alias("priority")
    ).agg(
        F.sum("size").alias("words"),
        F.sum(F.floor("rate") * F.col("size")).alias("certain"),
    )
    sum_cols = {
        "extra": F.when(F.isnotnull("priority"), F.col("words")),
        "whole": F.col("certain"),
    }
    running_totals = with_running_totals(
        buckets, F.col("priority"), sum_cols, ["origin"]
    )
    selected_buckets = running_totals.filter(
        "whole_total + extra - words / 2 <= target"
    )
    return selected_buckets.groupBy("origin").agg(
        F.max("priority").alias("last_priority")
    )
