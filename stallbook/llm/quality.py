"""Quality filtering with two fixed rules plus outlier detection per language and source.

The baseline is a robust estimate of the centre and covariance of seven statistics. Low-quality documents can't skew
it as long as they make up well under half of their group, and no per-language threshold is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.corpus import (
    with_join_hint,
    apply_text_udf,
    pack_rows,
    materialize,
    unpack_rows,
)
from stallbook.llm.robust_covariance import mahalanobis_distance, fit_mcd
from stallbook.llm.text_statistics import (
    STATISTIC_NAMES,
    STATISTICS_SCHEMA,
    text_statistics,
)
from stallbook.operators.fence import with_pushdown_barrier
from stallbook.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Text statistics have far heavier tails than a normal distribution, where a threshold of 4 would reject 2.5%.
MAX_DISTANCE = 8.0

# (numerator, denominator, resolution), where resolution is the noise floor of the transformed ratio.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.03),
    ("n_punctuation", "word_chars", 0.03),
    ("n_capitals", "word_chars", 0.03),
    ("n_digits", "word_chars", 0.06),
    ("n_dup_lines", "n_lines", 0.15),
    ("n_repeat_words", "n_words", 0.15),
)
_WORD_LENGTH_RESOLUTION = 0.03
_RESOLUTIONS = (
    _WORD_LENGTH_RESOLUTION,
    *[resolution for _, _, resolution in _RATIO_FEATURES],
)


def build_quality_report(docs: DataFrame) -> DataFrame:
    """Return every row's statistics and quality flag, without its text, using baselines fitted on the same corpus."""
    stats = materialize(
        with_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text")
    )
    return with_quality_flag(stats, fit_quality_baselines(stats))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """Return the rows that ``with_quality_flag`` keeps, with their original columns.

    Texts are read twice but never materialized.
    """
    baselines = fit_quality_baselines(
        with_statistics(docs.select("lang", "source", "text"))
    )
    rows = pack_rows(
        docs, lang=F.col("lang"), source=F.col("source"), text=F.col("text")
    )
    return unpack_rows(
        with_quality_flag(with_statistics(rows), baselines).filter("kept")
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``text_statistics`` counts for the full text (all 0 if it is null or empty) and ``base_failed``.

    ``base_failed`` is true if there are fewer than ``MIN_WORDS`` words or over ``MAX_REPEATED_PERCENT`` are repeats.
    """
    rows = pack_rows(
        docs, counts=apply_text_udf(docs, text_statistics, STATISTICS_SCHEMA)
    )
    counts = F.col("counts")
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < MIN_WORDS) | is_repetitive
    return unpack_rows(
        rows,
        **{name: counts[name] for name in STATISTIC_NAMES},
        base_failed=base_failed,
    )


def fit_quality_baselines(
    stats: DataFrame, support: float = 0.55, min_group_size: int = 30
) -> DataFrame:
    """Fit a baseline for each language and source in the output of ``with_statistics``.

    Uses all rows that pass the fixed rules, but deduplicates feature vectors within a source so that a heavily copied
    document doesn't dominate the baseline. A covariance needs ``min_group_size`` points: a smaller source falls back
    to its language, a smaller language to the whole corpus, and a smaller corpus gets no baseline.
    """
    if not 0.5 <= support <= 1:
        raise ValueError("support must lie between 0.5 and 1")
    points = stats.filter(~F.col("base_failed")).select(
        _group_key().alias("origin"), _feature_vector().alias("point")
    )
    points = materialize(points.distinct())
    # Each point belongs to three groups, numbered from most to least specific.
    group_keys = (
        F.array("origin.lang", "origin.source"),
        F.array("origin.lang"),
        F.array().cast("array<string>"),
    )
    groups = F.posexplode(F.array(*map(F.to_json, group_keys))).alias("width", "group")
    memberships = materialize(
        points.groupBy("origin").count().select("origin", "count", groups)
    )
    eligible_groups = (
        memberships.groupBy("group")
        .agg(F.sum("count").alias("size"))
        .filter(F.col("size") >= min_group_size)
    )
    most_specific = F.min_by("group", "width").alias("group")
    selected_groups = materialize(
        lookup_join(memberships, eligible_groups, "group")
        .groupBy("origin")
        .agg(most_specific)
    )
    group_points = materialize(
        points.select("point", groups).join(
            with_join_hint(selected_groups), "group", "left_semi"
        )
    )
    return materialize(
        lookup_join(
            selected_groups, fit_mcd(group_points, _RESOLUTIONS, support), "group"
        )
    )


def with_quality_flag(
    stats: DataFrame, baselines: DataFrame, max_distance: float = MAX_DISTANCE
) -> DataFrame:
    """Add the Mahalanobis ``distance`` from the row's baseline, and ``kept`` (neither ``base_failed`` nor an outlier).

    The distance is null for a row that is ``base_failed`` or has no baseline; only the fixed rules apply then.
    Ids are ignored, so null ids and duplicate rows are evaluated like any others.
    """
    rows = pack_rows(
        stats,
        origin=_group_key(),
        point=F.when(~F.col("base_failed"), _feature_vector()),
    )
    rows = with_pushdown_barrier(rows).join(with_join_hint(baselines), "origin", "left")
    rows = rows.withColumn("distance", mahalanobis_distance(len(_RESOLUTIONS)))
    is_kept = ~F.col("row.base_failed") & F.coalesce(
        F.col("distance") <= max_distance, F.lit(True)
    )
    return unpack_rows(rows, distance=F.col("distance"), kept=is_kept)


def _group_key() -> Column:
    return F.struct("lang", "source")


def _feature_vector() -> Column:
    """Return the log of the mean word length and the arcsine square root of each ratio, which stabilizes variance."""
    ratios = [
        F.asin(F.sqrt(F.try_divide(numerator, denominator)))
        for numerator, denominator, _ in _RATIO_FEATURES
    ]
    return F.array(F.log(F.try_divide("word_chars", "n_words")), *ratios)
