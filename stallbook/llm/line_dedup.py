"""Exact and fuzzy line-level deduplication across a corpus, keeping the first occurrence.

Near-duplicates are found with a deletion-neighbourhood join (Mor and Fraenkel, 1982; Bocek et al., 2007). A variant
of a line has one gap per allowed edit, and each gap deletes zero or one character. Two lines are within the maximum
edit distance if and only if they share a variant, including its gap positions. All lines with the same blocking key
are therefore near-duplicates, and each only needs to be compared with the earliest one, regardless of block size.

For one edit, a line has about twice as many variants as characters, which would make the shuffle roughly 50 times
the corpus size. To avoid this, gaps start wide, deleting whole segments, and are narrowed in stages. Lines that share
a variant also share every wider variant that encloses it, so narrowing only the shared variants loses no matches.
"""

from __future__ import annotations

from itertools import combinations_with_replacement, product
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.corpus import (
    WHITESPACE,
    document_key,
    apply_arrow_udf,
    pack_unique_documents,
    materialize,
    stored_meanwhile,
    text_or_empty,
    unpack_rows,
)
from stallbook.operators.fence import with_pushdown_barrier
from stallbook.operators.joins import lookup_join


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_length: int = 20
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` from each document, updating ``n_chars`` if present.

    A document is dropped if removing its duplicate lines leaves only whitespace. Documents with no duplicate lines,
    including null and empty texts, are returned unchanged. Rows are deduplicated on ID and text.
    """
    duplicates = find_duplicate_lines(docs, max_edits, min_fuzzy_length)
    duplicates_by_doc = duplicates.groupBy("document").agg(
        F.collect_list("line_no").alias("lost")
    )
    rows = pack_unique_documents(docs).join(
        materialize(duplicates_by_doc), "document", "left"
    )
    rows = with_pushdown_barrier(
        rows.withColumn("lines", F.when(F.isnotnull("lost"), F.split("row.text", "\n")))
    )
    retained_line_nos = F.array_except(
        F.transform("lines", lambda _, line_no: line_no), "lost"
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    rows = with_pushdown_barrier(rows.select("row", deduped_text.alias("rest")))
    rows = rows.filter(F.isnull("rest") | (_trim_line(F.col("rest")) != ""))
    updates = {"text": F.coalesce("rest", "row.text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length("rest").cast(docs.schema["n_chars"].dataType), "row.n_chars"
        )
    return unpack_rows(rows, **updates)


def find_duplicate_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_length: int = 20
) -> DataFrame:
    """Return each duplicate line's ``document`` key, 0-based ``line_no``, ``earlier`` match position and ``edits``.

    Lines are split on line feeds and trimmed before comparison; blank lines are ignored. A line duplicates an earlier
    one if they are equal, or if both have at least ``min_fuzzy_length`` characters and their Levenshtein distance is
    at most ``max_edits``. The earlier line may itself be a duplicate. Lines are ordered by ``document_key``, then by
    line number. The cost grows steeply with ``max_edits``.
    """
    if not 0 <= max_edits < min_fuzzy_length:
        raise ValueError("max_edits must be 0 at least, and less than min_fuzzy_length")
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    duplicates, candidates = _find_duplicates_and_candidates(
        _explode_lines(texts), max_edits, min_fuzzy_length
    )
    if max_edits:
        # The candidate set grows with the corpus, so use a sort-merge join instead of a broadcast.
        candidate_docs = texts.join(
            candidates.select("place.document").hint("merge"), "document", "left_semi"
        )
        with stored_meanwhile(
            _explode_lines(candidate_docs).join(candidates, "place").distinct()
        ) as lines:
            duplicates = duplicates.unionByName(
                materialize(_find_near_duplicates(lines, max_edits))
            )
    return duplicates.select("place.document", "place.line_no", "earlier", "edits")


def _find_duplicates_and_candidates(
    lines: DataFrame, max_edits: int, min_fuzzy_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the exact duplicates, and the ``line_id`` and ``place`` of each near-duplicate candidate.

    Candidates are the distinct lines that share one of their widest variants with another line.
    """
    is_fuzzy_eligible = F.col("length") >= min_fuzzy_length
    blocking_keys = F.when(
        is_fuzzy_eligible,
        F.array(*[variant.key() for variant in _build_widest_variants(max_edits)]),
    ).alias("keys")
    with stored_meanwhile(
        lines.select("place", F.unhex(F.md5("line")).alias("digest"), blocking_keys)
    ) as hashed_lines:
        agg_exprs = [
            F.min("place").alias("place"),
            F.first("keys").alias("keys"),
            F.count("*").alias("copies"),
        ]
        grouped = (
            hashed_lines.groupBy("digest")
            .agg(*agg_exprs)
            .withColumn("line_id", F.monotonically_increasing_id())
        )
        with stored_meanwhile(grouped) as distinct_lines:
            first_occurrences = distinct_lines.filter("copies > 1").select(
                "digest", F.col("place").alias("earlier")
            )
            duplicates = (
                hashed_lines.join(first_occurrences, "digest")
                .filter("earlier < place")
                .selectExpr("place", "earlier", "0 AS edits")
            )
            collisions = _filter_colliding_variants(
                distinct_lines.select("line_id", F.explode("keys").alias("key"))
            )
            candidates = distinct_lines.join(collisions, "line_id", "left_semi").select(
                "line_id", "place"
            )
            return materialize(duplicates.distinct()), materialize(candidates)


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "document", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.select(
        F.struct("document", "line_no").alias("place"),
        _trim_line(F.col("line")).alias("line"),
    )
    return (
        with_pushdown_barrier(lines)
        .filter(F.col("line") != "")
        .withColumn("length", F.length("line"))
    )


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. ``btrim`` scans the whole string, so it only runs on the few padded lines."""
    is_padded = F.lit(False)
    for character in WHITESPACE:
        is_padded |= line.startswith(character) | line.endswith(character)
    return F.when(is_padded, F.btrim(line, F.lit(WHITESPACE))).otherwise(line)


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Given distinct ``lines``, return those within ``max_edits`` of an earlier line, each with its earliest match."""
    widest_variants = [
        variant.as_struct() for variant in _build_widest_variants(max_edits)
    ]
    variants = _with_blocking_keys(
        lines.select("*", F.inline(F.array(*widest_variants))), max_edits
    )
    for width in (F.ceil(F.sqrt("width")).cast("int"), F.lit(1)):
        variants = _with_blocking_keys(
            _narrow_variants(
                _filter_colliding_variants(variants).join(lines, "line_id"),
                width,
                max_edits,
            ),
            max_edits,
        )

    key_positions = materialize(
        _filter_colliding_variants(variants)
        .join(lines, "line_id")
        .select("key", "place")
    )
    earliest_by_key = key_positions.groupBy("key").agg(F.min("place").alias("earlier"))
    candidate_pairs = (
        lookup_join(key_positions, earliest_by_key, "key")
        .filter("earlier < place")
        .select("place", "earlier")
        .distinct()
    )
    earlier_lines = lines.select(
        F.col("place").alias("earlier"), F.col("line").alias("other")
    )
    line_pairs = candidate_pairs.join(lines, "place").join(earlier_lines, "earlier")

    def compute_distances(pairs: pa.StructArray) -> pa.Array:
        return pa.array(
            [edit_distance(*pair.values(), max_edits) for pair in pairs.to_pylist()],
            pa.int32(),
        )

    pair = F.struct(
        F.make_valid_utf8("line").alias("line"),
        F.make_valid_utf8("other").alias("other"),
    )
    scored_pairs = line_pairs.withColumn(
        "edits", apply_arrow_udf(lines.sparkSession, compute_distances, pair, "int")
    )
    earliest_match = F.min(F.struct("earlier", "edits")).alias("match")
    return (
        scored_pairs.filter(F.col("edits") <= max_edits)
        .groupBy("place")
        .agg(earliest_match)
        .select("place", "match.*")
    )


def edit_distance(left: str, right: str, max_edits: int) -> int:
    """Return the Levenshtein distance, capped at ``max_edits + 1``.

    Unlike Spark's ``levenshtein``, this runs in linear time on long lines.
    """
    if left == right:
        return 0
    if not max_edits or abs(len(left) - len(right)) > max_edits:
        return max_edits + 1
    prefix_len = len(commonprefix([left, right]))
    return 1 + min(
        edit_distance(left[prefix_len + a :], right[prefix_len + b :], max_edits - 1)
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


class _Variant(NamedTuple):
    """A deletion variant of ``line``: gap start offsets (``gaps``), per-gap ``empty`` flags and a common ``width``.

    A flag is 1 if the line has no character to delete at that gap, otherwise 0. Offsets treat every gap as filled.
    """

    gaps: list[Column]
    empty: list[Column]
    width: Column

    def key(self) -> Column:
        """Return the blocking key: a hash of the gap offsets and the substrings outside the gaps."""
        substrings, start, shift = [], F.lit(0), F.lit(0)
        for gap, is_empty in zip(self.gaps, self.empty):
            substrings.append(F.substring("line", start - shift + 1, gap - start))
            start, shift = gap + self.width, shift + is_empty
        substrings.append(
            F.substr(F.col("line"), F.greatest(start - shift, F.lit(0)) + 1)
        )
        return F.xxhash64(F.col("length") + shift, *self.gaps, *substrings)

    def as_struct(self) -> Column:
        values = (F.array(*self.gaps), F.array(*self.empty), self.width)
        return F.struct(
            *[value.alias(name) for name, value in zip(self._fields, values)]
        )


def _build_widest_variants(max_edits: int) -> list[_Variant]:
    """Build variants whose gaps each cover one of ``max_edits + 1`` equal segments, leaving at least one intact."""
    variants = []
    for empty_flags in product((0, 1), repeat=max_edits):
        width = F.ceil((F.col("length") + sum(empty_flags)) / (max_edits + 1)).cast(
            "int"
        )
        for segments in combinations_with_replacement(range(max_edits + 1), max_edits):
            variants.append(
                _Variant(
                    [width * segment for segment in segments],
                    list(map(F.lit, empty_flags)),
                    width,
                )
            )
    return variants


def _with_blocking_keys(variants: DataFrame, max_edits: int) -> DataFrame:
    gaps, empty_flags = (
        [F.col(name)[i] for i in range(max_edits)] for name in ("gaps", "empty")
    )
    key = _Variant(gaps, empty_flags, F.col("width")).key()
    return materialize(variants.select("line_id", *_Variant._fields, key.alias("key")))


def _narrow_variants(variants: DataFrame, width: Column, max_edits: int) -> DataFrame:
    """Generate all variants whose gaps have the new ``width``, start within the previous gaps and are in order."""
    variants = variants.withColumn("narrow", width)
    max_offset = F.col("length") + F.aggregate(
        "empty", F.lit(-1), lambda acc, is_empty: acc + is_empty
    )
    gap_cols = [f"gap_{i}" for i in range(max_edits)]
    for i, gap_col in enumerate(gap_cols):
        start = F.col("gaps")[i]
        offsets = F.sequence(start, start + F.col("width") - 1, F.col("narrow"))
        variants = variants.withColumn(gap_col, F.explode(offsets)).filter(
            F.col(gap_col) <= max_offset
        )
    for prev_col, next_col in zip(gap_cols, gap_cols[1:]):
        variants = variants.filter(
            F.col(prev_col) + (F.col("narrow") == 1).cast("int") <= F.col(next_col)
        )
    return variants.withColumns({"gaps": F.array(*gap_cols), "width": F.col("narrow")})


def _filter_colliding_variants(variants: DataFrame) -> DataFrame:
    """Keep only the variants whose key is shared by more than one line."""
    shared_keys = (
        variants.groupBy("key")
        .agg((F.min("line_id") < F.max("line_id")).alias("is_shared"))
        .filter("is_shared")
    )
    return lookup_join(variants, shared_keys, "key", "left_semi")
