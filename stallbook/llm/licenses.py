"""License detection by hashing normalized text, implemented with built-in Spark functions only.

Documents and known licenses are normalized, loosely following the SPDX matching guidelines, and joined on the
digest of the normalized text. A match therefore always covers an entire text, paragraph or line, never a substring:
"not released under the MIT License" matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.llm.corpus import (
    document_key,
    with_join_hint,
    materialize,
    text_or_empty,
)
from stallbook.llm.license_texts import USAGE_CATEGORIES, iter_license_texts
from stallbook.operators.fence import with_pushdown_barrier
from stallbook.session import create_local_dataframe

# Maps spelling variants, or their stems, to a canonical form.
CANONICAL_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https:": "http:",
    "isation": "ization",
    "ise": "ize",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "modell": "model",
    "offence": "offense",
    "practize": "practice",
    "programme": "program",
    "whilst": "while",
    "wilful": "willful",
}

# Non-alphanumeric characters at the start of a line, such as comment markers.
_LINE_PREFIX_PATTERN = r"^[^\p{L}\p{N}\n]*"
_COPYRIGHT_PATTERN = r"(?:copyright[ \t:]*(?:\(c\)|©|\d{4}|[<\[{]y)|(?:\(c\)|©) *(?:copyright|\d{4})).*?(?=all rights reserved|$)"
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def build_license_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue of ``license``, ``usage`` and ``text``. Append rows to add custom licenses."""
    return create_local_dataframe(
        spark, iter_license_texts(), "license string, usage string, text string"
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return one row per document with ``doc_id``, sorted ``licenses``, ``usage`` and the supporting ``matches``.

    Each match has a ``scope`` (text, paragraph or line), a 1-based paragraph or line ``number``, and a ``license``.
    If the full text matches, paragraph and line matches are omitted. ``usage`` is the matched category that comes last
    in ``USAGE_CATEGORIES``. Documents with no matches, including null and empty ones, get empty arrays and a null
    ``usage``. Rows are deduplicated on ID and text, with null IDs treated as equal. One catalogue text may map to
    multiple licenses.
    """
    digest_lookup = _build_digest_lookup(
        build_license_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    segments = (
        _hash_text_segments(docs)
        .join(digest_lookup, "digest", "left")
        .filter(F.isnotnull("license") | (F.col("scope") == "text"))
    )
    match = F.when(
        F.isnotnull("license"), F.struct("scope", "number", "license", "usage")
    )
    matches_by_doc = segments.groupBy("document").agg(
        F.array_sort(F.collect_set(match)).alias("matches")
    )
    full_text_matches = F.filter("matches", lambda match: match["scope"] == "text")
    preferred_matches = matches_by_doc.withColumn(
        "matches",
        F.when(F.size(full_text_matches) > 0, full_text_matches).otherwise(
            F.col("matches")
        ),
    )
    return preferred_matches.select(
        F.col("document.doc_id"),
        F.array_sort(F.array_distinct("matches.license")).alias("licenses"),
        F.try_element_at(
            F.array_intersect(F.lit(list(USAGE_CATEGORIES)), F.col("matches.usage")),
            F.lit(-1),
        ).alias("usage"),
        F.transform("matches", lambda match: match.dropFields("usage")).alias(
            "matches"
        ),
    )


def normalize_license_text(text: Column) -> Column:
    """Normalize text for license matching.

    Lowercase it, strip copyright lines and list numbers, standardize spellings, and keep only letters, digits and
    line feeds.
    """
    text = F.regexp_replace(
        F.lower(text),
        rf"(?md){_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})",
        "",
    )
    for variant, canonical in CANONICAL_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    text = F.regexp_replace(text, r"[^a-z\p{L}\p{N}\n]+", "")
    return F.regexp_replace(text, r"copyright(\n*)owner", "copyright$1holder")


def _hash_license_text(normalized_text: Column) -> Column:
    """Return the SHA-256 digest, ignoring line breaks and, unless it is the entire text, "All rights reserved"."""
    single_line = F.replace(normalized_text, F.lit("\n"))
    stripped = F.replace(single_line, F.lit(_RIGHTS_RESERVED_TEXT))
    return F.sha2(
        F.when(single_line == _RIGHTS_RESERVED_TEXT, _RIGHTS_RESERVED_TEXT).otherwise(
            stripped
        ),
        256,
    )


def _build_digest_lookup(catalogue: DataFrame) -> DataFrame:
    normalized = with_pushdown_barrier(
        catalogue.select(
            "license", "usage", normalize_license_text(F.col("text")).alias("canonical")
        )
    )
    non_empty = normalized.filter(F.col("canonical").rlike("[^\n]"))
    digests = non_empty.select(
        _hash_license_text(F.col("canonical")).alias("digest"), "license", "usage"
    )
    return with_join_hint(materialize(digests.distinct()))


def _hash_text_segments(docs: DataFrame) -> DataFrame:
    """Return digests for each document's full text, non-empty lines and multi-line paragraphs."""
    texts = with_pushdown_barrier(
        docs.select(
            document_key().alias("document"),
            normalize_license_text(text_or_empty()).alias("text"),
        )
    )
    segments_by_scope = F.create_map(
        *[F.lit("text"), F.array("text")],
        *[F.lit("paragraph"), F.split(F.btrim("text", F.lit("\n")), "\n\n+")],
        *[F.lit("line"), F.split("text", "\n")],
    )
    scopes = texts.select(
        "document", F.explode(segments_by_scope).alias("scope", "units")
    )
    segments = scopes.select(
        "document", "scope", F.posexplode("units").alias("index", "unit")
    )
    scope, segment = F.col("scope"), F.col("unit")
    segments = segments.filter(
        (scope == "text")
        | F.when(scope == "line", segment != "").otherwise(segment.contains("\n"))
    )
    segment_number = (F.col("index") + 1).alias("number")
    return with_pushdown_barrier(
        segments.select(
            "document",
            "scope",
            segment_number,
            _hash_license_text(segment).alias("digest"),
        )
    )
