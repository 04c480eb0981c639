"""I-Match fingerprints, implemented with built-in Spark functions only.

Based on Chowdhury et al. (2002) and Kołcz et al. (2004). Very common terms are uninformative and very rare ones are
mostly typos, so the lexicon is limited to a range of inverse document frequency (IDF). A signature is the hash of a
document's sorted, distinct lexicon terms. Changing a single term changes the signature, so additional signatures are
computed over random subsets of the lexicon, each unaffected by edits outside its subset. The subsets decrease in
size, so the fraction of matching signatures falls gradually as two texts diverge.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.corpus import with_join_hint, materialize, text_or_empty

# Fraction of the lexicon sampled for each signature: starts at 1 and halves every three signatures.
SAMPLE_FRACTIONS = tuple(2 ** (-step / 3) for step in range(24))

MAX_BROADCAST_TERMS = 2_000_000

_PRIME = 2**31 - 1


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 7.0
) -> DataFrame:
    """Return each ``term`` with ``min_idf <= idf <= max_idf``, where ``idf`` is ln(total rows / rows with the term).

    Terms are lowercased runs of letters and digits. Regardless of corpus size, the lexicon size is bounded by
    ``exp(max_idf)`` times the mean number of distinct terms per document.
    """
    terms = docs.select(F.explode(_distinct_terms()).alias("term")).filter(
        F.col("term") != ""
    )
    idf = F.log(F.lit(docs.count()) / F.count("*"))
    return materialize(
        terms.groupBy("term")
        .agg(idf.alias("idf"))
        .filter(F.col("idf").between(min_idf, max_idf))
    )


def fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    fractions: Sequence[float] = SAMPLE_FRACTIONS,
    min_terms: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``carry`` columns, lexicon term count (``n_terms``) and ``fingerprint``.

    A fingerprint is a colon-separated list of hex signatures, one per entry in ``fractions``. A signature is empty if
    its subset contains none of the document's terms. Fingerprints are comparable only when built with the same
    lexicon, fractions and seed. Texts with fewer than ``min_terms`` lexicon terms, including null and empty texts,
    cannot be identified by their terms, so they are hashed in full and match only exact duplicates. Rows are
    deduplicated on text and ``carry``, with nulls treated as equal.
    """
    lexicon_hashes = lexicon.select(
        F.xxhash64("term").alias("hash"), F.lit(True).alias("in_lexicon")
    )
    lexicon_hashes = with_join_hint(lexicon_hashes, max_rows=MAX_BROADCAST_TERMS)
    texts = docs.select(
        F.struct(*carry).alias("carried"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        "text",
    )
    terms = texts.select(
        "carried", "text_hash", F.posexplode(_distinct_terms()).alias("place", "term")
    )
    # Always keep the first term so that a text with no lexicon terms still produces a row.
    filtered_terms = (
        terms.withColumn("hash", F.xxhash64("term"))
        .join(lexicon_hashes, "hash", "left")
        .filter("in_lexicon OR place = 0")
    )
    # Shuffle terms as 31-bit codes, which are a fifth the size of the strings.
    term_code = F.when(F.col("in_lexicon"), F.pmod("hash", F.lit(_PRIME)).cast("int"))
    codes_by_doc = filtered_terms.groupBy("carried", "text_hash").agg(
        F.sort_array(F.collect_set(term_code)).alias("codes")
    )

    rng = random.Random(seed)
    subsets = F.array(
        *[_sample_term_codes(F.col("codes"), fraction, rng) for fraction in fractions]
    )
    signatures = F.transform(
        subsets, lambda codes: F.when(F.size(codes) > 0, _to_hex(F.xxhash64(codes)))
    )
    fallback_fingerprint = F.concat(
        _to_hex(F.col("text_hash")), F.lit(":" * (len(fractions) - 1))
    )
    fingerprint = F.when(
        F.size("codes") >= min_terms, F.array_join(signatures, ":", "")
    ).otherwise(fallback_fingerprint)
    return codes_by_doc.select(
        "carried.*", F.size("codes").alias("n_terms"), fingerprint.alias("fingerprint")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring positions where both are empty.

    The result is 1 for identical texts and near 0 for unrelated ones.
    """
    signatures = F.split(left, ":"), F.split(right, ":")
    matches = F.zip_with(
        *signatures, lambda x, y: F.when((x != "") | (y != ""), x == y)
    )
    n_matches = F.size(F.filter(matches, lambda is_match: is_match))
    return F.try_divide(n_matches, F.size(F.array_compact(matches)))


def _distinct_terms() -> Column:
    """Tokenize the text into distinct terms.

    The array is never empty: a text that is empty, or starts or ends with a separator, includes the term ''.
    """
    return F.array_distinct(
        F.split(F.lower(text_or_empty()), r"[^a-z\p{L}\p{M}\p{N}]+")
    )


def _sample_term_codes(codes: Column, fraction: float, rng: random.Random) -> Column:
    """Filter ``codes`` to a random ``fraction`` of the lexicon, using a new random linear hash on each call."""
    multiplier = F.lit(rng.randrange(1, _PRIME)).cast("long")
    offset = rng.randrange(_PRIME)
    return F.filter(
        codes,
        lambda code: (code * multiplier + offset) % _PRIME < round(fraction * _PRIME),
    )


def _to_hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))
