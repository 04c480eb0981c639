"""Tests for I-Match fingerprints."""

from __future__ import annotations

import math
import random
import re
import struct
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stallbook.llm.fingerprints import (
    SAMPLE_FRACTIONS,
    build_lexicon,
    fingerprints,
    fingerprint_similarity,
)
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.made_up import (
    make_edge_case_corpus,
    make_edge_case_rows,
    corpus,
    generate_prose,
)

TEXTS = [generate_prose(random.Random(seed)) for seed in range(200)]
SPARK_HASH_SEED = 42


def extract_terms(text: str) -> set[str]:
    return set(re.findall(r"\w+", text.lower()))


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(corpus(spark, TEXTS), max_idf=5)


def test_lexicon_contains_terms_within_idf_range(lexicon):
    idfs = {
        term: math.log(200 / count)
        for term, count in Counter(
            t for text in TEXTS for t in extract_terms(text)
        ).items()
    }
    assert min(idfs.values()) < 2 and max(idfs.values()) > 5
    assert_same_rows(
        lexicon.collect(), [(term, idf) for term, idf in idfs.items() if 2 <= idf <= 5]
    )


def test_first_signature_hashes_all_sorted_lexicon_terms(spark, lexicon):
    lexicon_terms = {row.term for row in lexicon.collect()}
    result_df = fingerprints(corpus(spark, TEXTS), lexicon)
    for row in result_df.collect():
        hashes = [
            xxh64_intdigest(term.encode(), SPARK_HASH_SEED)
            for term in extract_terms(TEXTS[row.doc_id]) & lexicon_terms
        ]
        codes = sorted((value - (value >> 63 << 64)) % (2**31 - 1) for value in hashes)
        signature = reduce(
            lambda seed, code: xxh64_intdigest(struct.pack("<i", code), seed),
            codes,
            SPARK_HASH_SEED,
        )
        assert (row.n_terms, row.fingerprint.split(":")[0]) == (
            len(codes),
            f"{signature:016x}",
        )
        assert row.fingerprint.count(":") == len(SAMPLE_FRACTIONS) - 1
    assert "Python" not in get_executed_plan(result_df)


def test_similarity_ignores_order_case_and_rare_terms_but_decreases_with_edits(
    spark, lexicon
):
    def compute_mean_similarity(texts: list[str]) -> float:
        changed_df = fingerprints(corpus(spark, texts), lexicon).toDF(
            "doc_id", "n", "changed"
        )
        joined_df = fingerprints(corpus(spark, TEXTS), lexicon).join(
            changed_df, "doc_id"
        )
        return joined_df.agg(
            F.avg(fingerprint_similarity(F.col("fingerprint"), F.col("changed")))
        ).first()[0]

    def replace_leading_words(count: int) -> list[str]:
        rotated_texts = TEXTS[1:] + TEXTS[:1]
        return [
            " ".join(other.split()[:count] + text.split()[count:])
            for text, other in zip(TEXTS, rotated_texts)
        ]

    assert (
        compute_mean_similarity(
            [" ".join(reversed(text.upper().split())) + " an qzx" for text in TEXTS]
        )
        == 1
    )
    small_edit_score, large_edit_score, rewrite_score = map(
        compute_mean_similarity, map(replace_leading_words, (3, 40, 1000))
    )
    assert small_edit_score > 0.4 > large_edit_score > 0.05 > 0.01 > rewrite_score


def test_shuffle_join_fallback_matches_broadcast_join(
    spark, cluster_like, lexicon, monkeypatch
):
    expected = fingerprints(corpus(spark, TEXTS), lexicon).collect()
    monkeypatch.setattr("stallbook.llm.fingerprints.MAX_BROADCAST_TERMS", 1)
    docs = corpus(cluster_like, TEXTS)
    result_df = fingerprints(docs, build_lexicon(docs, max_idf=5))
    assert "Broadcast" not in get_executed_plan(result_df)
    assert_same_rows(result_df.collect(), expected)


def test_handles_edge_case_and_empty_corpora(spark):
    docs = make_edge_case_corpus(spark)
    result_df = fingerprints(
        docs, build_lexicon(docs), carry=["doc_id", "text", "term"]
    )
    rows = result_df.withColumn(
        "to_itself", fingerprint_similarity(F.col("fingerprint"), F.col("fingerprint"))
    ).collect()
    assert_same_rows(
        [row[:2] for row in rows], {row[:2] for row in make_edge_case_rows()}
    )
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len({row.fingerprint for row in rows})
    assert {(row.term, row.to_itself) for row in rows} == {("mine", 1)}
    assert (
        fingerprints(corpus(spark, []), build_lexicon(corpus(spark, []))).collect()
        == []
    )
