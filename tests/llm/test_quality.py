"""Tests for document quality filtering. The low-quality examples defined here are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.corpus import read_table
from stallbook.llm.quality import drop_low_quality, build_quality_report
from stallbook.llm.queries import document_quality
from stallbook.llm.robust_covariance import fit_mcd
from stallbook.llm.text_statistics import text_statistics
from stallbook.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.made_up import COLUMNS, make_edge_case_corpus, corpus, generate_prose

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(data.count, b"#*$%&|<>"))
    return (
        len(words),
        len(b"".join(words).decode()),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text("aA#é   \n\n\r\v\x1c\x85\xa0", max_size=40) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_text_statistics_match_reference_counts(texts):
    stats = text_statistics(pa.array(["a a a a", *texts])[1:]).to_pylist()
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in stats] == list(
        map(plain_counts, texts)
    )


def test_mcd_is_robust_to_one_third_outliers_and_identical_points(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    contaminated_points = np.vstack(
        [
            rng.multivariate_normal([5, -2], covariance, 4000),
            rng.normal([5, 4], 0.5, (2000, 2)),
        ]
    )
    rows = [("spoilt", point) for point in contaminated_points.tolist()] + [
        ("tied", [1.0, 2.0])
    ] * 40
    estimates_df = fit_mcd(
        create_local_dataframe(spark, rows, "group string, point array<double>"),
        [0.01, 0.01],
        support=0.55,
    )
    robust_fit, degenerate_fit = estimates_df.orderBy("group").collect()
    whitening = np.reshape(robust_fit.whitening, (2, 2))
    distances = np.linalg.norm(
        (contaminated_points - robust_fit.centre) @ whitening.T, axis=1
    )
    support_points = contaminated_points[np.argsort(distances)[:3300]]
    assert robust_fit.centre == pytest.approx(support_points.mean(axis=0), abs=0.03)
    assert robust_fit.centre == pytest.approx([5, -2], abs=0.15)
    whitened_covariance = whitening @ covariance @ whitening.T
    assert whitened_covariance / whitened_covariance[0, 0] == pytest.approx(
        np.eye(2), abs=0.2
    )
    assert distances[:4000].max() < distances[4000:].min()
    assert (degenerate_fit.centre, degenerate_fit.whitening) == (
        pytest.approx([1, 2]),
        pytest.approx([100, 0, 0, 100], abs=1e-6),
    )


def test_filters_outliers_per_source_with_language_fallback(spark):
    rng = random.Random(1)
    generators = {
        "prose": lambda: generate_prose(rng),
        "shouting": lambda: generate_prose(rng).upper(),
        "table": lambda: generate_prose(rng).replace(" ", "| "),
    }
    duplicate_text = generators["shouting"]()
    cases = [
        ("web", "prose", 150, True),
        ("web", "shouting", 15, False),
        ("web", "table", 15, False),
        (None, "table", 40, True),
        (None, "prose", 5, False),
        ("tiny", "shouting", 3, False),
        ("tiny", "prose", 1, True),
    ]
    rows = [
        (generators[style](), source, should_keep)
        for source, style, count, should_keep in cases
        for _ in range(count)
    ]
    rows += [(duplicate_text, "web", False)] * 500
    docs = create_local_dataframe(
        spark,
        [(doc_id, text, None, source) for doc_id, (text, source, _) in enumerate(rows)],
        COLUMNS,
    )
    expected = [
        doc_id for doc_id, (_, _, should_keep) in enumerate(rows) if should_keep
    ]
    assert sorted(row.doc_id for row in drop_low_quality(docs).collect()) == expected


def test_handles_edge_case_and_empty_corpora(spark):
    docs = make_edge_case_corpus(spark)
    rows = [(row, plain_counts(row.text)) for row in docs.collect()]
    report_df = build_quality_report(docs).select(
        "doc_id", *COUNT_COLUMNS, "distance", "kept"
    )
    assert_same_rows(
        report_df.collect(),
        [(row.doc_id, *counts, None, counts[0] >= 50) for row, counts in rows],
    )
    assert_same_rows(
        drop_low_quality(docs).collect(),
        [row for row, counts in rows if counts[0] >= 50],
    )
    assert drop_low_quality(corpus(spark, [])).collect() == []


def test_supplied_document_quality_matches_labels(spark, supplied_dir):
    quality_df = document_quality(spark, supplied_dir).join(
        read_table(spark, supplied_dir), "doc_id", "full"
    )
    rows = quality_df.join(
        read_table(spark, supplied_dir, "labels"), "doc_id", "left"
    ).collect()
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == plain_counts(row.text)
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert (
        np.mean([row.kept for row in rows if row.quality == 1 and not row.base_failed])
        > 0.99
    )
    assert (
        np.mean([row.kept for row in rows if row.quality == 0 and not row.base_failed])
        < 0.05
    )
