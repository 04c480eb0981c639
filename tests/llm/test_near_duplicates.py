"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from stallbook.llm import near_duplicates
from stallbook.llm.bottom_k import JaccardSimilarity
from stallbook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from stallbook.llm.queries import duplicate_groups
from stallbook.plain_sql import build_standalone_sql
from tests.comparing import assert_same_rows
from tests.llm.made_up import (
    make_edge_case_corpus,
    make_edge_case_rows,
    corpus,
    generate_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_clusters(texts: list[str | None]) -> list[tuple]:
    sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and sets[a]
            and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Repeatedly mutate a few base texts so that many pairs are near the threshold and groups link transitively."""
    rng = random.Random(seed)
    texts = [generate_words(rng, length) for length in (3, 8, 30, 120, 400, 900)]
    while len(texts) < count:
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, 1 + len(text) // 25)):
            pos = rng.randrange(len(text) + 1)
            text[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 2))
        texts.append(text)
    rng.shuffle(texts)
    return list(map(" ".join, texts))


@pytest.mark.parametrize("seed", range(4))
def test_single_task_clustering_matches_brute_force(seed):
    texts = list(filter(None, generate_near_duplicates(seed, 150)))
    similarity = JaccardSimilarity()
    labels = similarity.connect(
        similarity.shingle_sets(pa.array(texts)), np.arange(len(texts))
    )
    assert labels.tolist() == [label for _, _, label, _ in brute_force_clusters(texts)]


def test_jaccard_estimate_skips_exact_comparison_for_dissimilar_texts(monkeypatch):
    rng = random.Random(1)
    similarity = JaccardSimilarity()
    compared_pairs = []
    shared_prefix = generate_words(rng, 300)
    sets = similarity.shingle_sets(
        pa.array(
            [" ".join(shared_prefix + generate_words(rng, 400)) for _ in range(30)]
        )
    )
    monkeypatch.setattr(
        JaccardSimilarity, "are_linked", lambda *args: compared_pairs.append(args)
    )
    similarity.connect(sets, np.arange(30))
    assert compared_pairs == []


def test_groups_match_brute_force_with_small_blocks(spark):
    numbers = [str(number) for number in range(500)]
    boundary_texts = [" ".join(numbers[:length]) for length in (304, 404, 228)]
    texts = [
        *generate_near_duplicates(9, 300),
        *boundary_texts,
        "One TWO",
        "one\ttwo\n",
        "É",
        "é",
        "",
        "",
        None,
    ]
    expected = brute_force_clusters(texts)
    assert [label for _, _, label, _ in expected[300:]] == [
        300,
        300,
        302,
        303,
        303,
        305,
        306,
        307,
        308,
        309,
    ]
    assert_same_rows(
        find_near_duplicate_groups(corpus(spark, texts), block_shingles=1500).collect(),
        expected,
    )


def test_large_groups_and_shared_templates_scale_linearly(spark, monkeypatch):
    rng = random.Random(2)
    task_row_counts = []
    find_edges = near_duplicates._edges
    original = generate_words(rng, 200)
    template = generate_words(rng, 160)
    similar_texts = [" ".join([*original, str(i)]) for i in range(600)]
    templated_texts = [" ".join(template + generate_words(rng, 40)) for _ in range(600)]

    def spy_edges(tasks_df, *args):
        task_row_counts.append(tasks_df.count())
        return find_edges(tasks_df, *args)

    monkeypatch.setattr(near_duplicates, "_edges", spy_edges)
    groups_df = find_near_duplicate_groups(
        corpus(spark, similar_texts + templated_texts + ["same"] * 600),
        block_shingles=8000,
    )
    components = [row.component_id for row in groups_df.orderBy("doc_id").collect()]
    assert components == [0] * 600 + [*range(600, 1200)] + [1200] * 600
    assert sum(task_row_counts) <= 2 * 1200


def test_avoids_redundant_comparisons_of_edited_copies_across_posting_lists(
    spark, monkeypatch
):
    rng = random.Random(3)
    join_row_counts = []
    original_join = near_duplicates.lookup_join
    original, texts = generate_words(rng, 150), []
    for _ in range(500):
        edit_positions = set(rng.sample(range(150), rng.randint(3, 6)))
        texts.append(
            " ".join(
                "the" if pos in edit_positions else word
                for pos, word in enumerate(original)
            )
        )

    def spy_lookup_join(df, lookup_df, *args):
        joined_df = original_join(df, lookup_df, *args)
        if "other" in lookup_df.columns:
            join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(near_duplicates, "lookup_join", spy_lookup_join)
    assert_same_rows(
        find_near_duplicate_groups(
            corpus(spark, texts), block_shingles=15_000
        ).collect(),
        brute_force_clusters(texts),
    )
    assert 0 < sum(join_row_counts) <= 20 * len(texts)


def test_handles_edge_case_and_empty_corpora(spark):
    docs = make_edge_case_corpus(spark)
    duplicate_text = make_edge_case_rows()[5][1]
    expected_groups = [
        (
            doc_id,
            len(shingles(text)),
            6 if text == duplicate_text else doc_id,
            text != duplicate_text or doc_id == 6,
        )
        for doc_id, text, _, _ in make_edge_case_rows()
    ]
    assert_same_rows(find_near_duplicate_groups(docs).collect(), expected_groups)
    expected_docs = {
        tuple(row)
        for row in docs.collect()
        if row.text != duplicate_text or row.doc_id == 6
    }
    assert_same_rows(drop_near_duplicates(docs).collect(), expected_docs)
    assert drop_near_duplicates(corpus(spark, [])).collect() == []


def test_supplied_document_groups_match_reference_sql(spark, supplied_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{supplied_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(build_standalone_sql("duplicate_groups")).fetchall()
    assert_same_rows(duplicate_groups(spark, supplied_dir).collect(), expected)
