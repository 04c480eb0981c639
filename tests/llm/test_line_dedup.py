"""Tests that line deduplication matches a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stallbook.llm.line_dedup import drop_duplicate_lines, find_duplicate_lines
from tests.comparing import assert_same_rows
from tests.llm.made_up import make_edge_case_corpus, make_edge_case_rows, corpus


def levenshtein(first: str, second: str) -> int:
    chars = np.array([*second], str)
    positions = np.arange(len(second) + 1)
    costs = positions
    for char in first:
        costs = np.minimum(
            costs + 1, np.append(len(first), costs[:-1] + (chars != char))
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs[-1]


def is_within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    is_candidate = all(
        abs(first.count(char) - second.count(char)) <= max_edits for char in "abé😀"
    )
    return is_candidate and levenshtein(first, second) <= max_edits


def generate_mutated_lines(seed: int, count: int) -> list[str]:
    """Generate lines over a small alphabet by randomly editing earlier lines, often at the start or end."""
    rng = random.Random(seed)
    lines = [
        "".join(rng.choices("abé😀", k=length)) for length in (3, 4, 5, 9, 24, 25, 70)
    ]
    while len(lines) < count:
        line = rng.choice(lines)
        for _ in range(rng.randint(0, 4)):
            pos = rng.choice([0, len(line) // 2, len(line), rng.randint(0, len(line))])
            line = (
                line[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + line[pos + rng.randint(0, 1) :]
            )
        lines.append(line)
    rng.shuffle(lines)
    return lines


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_duplicate_lines_match_brute_force(spark, max_edits):
    lines = generate_mutated_lines(max_edits, 600)

    def is_duplicate(line: str, other: str) -> bool:
        return is_within_edit_distance(
            line, other, max_edits if min(len(line), len(other)) >= 4 else 0
        )

    docs = corpus(
        spark, ["\n".join(lines[start : start + 10]) for start in range(0, 600, 10)]
    )
    duplicates = find_duplicate_lines(docs, max_edits, min_fuzzy_length=4).collect()
    pairs = [
        [
            10 * location.document.doc_id + location.line_no
            for location in (row, row.earlier)
        ]
        for row in duplicates
    ]
    expected = [
        i
        for i, line in enumerate(lines)
        if line and any(is_duplicate(line, other) for other in lines[:i])
    ]
    assert sorted(later for later, _ in pairs) == expected
    assert all(
        earlier < later and is_duplicate(lines[later], lines[earlier])
        for later, earlier in pairs
    )
    assert {row.edits for row in duplicates} == set(range(max_edits + 1))


def test_preserves_non_duplicate_lines(spark):
    texts = [
        "Page 1 of the visitors' book\n\nStep 1\nStep 1",
        "\tPage 2 of the visitors' book\r\n\nStep 2\r\n Page 33 of the visitors' book",
        "Step 2\n\nPage 1 of the visitors book",
        "\n\n",
    ]
    docs = corpus(spark, texts).withColumn("n_chars", F.length("text").cast("long"))
    result_df = drop_duplicate_lines(docs)
    expected = {
        0: "Page 1 of the visitors' book\n\nStep 1",
        1: "\nStep 2\r\n Page 33 of the visitors' book",
        3: "\n\n",
    }
    assert result_df.dtypes == docs.dtypes
    assert_same_rows(
        result_df.collect(),
        [(doc_id, text, "en", "web", len(text)) for doc_id, text in expected.items()],
    )


def test_keeps_only_first_line_of_large_near_duplicate_group(spark):
    texts = [
        f"A footer that differs only in {chr(0x4E00 + i)}, over and over."
        for i in range(20_000)
    ]
    assert [
        row.doc_id for row in drop_duplicate_lines(corpus(spark, texts)).collect()
    ] == [0]


def test_handles_edge_case_and_empty_corpora(spark):
    docs = make_edge_case_corpus(spark)
    duplicate_text = make_edge_case_rows()[5][1]
    expected = {
        tuple(row)
        for row in docs.collect()
        if row.text != duplicate_text or row.doc_id == 6
    }
    edited_text = F.overlay("text", F.lit("y"), 70_000)
    long_duplicate_df = docs.filter("doc_id = 5").withColumns(
        {"doc_id": F.lit(50), "text": edited_text}
    )
    assert_same_rows(
        drop_duplicate_lines(docs.union(long_duplicate_df)).collect(), expected
    )
    assert drop_duplicate_lines(corpus(spark, [])).collect() == []
