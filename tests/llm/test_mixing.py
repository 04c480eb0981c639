"""Tests for resampling sources to target mixture weights."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from stallbook.llm.corpus import read_table
from stallbook.llm.mixing import plan_mix, build_size_table, with_word_counts
from stallbook.llm.queries import source_mix, plan_default_mix
from stallbook.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.made_up import make_edge_case_corpus, corpus

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def group_by_source(rows) -> dict[str | None, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def reference_capped_targets(
    sizes: dict, weights: dict, scale: float, max_copies: int
) -> dict:
    """Allocate target sizes by weight, redistributing the excess until no source exceeds its cap."""
    targets, pending_sources = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    while pending_sources:
        budget = scale * sum(sizes.values()) - sum(
            targets[source] for source in sizes.keys() - pending_sources
        )
        shares = {
            source: budget * weights[source] / sum(map(weights.get, pending_sources))
            for source in pending_sources
        }
        capped = {
            source: cap
            for source in shares
            if shares[source] > (cap := max_copies * sizes[source])
        }
        targets |= capped or shares
        pending_sources -= (capped or shares).keys()
    return targets


def assert_meets_targets(
    rows, weights: dict | None = None, scale: float = 1.5, max_copies: int = 2
) -> None:
    groups = group_by_source(rows)
    weights = weights or dict(
        zip(
            sorted(groups, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    sizes = {source: sum(row.size for row in group) for source, group in groups.items()}
    for source, target in reference_capped_targets(
        sizes, weights, scale, max_copies
    ).items():
        group = groups[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in group
        )
        assert all(
            math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= max_copies
            for row in group
        )
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            target, rel=1e-4
        )
        tolerance = max(
            size * count
            for (_, size), count in Counter(
                (row.doc_id, row.size) for row in group
            ).items()
        )
        assert abs(sum(row.copies * row.size for row in group) - target) <= tolerance


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "b", "rare", "unwanted", None]
    rows = [
        (doc_id, rng.choice(sources), int(rng.lognormvariate(5, 1.2)))
        for doc_id in range(6000)
    ]
    return create_local_dataframe(spark, rows, SIZED_DOCS_SCHEMA)


@pytest.mark.parametrize(("scale", "max_copies"), [(0.5, 1), (1.3, 4)])
def test_sampling_rates_meet_targets_with_exponential_tilting(sized, scale, max_copies):
    weights = {"hot": 3.0, "a": 20.0, "b": 2.0, "rare": 0.01, None: 1.0, "absent": 5.0}
    rows = plan_mix(sized, weights, scale, max_copies).with_copies(sized).collect()
    assert_meets_targets(rows, weights, scale, max_copies)
    for group in group_by_source(
        row for row in rows if 1e-300 < row.rate < max_copies
    ).values():
        tilts = [math.log(row.rate) / row.size for row in group]
        assert min(tilts) == pytest.approx(max(tilts))


def test_rounding_is_unbiased_and_independent_of_partitioning(sized, monkeypatch):
    weights = {"hot": 2.0, "a": 1.0}
    rows = plan_mix(sized, weights, 0.4).with_copies(sized).collect()
    for low, high in ((0.1, 0.5), (0.5, 0.8), (0.8, 1)):
        bucket = [row for row in rows if low <= row.rate < high]
        assert sum(row.copies - row.rate for row in bucket) / len(
            bucket
        ) == pytest.approx(0, abs=0.06)
    monkeypatch.setattr("stallbook.llm.corpus.MAX_BROADCAST_ROWS", 1)
    repartitioned_df = sized.repartition(5, "size")
    result_df = (
        plan_mix(repartitioned_df, weights, 0.4)
        .with_copies(repartitioned_df)
        .select("doc_id", "copies")
    )
    assert_same_rows(result_df.collect(), [(row.doc_id, row.copies) for row in rows])


def test_zero_length_power_gives_uniform_rate_per_source(sized):
    rows = (
        plan_mix(sized, {"hot": 1.0}, 0.3, length_power=0)
        .with_copies(sized)
        .filter("size > 0")
        .collect()
    )
    assert all(
        row.rate == pytest.approx(row.target / row.source_size, rel=1e-4)
        for row in rows
    )


def test_handles_edge_case_and_empty_corpora(spark):
    docs = make_edge_case_corpus(spark)
    mix = plan_default_mix(build_size_table(docs))
    rows = mix.with_copies(with_word_counts(docs)).collect()
    assert_meets_targets(rows)
    sampled_df = mix.take(docs)
    assert sampled_df.columns == docs.columns
    expected = [
        (row.doc_id, row.text, "mine", "mine")
        for row in rows
        for _ in range(row.copies)
    ]
    assert_same_rows(
        sampled_df.select("doc_id", "text", "size", "copies").collect(), expected
    )
    assert (
        plan_default_mix(build_size_table(corpus(spark, [])))
        .take(corpus(spark, []))
        .collect()
        == []
    )


def test_mix_of_supplied_documents_meets_targets(spark, supplied_dir):
    rows = (
        source_mix(spark, supplied_dir)
        .join(read_table(spark, supplied_dir), "doc_id", "full")
        .collect()
    )
    assert all(
        row.size == len(row.text.encode().split())
        and row.taken == row.copies * row.size
        for row in rows
    )
    assert_meets_targets(rows)
