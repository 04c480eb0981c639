"""Tests that compare the generic operators with brute-force reference implementations."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stallbook.operators.components import connected_components
from stallbook.operators.correlation import correlate
from stallbook.operators.dedup import first_per_key, last_per_key
from stallbook.operators.geometric_median import geometric_medians
from stallbook.operators.joins import lookup_join, semi_join
from stallbook.operators.periods import validity_periods
from stallbook.operators.quantiles import compute_box_plot_stats, describe_by_group
from stallbook.session import create_local_dataframe
from tests.comparing import (
    assert_same_rows,
    get_executed_plan,
    grid_search_min_mean_distance,
)


def test_dedup_keeps_entire_row_including_nulls(spark):
    rows = [(7, "a", "late", 1), (2, "a", None, 5), (4, None, "only", None)]
    df = create_local_dataframe(
        spark, rows, "line_no int, key string, text string, number int"
    )
    assert_same_rows(
        first_per_key(df, "key").collect(), [("a", 2, None, 5), (None, 4, "only", None)]
    )
    assert_same_rows(
        last_per_key(df, "key").collect(),
        [("a", 7, "late", 1), (None, 4, "only", None)],
    )


def test_semi_join_is_null_safe_and_does_not_duplicate_rows(spark):
    df = create_local_dataframe(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    keys_df = create_local_dataframe(spark, [("a",), ("a",), (None,)], "key string")
    assert_same_rows(semi_join(df, keys_df, "key").collect(), [("a",), ("a",), (None,)])


def test_lookup_join_splits_skewed_partition(cluster_like):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = cluster_like.range(60_000, numPartitions=8).select(
        key, F.md5(F.col("id").cast("string")).alias("payload")
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), "key").agg(
        F.max("count"), F.max("payload"), F.count("*")
    )
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.first()[::2] == (20_000, 60_000)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *((5000, leaf) for leaf in range(1000, 1300)),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    components: dict[int, frozenset[int]] = {}
    for left, right in edges:
        merged = components.get(left, frozenset([left])) | components.get(
            right, frozenset([right])
        )
        components.update(dict.fromkeys(merged, merged))
    df = create_local_dataframe(
        spark, [*edges, *edges[:9], (9000, 9000), (9001, None)], "a int, b int"
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    ]
    assert_same_rows(connected_components(df, "a", "b").collect(), expected)


def test_validity_periods_merge_consecutive_equal_values(spark):
    rng, rows, expected = random.Random(5), [], []
    for key in range(40):
        hours = sorted(rng.sample(range(24 * 6), rng.choice([1, 2, 8, 40])))
        events = [
            (
                datetime(2023, 1, 1) + timedelta(hours=hour),
                rng.choice(["a", "a", "b", None]),
            )
            for hour in hours
        ]
        run_starts = [
            next(run) for _, run in groupby(events, key=lambda event: event[1])
        ]
        expected += [
            (key, start, end, value)
            for (start, value), (end, _) in pairwise([*run_starts, (None, None)])
        ]
        rows += [(key, *event) for event in events]
    df = create_local_dataframe(
        spark, rows, "key int, time timestamp_ntz, value string"
    )
    assert_same_rows(validity_periods(df, "key", "time", "value").collect(), expected)


def test_describe_by_group_matches_numpy(spark):
    rng = random.Random(7)
    samples = {
        "one": [3.0],
        "four": [1.0, 2.0, 3.0, 4.0],
        "tied": [float(rng.choice([1, 5, 5, 5])) for _ in range(500)],
        "spread": [1e6 + rng.gauss(0, 1) for _ in range(999)],
    }
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ]
    expected = [
        (
            name,
            len(x),
            np.mean(x),
            np.std(x, ddof=1) if len(x) > 1 else None,
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, x in samples.items()
    ]
    assert_same_rows(
        describe_by_group(
            create_local_dataframe(spark, rows, "name string, x double"), "name", "x"
        ).collect(),
        expected,
    )


def test_box_plot_whiskers_include_fence_values_and_exclude_outliers(spark):
    df = create_local_dataframe(
        spark,
        [("a", value) for value in (0, 1, 4, 4, 5, 5, 6, 9, 10)],
        "name string, x int",
    )
    assert_same_rows(
        compute_box_plot_stats(df, "name", "x").collect(),
        [("a", 9, 4.0, 5.0, 6.0, 1, 9, 2)],
    )


def test_correlation_matches_pandas(spark):
    rng = random.Random(9)
    pairs = [
        (x, float(round(rng.gauss(-x / 5, 2))))
        for x in (rng.randint(-9, 20) for _ in range(400))
    ]
    pdf = pd.DataFrame(pairs, columns=["x", "y"])
    expected = (
        400,
        pdf.corr().x.y,
        pdf.rank().corr().x.y,
        *np.polyfit(pdf.x, pdf.y, 1),
    )
    df = create_local_dataframe(
        spark, [*pairs, (None, 1.0), (1, None)], "x int, y double"
    )
    assert_same_rows(correlate(df, "x", "y").collect(), [expected])


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 2), (1, 3)], (2, None, None, None, None)),
        ([(1, 4), (2, 4), (7, 4)], (3, None, None, 0.0, 4.0)),
    ],
)
def test_correlation_is_null_for_constant_column(spark, pairs, expected):
    assert_same_rows(
        correlate(
            create_local_dataframe(spark, pairs, "x int, y int"), "x", "y"
        ).collect(),
        [expected],
    )


def test_geometric_medians_are_near_optimal_on_edge_cases(spark):
    rng = np.random.default_rng(11)
    groups = {
        "single": np.array([[5.0, 5.0]]),
        "pair": np.array([[0.0, 0.0], [80.0, 170.0]]),
        "triangle": np.array([[0.0, 0.0], [1.0, 0.0], [0.0, 1.0]]),
        "on a line": np.outer(rng.normal(size=30), [1.0, 2.0]),
        "on a heavy point": np.vstack([np.ones((51, 2)), rng.normal(20, 3, (50, 2))]),
        "two towns": np.vstack(
            [rng.normal(0, 1e-4, (100, 2)), rng.normal(50, 1e-4, (101, 2))]
        ),
        "with strays": np.vstack(
            [rng.normal(-20, 0.01, (3000, 2)), [[0.0, 0.0], [89.0, -179.0]]]
        ),
    }
    rows = [
        (name, *point) for name, points in groups.items() for point in points.tolist()
    ]
    medians = geometric_medians(
        create_local_dataframe(spark, rows, "name string, x double, y double"),
        "name",
        "x",
        "y",
    ).collect()
    assert sorted(row.name for row in medians) == sorted(groups)
    for name, count, x, y, mean_distance in medians:
        assert count == len(groups[name])
        assert mean_distance == pytest.approx(
            np.linalg.norm(groups[name] - (x, y), axis=1).mean(), abs=1e-9
        )
        assert (
            mean_distance <= 1.01 * grid_search_min_mean_distance(groups[name]) + 1e-6
        )


def test_geometric_median_raises_when_accuracy_cannot_be_verified(spark, monkeypatch):
    monkeypatch.setattr("stallbook.operators.geometric_median.CELL_SIZES", (100,))
    points = create_local_dataframe(
        spark,
        [("town", n % 7, n % 11) for n in range(77)],
        "name string, x double, y double",
    )
    with pytest.raises(ArithmeticError, match="town"):
        geometric_medians(points, "name", "x", "y")
