"""Tests that distributed ranking exactly matches a single-partition sort."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stallbook.operators import selection, tiles
from stallbook.operators.ranking import ascending, descending, sort_key, get_top_rows
from stallbook.operators.running_totals import with_running_totals
from stallbook.session import create_local_dataframe, clone_session
from tests.comparing import assert_same_rows


@pytest.fixture
def many_slices(spark):
    """Return a session with AQE partition coalescing disabled, so that groups span multiple partitions."""
    session = clone_session(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def make_tied_rows(spark, count: int):
    """Build a DataFrame with many ties, nulls, edge-case IDs and a skewed group holding about half the rows."""
    rng = random.Random(count)
    ids = [None, "", '"', "\\", "～", "\U0001f600", *map(str, range(count))][:count]
    amounts = [
        None,
        *(
            Decimal(text)
            for text in ("0.00", "1.50", "1.50", "1.50", "-7.25", "9" * 25)
        ),
    ]
    rows = [
        (row_id, rng.choice(["hot", "hot", None, str(n % 9)]), rng.choice(amounts))
        for n, row_id in enumerate(ids)
    ]
    return create_local_dataframe(
        spark, rows, "id string, shop string, amount decimal(38,2)"
    ).repartition(3)


def orderings():
    """Map each ordering name to its sort key and the equivalent native Spark sort expressions."""
    by_id = F.asc_nulls_last("id")
    return {
        "up": (
            sort_key(ascending("amount"), ascending("id")),
            [F.asc_nulls_last("amount"), by_id],
        ),
        "down": (
            sort_key(descending("amount", True), ascending("id")),
            [F.desc_nulls_first("amount"), by_id],
        ),
    }


@pytest.mark.parametrize("sorted_keys", [200, selection.SORTED_KEYS])
@pytest.mark.parametrize("count", [0, 1, 4, 5, 7, 23, 201, 3001])
def test_ntiles_match_window_ntile_with_and_without_range_narrowing(
    spark, monkeypatch, count, sorted_keys
):
    monkeypatch.setattr(selection, "SORTED_KEYS", sorted_keys)
    df = make_tied_rows(spark, count)
    actual_df = tiles.with_ntiles(
        df, {name: key for name, (key, _) in orderings().items()}, 5
    )
    expected_cols = {
        name: F.ntile(5).over(Window.orderBy(*order))
        for name, (_, order) in orderings().items()
    }
    assert_same_rows(actual_df.collect(), df.withColumns(expected_cols).collect())


def test_rank_selection_is_exact_with_small_samples(spark, monkeypatch):
    monkeypatch.setattr(selection, "SORTED_KEYS", 40)
    ranks = [0, 1, 777, 2500, 4999]
    keys = selection.find_keys_at_ranks(
        spark.range(5000), 5000, sort_key(descending("id")), ranks
    )
    assert [-key[1] for key in spark.range(1).select(*keys).first()] == [
        4999 - rank for rank in ranks
    ]


def test_multiple_orderings_share_spark_jobs(spark):
    def count_jobs(*sort_terms) -> int:
        job_group = f"{len(sort_terms)} orderings"
        sc = spark.sparkContext
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            keys = {f"key_{i}": sort_key(term) for i, term in enumerate(sort_terms)}
            selection.find_keys_at_ranks_by_ordering(
                spark.range(120_000), 120_000, keys, [40_000, 80_000]
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert (
        0
        < count_jobs(ascending("id"), descending("id"), ascending("id"))
        < 2 * count_jobs(ascending("id"))
    )


def test_rank_selection_rejects_constant_sort_key(spark, monkeypatch):
    monkeypatch.setattr(selection, "SORTED_KEYS", 40)
    with pytest.raises(ValueError, match="ties"):
        selection.find_keys_at_ranks(
            spark.range(99).withColumn("id", F.lit(1)),
            99,
            sort_key(ascending("id")),
            [50],
        )


@pytest.mark.parametrize("small_group_rows", [50, 10_000])
def test_group_ntiles_match_window_ntile_with_and_without_large_groups(
    many_slices, monkeypatch, small_group_rows
):
    monkeypatch.setattr(tiles, "SMALL_GROUP_ROWS", small_group_rows)
    df = make_tied_rows(many_slices, 1003)
    actual_df = tiles.with_group_ntiles(
        df, {name: key for name, (key, _) in orderings().items()}, 5, "shop"
    )
    shop_window = Window.partitionBy("shop")
    expected_cols = {
        name: F.ntile(5).over(shop_window.orderBy(*order))
        for name, (_, order) in orderings().items()
    }
    assert_same_rows(actual_df.collect(), df.withColumns(expected_cols).collect())


@pytest.mark.parametrize("group", [[], ["shop"]])
def test_running_totals_match_window_sum(many_slices, group):
    df, (key, order) = make_tied_rows(many_slices, 800), orderings()["down"]
    window = Window.partitionBy(*group)
    expected_df = df.select(
        "*", F.sum("amount").over(window.orderBy(*order)), F.sum("amount").over(window)
    )
    assert_same_rows(
        with_running_totals(df, key, {"sum": F.col("amount")}, group).collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("count", [3, 40])
def test_top_rows_are_numbered_in_order(spark, count):
    df, (key, order) = make_tied_rows(spark, count), orderings()["down"]
    expected = [(rank, *row) for rank, row in enumerate(df.orderBy(*order).take(10), 1)]
    assert_same_rows(get_top_rows(df, 10, key).collect(), expected)
