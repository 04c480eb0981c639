"""Tests that approximate columns stay within their error bounds and exact columns match the reference results."""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import pairwise

import numpy as np
import pytest

from stallbook.plain_sql import build_standalone_sql
from stallbook.plans.customers import rfm
from stallbook.plans.exploration import profiles
from stallbook.plans.logistics import places, times
from stallbook.plans.markets import trends
from stallbook.sources.feeds import FEEDS
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    grid_search_min_mean_distance,
    fetch_sql_rows,
)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=3) if count else 0


def test_approx_feed_cardinality(spark, feed_dir):
    rows = profiles.approx_feed_cardinality(spark, feed_dir).collect()
    expected_columns = [
        (table.name, name)
        for table in FEEDS.values()
        for name in table.columns
        if name != "line_no"
    ]
    assert_same_rows([row[:2] for row in rows], expected_columns)
    with connect_duckdb(feed_dir) as connection:
        for table, name, row_count, null_count, estimate in rows:
            (exact,) = connection.sql(
                f"SELECT count(*), count({name}), count(DISTINCT {name}) FROM {table}"
            ).fetchall()
            assert (row_count, row_count - null_count, estimate) == (
                exact[0],
                exact[1],
                approx_count(exact[2]),
            )


def test_approx_order_and_customer_counts_by_state_and_month(spark, feed_dir):
    exact_sql = f"""
        SELECT grouping(customer_state, purchase_month), customer_state, purchase_month, sum(amount),
            count(DISTINCT order_id), count(DISTINCT customer_unique_id)
        FROM ({build_standalone_sql("sale_rows")}) GROUP BY CUBE (customer_state, purchase_month) HAVING count(*) > 0
    """
    expected = {
        row[:4]: (approx_count(row[4]), approx_count(row[5]))
        for row in fetch_sql_rows(feed_dir, exact_sql)
    }
    rows = trends.approx_state_month_kpis(spark, feed_dir).collect()
    assert len(rows) == len(expected) and {row[:4]: row[4:] for row in rows} == expected


def test_approx_delivery_quartiles(spark, feed_dir):
    exact_sql = f"""
        SELECT seller_id, list(seconds ORDER BY seconds) FROM (
            SELECT DISTINCT seller_id, order_id,
                date_diff('second', order_purchase_timestamp, order_delivered_customer_date) AS seconds
            FROM ({build_standalone_sql("dim_orders")}) JOIN raw_order_items USING (order_id)
        ) WHERE seller_id IS NOT NULL AND seconds IS NOT NULL GROUP BY seller_id
    """
    durations_by_seller = dict(fetch_sql_rows(feed_dir, exact_sql))
    rows = times.approx_delivery_quartiles(spark, feed_dir).collect()
    assert sorted(row.seller_id for row in rows) == sorted(durations_by_seller)
    for seller_id, count, minimum, *estimates, maximum in rows:
        durations = durations_by_seller[seller_id]
        assert (count, minimum, maximum, estimates) == (
            len(durations),
            durations[0],
            durations[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates, strict=True):
            min_rank = math.floor((quantile - 0.01) * count) - 1
            max_rank = math.ceil((quantile + 0.01) * count)
            assert (
                durations[max(min_rank, 0)]
                <= estimate
                <= durations[min(max_rank, count - 1)]
            )


def test_approx_rfm_scores_follow_quintile_boundaries(spark, feed_dir):
    rows = rfm.approx_rfm_scores(spark, feed_dir).collect()
    exact_rows = [
        row
        for row in fetch_sql_rows(feed_dir, build_standalone_sql("rfm_measures"))
        if row[0] is not None
    ]
    assert_same_rows([row[:4] for row in rows], exact_rows)
    for measure, score, sign in zip(rfm.MEASURES, rfm.SCORES, (1, -1, -1), strict=True):
        assert all((row[measure] is None) == (row[score] is None) for row in rows)
        ranked = sorted(
            (sign * row[measure], row[score])
            for row in rows
            if row[measure] is not None
        )
        assert all(
            a == b or (a[0] < b[0] and a[1] <= b[1]) for a, b in pairwise(ranked)
        )
        for value, actual_score in set(ranked):
            rank, tolerance = bisect_left(ranked, (value,)), 0.01 * len(ranked) + 1
            min_score, max_score = (
                1 + 5 * bound // len(ranked)
                for bound in (rank - tolerance, rank + tolerance)
            )
            assert max(min_score, 1) <= actual_score <= min(max_score, 5)


def test_zip_geometric_medians(spark, feed_dir):
    valid_points_sql = """
        SELECT geolocation_zip_code_prefix AS zip, list([geolocation_lat, geolocation_lng]) FROM raw_geolocation
        WHERE zip IS NOT NULL AND abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180 GROUP BY zip
    """
    points = {
        prefix: np.array(coords)
        for prefix, coords in fetch_sql_rows(feed_dir, valid_points_sql)
    }
    rows = places.zip_median_points(spark, feed_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(prefix, len(coords)) for prefix, coords in points.items()],
    )
    for prefix, _, latitude, longitude, mean_distance in rows:
        assert mean_distance == pytest.approx(
            np.linalg.norm(points[prefix] - (latitude, longitude), axis=1).mean()
        )
        assert (
            mean_distance <= 1.01 * grid_search_min_mean_distance(points[prefix]) + 1e-6
        )
