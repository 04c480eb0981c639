"""Tests for model output rows, holdout performance and data leakage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stallbook.functions.delivery import (
    DELIVERED_AT_COL,
    PURCHASED_AT_COL,
    SHIPPED_AT_COL,
)
from stallbook.models import (
    clusters,
    evaluation,
    late_delivery,
    repeat_purchase,
    review_score,
)
from stallbook.plain_sql import build_standalone_sql
from stallbook.plans.star.sales import build_customer_sales
from stallbook.sources.feeds import Feeds
from tests.comparing import assert_same_rows, fetch_sql_rows
from tests.made_up import make_sales_tables

DATED_ORDERS_SQL = f"""
    SELECT *, {PURCHASED_AT_COL}::DATE > max({PURCHASED_AT_COL}::DATE) OVER () - 180 AS is_recent FROM ({build_standalone_sql("dim_orders")})
"""
REVIEWED_ORDERS_SQL = f"({DATED_ORDERS_SQL}) JOIN ({build_standalone_sql('reviews_per_order')}) USING (order_id)"
DATED_SALES_SQL = f"SELECT *, max(purchase_date) OVER () - 180 AS cutoff FROM ({build_standalone_sql('sale_rows')})"

RECENT_DELIVERIES_SQL = f"""
    SELECT order_id, {DELIVERED_AT_COL} > order_estimated_delivery_date AS late FROM ({DATED_ORDERS_SQL})
    WHERE is_recent AND late IS NOT NULL
"""
RECENT_REVIEWS_SQL = f"SELECT order_id, mean_score FROM {REVIEWED_ORDERS_SQL} WHERE is_recent AND mean_score IS NOT NULL"
PRE_CUTOFF_CUSTOMERS_SQL = f"""
    SELECT customer_unique_id, min(cutoff - purchase_date) FILTER (purchase_date <= cutoff) AS recency,
        count(DISTINCT order_id) FILTER (purchase_date <= cutoff), bool_or(purchase_date > cutoff)
    FROM ({DATED_SALES_SQL}) WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id HAVING recency IS NOT NULL
"""


def area_under_curve(rows: list[tuple]) -> float:
    """Compute ROC AUC from rows whose last two fields are the label and its predicted probability."""
    labels = np.array([row[-2] for row in rows])
    ranks = pd.Series([row[-1] for row in rows]).rank()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


@pytest.mark.parametrize(
    ("model", "expected", "lowest", "highest"),
    [
        pytest.param(
            late_delivery.late_delivery_model,
            RECENT_DELIVERIES_SQL,
            0,
            1,
            id="late delivery",
        ),
        pytest.param(
            review_score.review_score_model, RECENT_REVIEWS_SQL, 1, 5, id="review score"
        ),
        pytest.param(
            repeat_purchase.repeat_purchase_model,
            PRE_CUTOFF_CUSTOMERS_SQL,
            0,
            1,
            id="repeat purchase",
        ),
    ],
)
def test_every_eligible_row_gets_a_prediction_in_range(
    spark, feed_dir, model, expected, lowest, highest
):
    rows = model(spark, feed_dir).collect()
    assert_same_rows([row[:-1] for row in rows], fetch_sql_rows(feed_dir, expected))
    assert all(lowest <= row[-1] <= highest for row in rows)


def test_late_delivery_model_meets_auc_threshold_without_leakage(spark, data_dir):
    feeds = Feeds(spark, data_dir("sf0.1"))
    predictions = late_delivery.predict_delays(feeds)
    assert area_under_curve(predictions.collect()) >= 0.65

    def mask_holdout_values(name: str):
        return F.when(F.isnull("is_delayed"), F.col(name)).otherwise(
            "2030-01-01 00:00:00"
        )

    orders = feeds["orders"].join(predictions, "order_id", "left")
    orders = orders.withColumns(
        {
            name: mask_holdout_values(name)
            for name in ("order_status", SHIPPED_AT_COL, DELIVERED_AT_COL)
        }
    )
    masked_predictions = late_delivery.predict_delays(
        {**feeds, "orders": orders.select(*feeds["orders"].columns)}
    )
    assert {row[0]: row[-1] for row in masked_predictions.collect()} == pytest.approx(
        {r[0]: r[-1] for r in predictions.collect()}
    )


def test_review_score_model_beats_mean_baseline_without_leakage(spark, supplied_dir):
    feeds = Feeds(spark, supplied_dir)
    rows = review_score.predict_scores(feeds).collect()
    ((train_mean,),) = fetch_sql_rows(
        supplied_dir,
        f"SELECT avg(mean_score) FROM {REVIEWED_ORDERS_SQL} WHERE NOT is_recent",
    )
    actual, predicted = np.array([row[1:] for row in rows]).T
    assert np.linalg.norm(actual - predicted) <= 0.95 * np.linalg.norm(
        actual - train_mean
    )

    masked_score = F.when(
        F.col("order_id").isin([row.order_id for row in rows]), 1
    ).otherwise(F.col("review_score"))
    masked_predictions = review_score.predict_scores(
        {**feeds, "reviews": feeds["reviews"].withColumn("review_score", masked_score)}
    )
    assert {row[0]: row[-1] for row in masked_predictions.collect()} == pytest.approx(
        {row[0]: row[-1] for row in rows}
    )


def test_repeat_purchase_model_meets_auc_threshold_without_leakage(spark, data_dir):
    all_sales = build_customer_sales(Feeds(spark, data_dir("sf0.1")))
    rows = repeat_purchase.predict_repeat_purchases(all_sales).collect()
    assert area_under_curve(rows) >= 0.60

    ((cutoff,),) = fetch_sql_rows(
        data_dir("sf0.1"), f"SELECT max(cutoff) FROM ({DATED_SALES_SQL})"
    )
    masked_id = F.when(
        F.col(PURCHASED_AT_COL).cast("date") <= F.lit(cutoff),
        F.col("customer_unique_id"),
    )
    masked_predictions = repeat_purchase.predict_repeat_purchases(
        all_sales.withColumn("customer_unique_id", masked_id)
    )
    assert {row[0]: row[-1] for row in masked_predictions.collect()} == pytest.approx(
        {row[0]: row[-1] for row in rows}
    )


def test_review_score_factors_recover_known_lateness_penalty(spark, export):
    timestamps = {
        PURCHASED_AT_COL: "2023-01-01 00:00:00",
        DELIVERED_AT_COL: "2023-01-05 00:00:01",
    }
    orders = [
        {
            "order_id": f"o{n}",
            **timestamps,
            "order_estimated_delivery_date": f"2023-01-0{5 + n % 2} 00:00:00",
        }
        for n in range(40)
    ]
    reviews = [
        {"order_id": f"o{n}", "review_score": 2 + 3 * (n % 2)} for n in range(40)
    ]
    reviews += [
        {"order_id": None, "review_score": 1},
        {"order_id": "o1"},
        {"order_id": "undated", "review_score": 1},
    ]
    folder = export(
        raw_orders=[*orders, *orders[:3], {"order_id": "undated"}], raw_reviews=reviews
    )
    factors = review_score.review_score_factors(spark, folder).collect()
    effects = {row.factor: row.points_per_deviation for row in factors}
    assert effects.pop("is_late") + effects.pop("log_days_late") == pytest.approx(
        -1.5, rel=0.01
    )
    assert list(effects.values()) == pytest.approx([0] * len(effects), abs=1e-6)


def test_quality_report_matches_model_predictions(spark, supplied_dir, empty_dir):
    report = {
        row.model: row
        for row in evaluation.model_quality(spark, supplied_dir).collect()
    }
    predictions = repeat_purchase.repeat_purchase_model(spark, supplied_dir).collect()
    assert report["repeat_purchase_model"].held_out_rows == len(predictions)
    assert report["repeat_purchase_model"].value == pytest.approx(
        area_under_curve(predictions), abs=1e-3
    )
    assert len(report) == 3 and all(row.value > row.guessing for row in report.values())
    assert {
        row.value for row in evaluation.model_quality(spark, empty_dir).collect()
    } == {None}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.1", "awkward"])
def test_clusters_are_compact_converged_and_numbered_by_spend(
    spark, data_dir, awkward_dir, tables
):
    folder = awkward_dir if tables == "awkward" else data_dir(tables)
    rows = clusters.rfm_clusters(spark, folder).collect()
    complete_rows = [
        row
        for row in fetch_sql_rows(folder, build_standalone_sql("rfm_measures"))
        if None not in row
    ]
    assert_same_rows([row[:-1] for row in rows], complete_rows)

    recency, frequency, monetary, labels = np.array(
        [row[1:] for row in rows], dtype=float
    ).T
    points = np.column_stack([recency, np.log1p(frequency), np.log1p(monetary.clip(0))])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(1, 6)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels.astype(int) - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.4 * (points**2).sum()
    assert (
        np.diff([monetary[labels == cluster_id].mean() for cluster_id in range(1, 6)])
        <= 0
    ).all()


@pytest.mark.parametrize(
    ("prices", "expected"),
    [
        ([], []),
        (["5.00", "-1.00", "5.00", None], [1, 2, 1]),
        (["900.04", "900.03", "900.02", "900.01", "1.00"], [1, 2, 3, 4, 5]),
    ],
)
def test_small_input_gets_one_cluster_per_distinct_point(
    spark, export, prices, expected
):
    folder = export(
        **make_sales_tables(
            *[
                (f"u{n}", f"o{n}", "2023-01-01 00:00:00", price)
                for n, price in enumerate(prices)
            ]
        )
    )
    assert [
        row.cluster_id for row in sorted(clusters.rfm_clusters(spark, folder).collect())
    ] == expected
