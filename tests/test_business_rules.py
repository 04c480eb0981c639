"""Tests for non-obvious business rules, using small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from stallbook.jobs import JOBS
from stallbook.plain_sql import build_standalone_sql
from stallbook.plans.load.upkeep import read_table
from stallbook.sources.feeds import ORDER_TIMES
from tests.comparing import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.made_up import make_delivery_tables, make_sales_tables

DEFAULT_TIMESTAMP = "2023-01-01 10:00:00"


@pytest.fixture
def answer(spark):
    return (
        lambda job, input_dir, *columns: JOBS[job](spark, input_dir)
        .select(*columns)
        .collect()
    )


def test_second_address_doubles_state_revenue_but_not_kpi_total(answer, export):
    tables = make_sales_tables(("ann", "o1", DEFAULT_TIMESTAMP, "10.00"))
    tables["raw_customers"].append(
        {
            "customer_id": "moved",
            "customer_unique_id": "ann",
            "customer_city": "elsewhere",
        }
    )
    input_dir = export(**tables)
    assert answer("kpi_summary", input_dir, "total_revenue") == [(10,)]
    assert answer("top_states_by_revenue", input_dir, "total_revenue") == [(20,)]
    assert answer(
        "state_revenue_overcount", input_dir, "single_revenue", "overcount"
    ) == [(10, 10)]


def test_fact_table_aggregates_payments_and_reviews(answer, export):
    payments = [
        ("tie", "voucher", "1.00", 1),
        ("tie", "card", "2.50", 4),
        ("untyped", None, None, None),
    ]
    columns = ("order_id", "payment_type", "payment_value", "payment_installments")
    input_dir = export(
        **make_sales_tables(
            *[
                ("ann", order_id, DEFAULT_TIMESTAMP, "1.00")
                for order_id in ("tie", "untyped", "unpaid")
            ]
        ),
        raw_payments=[dict(zip(columns, payment, strict=True)) for payment in payments],
        raw_reviews=[
            {"order_id": "tie", "review_score": score} for score in (4, 5, None)
        ],
    )
    assert_same_rows(
        answer("fact_order_items", input_dir, *columns, "review_score"),
        [
            ("tie", "card", Decimal("3.50"), 4, 4),
            ("unpaid", None, 0, 0, 0),
            ("untyped", None, 0, 0, 0),
        ],
    )


def test_revenue_card_includes_freight_when_price_is_null(answer, export):
    tables = make_sales_tables(("ann", "o1", DEFAULT_TIMESTAMP, "1234499.00"))
    tables["raw_order_items"].append({"order_id": "o1", "freight_value": "501.00"})
    assert answer("dashboard_kpi_cards", export(**tables), "*") == [
        (1_235_000, 1, 1_234_499.0, "$1.24M", "1", "$1,234,499.00")
    ]


def test_untranslated_category_is_kept_in_warehouse_but_excluded_from_exploration(
    answer, export
):
    input_dir = export(
        raw_products=[
            {"product_id": name, "product_category_name": name}
            for name in ("livros", "outros")
        ],
        raw_category_translation=[
            {
                "product_category_name": "livros",
                "product_category_name_english": "books",
            }
        ],
        raw_order_items=[
            {"order_id": "o", "product_id": name, "price": "3.00"}
            for name in ("livros", "outros")
        ],
    )
    assert sorted(answer("dim_products", input_dir, "product_category_name")) == [
        ("books",),
        ("outros",),
    ]
    assert answer("top_category_revenue", input_dir, "*") == [(1, "books", 3)]


def test_rfm_scoring_conventions_are_not_exact_inverses(answer, export):
    input_dir = export(
        **make_sales_tables(
            *[(f"u{n}", f"o{n}", DEFAULT_TIMESTAMP, f"{n}.00") for n in range(1, 8)]
        )
    )
    one_is_best, five_is_best = (
        [
            score
            for _, score in sorted(answer(job, input_dir, "monetary", "monetary_score"))
        ]
        for job in ("customer_rfm_refresh", "rfm_segment_labels")
    )
    assert (one_is_best, five_is_best) == ([5, 4, 3, 2, 2, 1, 1], [1, 1, 2, 2, 3, 4, 5])


def test_order_with_two_dates_counts_once_in_rolling_window(answer, export):
    tables = make_sales_tables(
        ("ann", "o1", DEFAULT_TIMESTAMP, "1.00"),
        ("bo", "o2", "2023-02-08 00:00:00", "5.00"),
    )
    tables["raw_orders"].append(
        {**tables["raw_orders"][0], "order_purchase_timestamp": "2023-01-10 00:00:00"}
    )
    tables["raw_order_items"] = [
        {**item, "seller_id": "s"} for item in tables["raw_order_items"]
    ]
    rows = sorted(
        answer(
            "seller_rolling_revenue",
            export(**tables),
            "purchase_date",
            "revenue_30d",
            "orders_30d",
        )
    )
    assert [row[1:] for row in rows] == [(1, 1), (2, 1), (6, 2)]


@pytest.mark.parametrize("feed", ["order_items", "products"])
def test_every_input_line_is_either_ingested_or_quarantined(
    spark, warehouse, awkward_dir, feed
):
    accepted_ids = {
        row.line_id
        for row in JOBS["ingest_feed"](
            spark, awkward_dir, feed, warehouse.location
        ).collect()
    }
    quarantined_df = read_table(
        spark, warehouse.location, f"quarantined_{feed}"
    ).filter("reason IS NOT NULL")
    lines_sql = f"SELECT line_id, raw_line FROM feed_lines JOIN feed_files USING (file_id) WHERE feed = '{feed}'"
    rejected_lines = [
        line
        for line in fetch_sql_rows(awkward_dir, lines_sql)
        if line[0] not in accepted_ids
    ]
    assert rejected_lines
    assert_same_rows(
        quarantined_df.select("line_id", "raw_line").collect(), rejected_lines
    )


def test_exploration_report_writes_full_results(spark, warehouse, awkward_dir):
    JOBS["exploration_report"](spark, awkward_dir, warehouse.location)
    for table, job in (
        ("study_orders_preview", "orders_preview"),
        ("study_score_boxes", "review_box_by_timeliness"),
    ):
        assert_matches_sql(
            read_table(spark, warehouse.location, table),
            awkward_dir,
            build_standalone_sql(job),
        )


def make_timed_order(order_id: str, *days: int | None, **overrides: str) -> dict:
    """Build an order from its purchase, approval, carrier handover, delivery and estimated delivery days in January."""
    timestamps = {
        column: day and f"2023-01-{day:02} 00:00:00"
        for column, day in zip(ORDER_TIMES, days, strict=True)
    }
    return {"order_id": order_id, "customer_id": "c", **timestamps, **overrides}


def test_late_orders_without_handover_have_unknown_cause_but_count_toward_delivery_estimates(
    answer, export
):
    orders = [
        make_timed_order("punctual", 1, 1, 2, 5, 10),
        make_timed_order("slow seller", 1, 1, 8, 12, 10),
        make_timed_order("slow carrier", 1, 1, 2, 15, 10),
        make_timed_order("no handover", 1, 1, None, 21, 10),
        make_timed_order("no purchase", None, 1, 2, 11, 10),
        make_timed_order("under way", 1, 1, 2, None, 10),
    ]
    input_dir = export(
        raw_orders=orders,
        raw_order_items=[
            {"order_id": order["order_id"], "seller_id": "s"} for order in orders * 2
        ],
        raw_customers=[{"customer_id": "c", "customer_state": "BB"}],
        raw_sellers=[{"seller_id": "s", "seller_state": "AA"}],
    )
    assert answer("late_delivery_causes", input_dir, "*") == [("s", 5, 4, 1, 1, 2)]
    assert answer("delivery_promise_advice", input_dir, "*") == [
        ("AA", "BB", 4, 0.25, 9.0, 20)
    ]


def test_sequence_audit_compares_each_step_to_max_preceding_timestamp(answer, export):
    input_dir = export(
        raw_orders=[
            make_timed_order("fine", 1, 1, None, 2, 1),
            make_timed_order("muddled", 5, 9, 6, 7, 1),
        ]
    )
    actual = answer(
        "order_sequence_audit", input_dir, "order_id", "step", "seconds_too_early"
    )
    assert_same_rows(
        actual,
        [
            ("muddled", ORDER_TIMES[2], 3 * 86400),
            ("muddled", ORDER_TIMES[3], 2 * 86400),
        ],
    )


def test_order_is_overdue_from_day_after_estimated_date_until_delivered(answer, export):
    orders = [
        make_timed_order("late", 1, 1, 1, 6, 3),
        make_timed_order("waiting", 1, 1, 1, None, 8, order_status=" Shipped"),
        make_timed_order("cancelled", 1, 1, 1, None, 2, order_status="canceled"),
    ]
    expected = [(1, 2, 0, 2, 0), (4, 0, 0, 2, 1), (6, 0, 1, 1, 0), (9, 0, 0, 1, 1)]
    actual = answer("order_backlog", export(raw_orders=orders), "*")
    assert_same_rows(
        actual, [(date(2023, 1, day), *counts) for day, *counts in expected]
    )


def test_reviews_are_averaged_per_order_then_per_delay_bucket(answer, export):
    delivery_days = {"a": 9, "b": 10, "c": 12, "d": None, "e": 20}
    scores = [("a", 5), ("b", 1), ("b", 2), ("c", 4), ("d", 1)]
    input_dir = export(
        raw_orders=[
            make_timed_order(order_id, 1, 1, 1, day, 10)
            for order_id, day in delivery_days.items()
        ],
        raw_reviews=[
            {"order_id": order_id, "review_score": score} for order_id, score in scores
        ],
    )
    expected = [(-3, 1, 5.0, 0.0), (0, 2, 2.75, 0.5), (None, 1, 1.0, 1.0)]
    assert_same_rows(answer("review_score_by_delay", input_dir, "*"), expected)


def test_price_outliers_are_flagged_by_product_median_or_sign(answer, export):
    prices = [("p", "10.00")] * 4 + [
        ("p", "0.99"),
        ("p", "1.00"),
        ("p", "100.00"),
        ("p", "100.01"),
        ("p", "100.01"),
    ]
    prices += [(None, "-5.00"), (None, "1.00"), (None, "900.00")]
    input_dir = export(
        raw_order_items=[
            {"order_id": "o", "product_id": product_id, "price": price}
            for product_id, price in prices
        ]
    )
    assert_same_rows(
        answer(
            "price_outliers",
            input_dir,
            "problem",
            "product_id",
            "median_price",
            "item_rows",
        ),
        [
            ("not positive", None, None, 1),
            ("too high", "p", 10, 2),
            ("too low", "p", 10, 1),
        ],
    )


def test_canonical_city_spelling_is_most_frequent_within_state(answer, export):
    locations = [("AA", "Belém")] * 2 + [
        ("AA", "BELEM "),
        ("AA", "Belam"),
        ("BB", "belem"),
    ]
    customers = [
        {"customer_id": "c", "customer_state": state, "customer_city": city}
        for state, city in locations
    ]
    assert answer("city_spelling_variants", export(raw_customers=customers), "*") == [
        ("AA", "BELEM ", 1, "Belém")
    ]


def test_file_is_flagged_as_resent_only_if_duplicated_within_delivery(answer, export):
    files = [
        (1, "Id", "a", "b"),
        (1, "ID", "b", "a"),
        (1, "id", "a", "a"),
        (2, "id", "a", "b"),
        (1, "no", "a", "b"),
    ]
    input_dir = export(
        **make_delivery_tables(
            *[(delivery_id, "sellers", *lines) for delivery_id, *lines in files]
        )
    )
    assert answer("csv_resent_files", input_dir, "*") == [(1, 1, "sellers", 0, 2)]


def test_buyer_rfm_merges_linked_accounts_and_counts_shared_order_once(answer, export):
    tables = make_sales_tables(
        ("ann", "o1", DEFAULT_TIMESTAMP, "10.00"),
        ("bea", "o2", DEFAULT_TIMESTAMP, "5.00"),
        ("cal", "o3", DEFAULT_TIMESTAMP, "1.00"),
    )
    tables["raw_customers"].append({"customer_id": "o1", "customer_unique_id": "bea"})
    actual = answer("buyer_rfm", export(**tables), "group_id", "frequency", "monetary")
    assert_same_rows(actual, [("ann", 2, 15), ("cal", 1, 1)])


def test_rfm_score_ranges_and_campaign_audience_for_five_customers(answer, export):
    purchases = [
        (f"u{n}", f"o{n}{k}", f"2023-01-0{n} 10:00:00", "10.00")
        for n in range(1, 6)
        for k in range(n)
    ]
    tables = make_sales_tables(*purchases)
    for item, product in zip(
        reversed(tables["raw_order_items"]), ["toy", "book", "toy"], strict=False
    ):
        item["product_id"] = product
    products = [
        {"product_id": product, "product_category_name": f"{product}s"}
        for product in ("toy", "book")
    ]
    input_dir = export(**tables, raw_products=products)
    assert answer("campaign_audience", input_dir, "*") == [
        ("u5", "Champions", 0, 5, 50, "toys", 20)
    ]
    rfm_by_score = [
        (n, {"recency": 5 - n, "frequency": n, "monetary": 10 * n}) for n in range(1, 6)
    ]
    expected = [
        (measure, score, 1, value, value)
        for score, rfm in rfm_by_score
        for measure, value in rfm.items()
    ]
    assert_same_rows(answer("rfm_score_ranges", input_dir, "*"), expected)


def test_category_scorecard_counts_delay_and_review_once_per_order(answer, export):
    items = [("late", "p"), ("late", "p"), ("punctual", "p"), ("punctual", "unlisted")]
    input_dir = export(
        raw_orders=[
            make_timed_order("late", 1, 1, 1, 12, 10),
            make_timed_order("punctual", 1, 1, 1, 5, 10),
        ],
        raw_customers=[{"customer_id": "c", "customer_unique_id": "ann"}],
        raw_order_items=[
            {"order_id": o, "product_id": p, "price": 4, "freight_value": 1}
            for o, p in items
        ],
        raw_products=[{"product_id": "p", "product_category_name": "toys"}],
        raw_reviews=[
            {"order_id": "late", "review_score": 1},
            {"order_id": "punctual", "review_score": 4},
        ],
    )
    expected = [("toys", 3, 2, 1, 15, 7.5, 1, 2.5), (None, 1, 1, 1, 5, 5.0, 0, 4.0)]
    assert_same_rows(answer("category_scorecard", input_dir, "*"), expected)
