"""Tests for column expressions. The invalid timestamps, records and numbers are synthetic test data."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stallbook.functions import delivery, fields, geo, money, times
from stallbook.session import create_local_dataframe

X = "x"


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over column ``x`` and maps each input value to its result."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"{X} {data_type}"
        )
        return dict(df.select(X, expression).collect())

    return evaluate_expression


def test_parses_only_valid_timestamps_in_feed_format(evaluate):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    invalid = [
        None,
        "",
        "2023-02-29 00:00:00",
        "2023-01-01",
        "2023-01-01 25:00:00",
        "2023-01-01T00:00:00",
        "now",
    ]
    assert evaluate(
        times.parse_timestamp(F.col(X)), [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_weeks_begin_on_monday(evaluate):
    expected = {
        datetime(2023, 1, 1, 23, 59): date(2022, 12, 26),
        datetime(2023, 1, 2): date(2023, 1, 2),
    }
    assert evaluate(times.week_start(X), expected, "timestamp_ntz") == expected


@pytest.mark.parametrize(
    ("delivered", "expected"),
    [
        (datetime(2023, 3, 11, 12), (-1, "On-Time or Early", "On-Time or Early")),
        (datetime(2023, 3, 12), (0, "On-Time or Early", "On-Time or Early")),
        (datetime(2023, 3, 12, 12), (0, "Delayed", "On-Time or Early")),
        (datetime(2023, 3, 13), (1, "Delayed", "Delayed")),
        (None, (None, "In Transit", "On-Time or Early")),
    ],
)
def test_delivery_delay_timeline_and_timeliness(spark, delivered, expected):
    schema = f"{delivery.ESTIMATED_DELIVERY_COL} timestamp_ntz, {delivery.DELIVERED_AT_COL} timestamp_ntz"
    order_df = create_local_dataframe(
        spark, [(datetime(2023, 3, 12), delivered)], schema
    )
    result_df = order_df.select(
        delivery.delivery_delay_days(),
        delivery.delivery_timeline(),
        delivery.delivery_timeliness(),
    )
    assert tuple(result_df.first()) == expected


def test_split_record_round_trips_csv_fields(evaluate):
    rng, expected = random.Random(1), {}
    for _ in range(200):
        record = [
            "".join(rng.choices('ab,"\\ \n', k=rng.randint(0, 4)))
            for _ in range(rng.randint(2, 5))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
        expected[buffer.getvalue().removesuffix("\r\n")] = record
    assert evaluate(fields.split_record(F.col(X)), expected) == expected


def test_split_record_rejects_malformed_quoting_and_accepts_long_fields(evaluate):
    long_field = 'a"' * 100_000
    expected = {
        **dict.fromkeys([None, '"open,b', 'a"b,c', '"a"b,c', ' "a",b']),
        '"' + long_field.replace('"', '""') + '",': [long_field, ""],
    }
    assert evaluate(fields.split_record(F.col(X)), expected) == expected


def test_column_name_normalization_matches_in_python_and_spark(evaluate):
    expected = {
        " Product Category ": "product_category",
        "\tA  B\n": "a__b",
        "order_id": "order_id",
        "": "",
    }
    assert evaluate(fields.clean_name_column(F.col(X)), expected) == expected
    assert {name: fields.normalize_column_name(name) for name in expected} == expected


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "smallint",
            {"-32768": None, "32768": "overflow", "2.0": "invalid number", "NA": None},
        ),
        ("int", {"01234": None, "2147483648": "overflow", " 1": "invalid number"}),
        (
            money.AMOUNT_TYPE,
            {"99999999.994": None, "99999999.995": "overflow", "1,5": "invalid number"},
        ),
    ],
)
def test_detects_bulk_load_numeric_parse_errors(evaluate, data_type, expected):
    assert (
        evaluate(fields.numeric_parse_error(F.col(X), F.lit(data_type)), expected)
        == expected
    )


def test_currency_is_rounded_half_away_from_zero(evaluate):
    cases = {
        "1072.3": "$1,072.30",
        "0.125": "$0.13",
        "-5": "($5.00)",
        "-0.125": "($0.13)",
        "0": "$0.00",
    }
    expected = {
        None: None,
        **{Decimal(amount): formatted for amount, formatted in cases.items()},
    }
    assert (
        evaluate(money.format_currency(F.col(X)), expected, "decimal(12,3)") == expected
    )


def test_zip_prefixes_are_zero_padded_without_truncation(evaluate):
    expected = {1234: "01234", 0: "00000", 123456: "123456", None: None}
    assert evaluate(geo.format_zip_prefix(X), expected, "bigint") == expected


def test_great_circle_distances(spark):
    routes = [
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 0.0, 90.0, 0.0),
        (12.0, 30.0, -12.0, -150.0),
        (0.0, 179.5, 0.0, -179.5),
    ]
    routes_df = create_local_dataframe(
        spark, routes, "a double, b double, c double, d double"
    )
    distances = [
        row[0]
        for row in routes_df.select(geo.great_circle_km("a", "b", "c", "d")).collect()
    ]
    assert distances == pytest.approx(
        [math.radians(angle) * 6371 for angle in (0, 90, 180, 1)]
    )
