"""Builders for small test exports. All values, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stallbook.sources.deliveries import get_expected_columns
from stallbook.sources.feeds import FEEDS, ORDER_TIMES, PRODUCT_SIZES, REVIEW_TIMES
from tests.comparing import INPUT_TABLES

Rows = Sequence[Mapping[str, object]]

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, table_name: str, rows: Rows) -> None:
    """Write an input table to Parquet. Omitted columns are null, ``line_no`` auto-increments, and decimals may be strings."""
    columns = INPUT_TABLES[table_name].columns
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
    )
    records = [{"line_no": line_no, **row} for line_no, row in enumerate(rows, 1)]
    for record in records:
        decimal_columns = [
            column for column, dtype in columns.items() if dtype.startswith("decimal")
        ]
        record.update(
            {
                column: Decimal(record[column])
                for column in decimal_columns
                if record.get(column) is not None
            }
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_export(folder: Path, **tables: Rows) -> str:
    """Write all input tables, each as a directory so that more files can be added later."""
    assert tables.keys() <= INPUT_TABLES.keys()
    for name in INPUT_TABLES:
        write_table(
            folder / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, [])
        )
    return str(folder)


class IncrementalExport:
    """Edge-case export that writes ``incremental_tables`` in three batches, optionally ordered by ``line_no``."""

    def __init__(self, folder: Path, incremental_tables: Sequence[str], in_order: bool):
        tables = make_edge_case_tables(seed=1)
        self._waiting = {name: tables.pop(name) for name in incremental_tables}
        for rows in self._waiting.values():
            random.Random(2).shuffle(rows)
            if in_order:
                rows.sort(key=lambda row: row["line_no"])
        self._thirds = 0
        self.folder = write_export(folder, **tables)
        self.grow()

    def grow(self) -> None:
        for name, rows in self._waiting.items():
            batch = rows[
                len(rows) * self._thirds // 3 : len(rows) * (self._thirds + 1) // 3
            ]
            write_table(
                Path(self.folder, f"{name}.parquet", f"part-{self._thirds}.parquet"),
                name,
                batch,
            )
        self._thirds += 1


def make_sales_tables(
    *purchases: tuple[str | None, str, str | None, str | None]
) -> dict[str, list[dict]]:
    """Build the raw tables for single-item, zero-freight orders from (customer, order, purchase time, price) tuples."""
    return {
        "raw_customers": [
            {"customer_id": order_id, "customer_unique_id": customer}
            for customer, order_id, _, _ in purchases
        ],
        "raw_orders": [
            {
                "order_id": order_id,
                "customer_id": order_id,
                "order_purchase_timestamp": timestamp,
            }
            for _, order_id, timestamp, _ in purchases
        ],
        "raw_order_items": [
            {"order_id": order_id, "price": price, "freight_value": 0}
            for _, order_id, _, price in purchases
        ],
    }


def make_delivery_tables(*files: tuple) -> dict[str, list[dict]]:
    """Build ``feed_files`` and ``feed_lines`` from (delivery, feed, header, *records) tuples in arrival order."""
    tables: dict[str, list[dict]] = {"feed_files": [], "feed_lines": []}
    for file_id, (delivery_id, feed, header, *records) in enumerate(files):
        file_row = {
            "file_id": file_id,
            "delivery_id": delivery_id,
            "feed": feed,
            "header_line": header,
        }
        tables["feed_files"].append(
            {**file_row, "received_at": datetime(2024, 3, 1, 0, file_id)}
        )
        for record in records:
            tables["feed_lines"].append(
                {
                    "line_id": len(tables["feed_lines"]),
                    "file_id": file_id,
                    "raw_line": record,
                }
            )
    return tables


# Timestamps that cover ties, the daylight saving gap, and day and month boundaries.
_VALID_TIMES = [
    f"{day} {time_of_day}"
    for day in (
        "2022-03-13",
        "2022-06-30",
        "2022-11-06",
        "2022-12-31",
        "2023-01-01",
        "2023-01-30",
        "2023-01-31",
    )
    + ("2023-03-11", "2023-03-12", "2023-09-02", "2023-11-30", "2023-12-01")
    for time_of_day in ("00:00:00", "02:30:00", "23:59:59")
]
_INVALID_TIMES = [
    *(
        None,
        "",
        "soon",
        "2023-01-01",
        "2023-1-1 1:00:00",
        "2023-01-01T10:00:00",
        "01/02/2023 10:00",
    ),
    *(
        "2023-02-30 10:00:00",
        "2023-01-01 24:00:00",
        "2023-01-01 10:00:60",
        "0000-00-00 00:00:00",
    ),
    *(
        " 2023-01-01 10:00:00",
        "2023-01-01 10:00:00\n",
        "2023-01-01 10:00:00Z",
        "0000-01-01 00:00:00",
    ),
]
# The last two sort differently by code point than by UTF-16 code unit.
_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "a",
    "A",
    "a ",
    "é",
    "é",
    'a|"b"',
    "c\\",
    "#d,e",
    "f\r\ng\n",
    "\r",
    "～",
    "\U0001f600",
]
_STATES = [
    None,
    "",
    "AA",
    "AAB",
    "aa",
    "B",
    "NULL",
    "～",
    "\U0001f600\U0001f600\U0001f600",
    *"CDEFGHIJKLM",
]
_AMOUNTS = [
    None,
    "0.00",
    "0.01",
    "10.00",
    "10.00",
    "10.00",
    "-10.00",
    "25.55",
    "99999999.99",
]
_NUMBER_TEXTS = [
    *(
        "1",
        "007",
        "-3",
        "32767",
        "32768",
        "2.0",
        "1.005",
        "-1.005",
        "1.",
        ".5",
        "+1",
        " 1",
        "1e3",
        "1,5",
        "1\n",
    ),
    *(
        "2147483648",
        "99999999.994",
        "99999999.995",
        "9" * 50,
        "0" * 50 + "1",
        "0." + "1" * 50,
        "٣",
        "x",
    ),
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Sample low-cardinality keys and edge-case values to produce many ties, duplicates, nulls and orphaned keys."""
    rng = random.Random(seed)

    def make_ids(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{i}" for i in range(count)]

    def make_table(count: int, **value_pools: Sequence[object]) -> list[dict]:
        rows = [
            {column: rng.choice(pool) for column, pool in value_pools.items()}
            for _ in range(count)
        ]
        rows += rng.choices(rows, k=count // 6)
        line_numbers = rng.sample(range(-9, 999), len(rows))
        return [
            {**row, "line_no": line_no}
            for row, line_no in zip(rows, line_numbers, strict=True)
        ]

    order_ids = make_ids("o", 70)
    customer_ids = make_ids("c", 60)
    product_ids = make_ids("p", 14)
    seller_ids = make_ids("s", 7)
    timestamps = _VALID_TIMES * 2 + _INVALID_TIMES
    zip_prefixes = [None, 0, 7, 1234, 99999, 123456]
    cities = [*_TEXTS, "x" * 256, "x" * 257, "x" * 258]
    labels = [*_TEXTS, "delivered", "y" * 33, "y" * 34]
    categories = [None, "", "A", *"abcdefghijklm", "z" * 257, "z" * 258]
    sizes = [
        None,
        0.0,
        4.75,
        -4.75,
        12.0,
        2147483647.5,
        3e9,
        float("nan"),
        float("inf"),
    ]
    coordinates = [
        None,
        0.0,
        1.5,
        -20.0,
        -20.0,
        33.25,
        90.0,
        -90.0,
        120.0,
        180.0,
        200.0,
        float("nan"),
    ]
    return {
        "raw_orders": make_table(
            100,
            order_id=order_ids,
            customer_id=[None, *customer_ids],
            order_status=labels,
            **dict.fromkeys(ORDER_TIMES, timestamps),
        ),
        "raw_customers": make_table(
            75,
            customer_id=customer_ids,
            customer_unique_id=[
                None,
                None,
                "",
                "NULL",
                "c1",
                "～",
                "\U0001f600",
                *make_ids("u", 36),
            ],
            customer_zip_code_prefix=zip_prefixes,
            customer_city=cities,
            customer_state=_STATES,
        ),
        "raw_order_items": make_table(
            140,
            order_id=order_ids,
            order_item_id=[None, 1, 2],
            product_id=[None, "unlisted", *product_ids],
            seller_id=[None, "unlisted", *seller_ids],
            price=_AMOUNTS,
            freight_value=_AMOUNTS[:4],
        ),
        "raw_payments": make_table(
            120,
            order_id=[None, "unordered", *order_ids],
            payment_type=labels,
            payment_installments=[None, 0, 1, -2, 32767],
            payment_value=_AMOUNTS,
        ),
        "raw_reviews": make_table(
            110,
            order_id=[None, "unordered", *order_ids],
            review_score=[None, 0, 1, 2, 3, 4, 4, 5, 5, 5, 10, -3, 100_000],
            review_comment_message=[None, "", "fine"],
            **dict.fromkeys(REVIEW_TIMES, timestamps),
        ),
        "raw_products": make_table(
            30,
            product_id=product_ids,
            product_category_name=categories,
            **dict.fromkeys(PRODUCT_SIZES, sizes),
        ),
        "raw_sellers": make_table(
            12,
            seller_id=seller_ids,
            seller_zip_code_prefix=zip_prefixes,
            seller_city=cities,
            seller_state=_STATES,
        ),
        "raw_geolocation": make_table(
            60,
            geolocation_zip_code_prefix=zip_prefixes[:-1],
            geolocation_lat=coordinates,
            geolocation_lng=coordinates,
        ),
        "raw_category_translation": make_table(
            24,
            product_category_name=categories,
            product_category_name_english=[None, *categories],
        ),
        **_make_edge_case_deliveries(rng, [*order_ids[:8], "new1", "new2"], timestamps),
    }


def _make_edge_case_deliveries(
    rng: random.Random, order_ids: list[str], timestamps: list[str | None]
) -> dict[str, list[dict]]:
    def make_csv_line(fields: list[str]) -> str | None:
        needs_quotes = [
            any(char in field for char in ',"') or rng.random() < 0.2
            for field in fields
        ]
        line = ",".join(
            '"' + field.replace('"', '""') + '"' if quoted else field
            for field, quoted in zip(fields, needs_quotes, strict=True)
        )
        return rng.choice(
            [line] * 30 + [None, "", f'"{line}', f'{line}"', f"{line},", f'"a"b,{line}']
        )

    def sample_field(column: str) -> str:
        if rng.random() < 0.15:
            return rng.choice(
                ["", "NULL", "null", "NA", "N/A", "NaN", "nan", "None", "none"]
            )
        if column == "order_id":
            return rng.choice(order_ids)
        if column in ORDER_TIMES:
            return rng.choice(timestamps) or ""
        return rng.choice(
            rng.choice([["1", "12"], ["3"], _NUMBER_TEXTS, [*_TEXTS[1:], "y" * 33]])
        )

    files, lines = [], []
    for file_id, feed in enumerate(
        [*FEEDS, *FEEDS, *["orders", "order_items"] * 5, "Orders", "refunds"]
    ):
        columns = [*get_expected_columns(feed if feed in FEEDS else "orders")]
        columns = rng.sample(columns, len(columns) - rng.randint(0, 1))
        columns += rng.sample(
            [columns[0], "note", "review_score", "my_zip_code_prefix", ""],
            rng.randint(0, 2),
        )
        format_name = rng.choice(
            [str, str.upper, lambda name: f" {name.title().replace('_', ' ')}\t"]
        )
        header = make_csv_line([format_name(name) for name in columns])
        files.append(
            {
                "file_id": file_id,
                "delivery_id": file_id // 11,
                "feed": feed,
                "received_at": datetime(2024, 3, rng.randint(9, 11), 2, 30),
                "header_line": header and rng.choice(["", "﻿"]) + header,
            }
        )
        lines += [
            (file_id, make_csv_line([sample_field(name) for name in columns]))
            for _ in range(rng.choice([0, 1, 12, 12]))
        ]
    lines.append((999, "a line of a file that nobody sent"))
    return {
        "feed_files": files,
        "feed_lines": [
            {"line_id": n, "file_id": file_id, "raw_line": line}
            for n, (file_id, line) in enumerate(lines)
        ],
    }
