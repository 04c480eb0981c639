"""The nine feeds of a full export, read from Parquet or from CSV files with headers."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import AMOUNT_TYPE
from stallbook.functions.times import parse_timestamp
from stallbook.session import configure_session, run_concurrently
from stallbook.sources.exports import read_csv_export, read_parquet_export
from stallbook.sources.files import HadoopFileSystem
from stallbook.sources.tables import Table

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
REVIEW_TIMES = ("review_creation_date", "review_answer_timestamp")
PRODUCT_SIZES = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Raw feed schemas: numbers are typed, timestamps are still strings, and line_no is the export's row order.
_FEED_COLUMNS = {
    "category_translation": {
        "line_no": "bigint",
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
    "customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "geolocation": {
        "line_no": "bigint",
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "smallint",
        "product_id": "string",
        "seller_id": "string",
        "price": AMOUNT_TYPE,
        "freight_value": AMOUNT_TYPE,
    },
    "orders": {
        "line_no": "bigint",
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        **dict.fromkeys(ORDER_TIMES, "string"),
    },
    "payments": {
        "order_id": "string",
        "payment_type": "string",
        "payment_installments": "smallint",
        "payment_value": AMOUNT_TYPE,
    },
    "products": {
        "line_no": "bigint",
        "product_id": "string",
        "product_category_name": "string",
        **dict.fromkeys(PRODUCT_SIZES, "double"),
    },
    "reviews": {
        "order_id": "string",
        "review_score": "int",
        "review_comment_message": "string",
        **dict.fromkeys(REVIEW_TIMES, "string"),
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
}
FEEDS = {feed: Table(f"raw_{feed}", columns) for feed, columns in _FEED_COLUMNS.items()}

FILE_NAMES_CONFIG = "feeds.json"

# Input type for transformations: a ``Feeds`` instance or any mapping from feed names to DataFrames.
FeedFrames = Mapping[str, DataFrame]


class MissingFeeds(FileNotFoundError):
    """Raised when an export is missing required feeds."""

    def __init__(self, location: str, feeds: list[str]):
        super().__init__(f"missing feeds in {location}: {', '.join(feeds)}")
        self.feeds = feeds


class Feeds(Mapping[str, DataFrame]):
    """An export's feeds. ``feeds["orders"]`` reads the file or folder ``raw_orders.parquet`` or ``raw_orders.csv``.

    ``file_names`` overrides the default names, e.g. ``{"orders": "all_orders.csv"}``; a ``feeds.json`` file
    in the folder does the same for every job. Columns are matched by normalised name. Each feed's
    files are listed once, so all plans built from the same instance see the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_names: Mapping[str, str] | None = None,
    ):
        self.spark = configure_session(spark)
        self.location = location.rstrip("/")
        self._files = HadoopFileSystem(spark)
        config_path = f"{self.location}/{FILE_NAMES_CONFIG}"
        configured_names = (
            json.loads(self._files.read_text(config_path))
            if self._files.exists(config_path)
            else {}
        )
        self._file_names = {**configured_names, **(file_names or {})}
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, feed: str) -> DataFrame:
        if feed not in self._opened:
            path = self._required_path(feed)
            read_export = (
                read_parquet_export if path.endswith(".parquet") else read_csv_export
            )
            self._opened[feed] = read_export(self.spark, path, FEEDS[feed])
        return self._opened[feed]

    def __iter__(self) -> Iterator[str]:
        return iter(FEEDS)

    def __len__(self) -> int:
        return len(FEEDS)

    def verified(self) -> Feeds:
        """Validate all nine feeds, failing fast on missing columns or bad CSV records before anything is loaded.

        Raises ``MissingFeeds`` listing all missing feeds.
        """
        if missing := [feed for feed in FEEDS if self._find(feed) is None]:
            raise MissingFeeds(self.location, missing)
        run_concurrently(
            self.spark, [partial(self.__getitem__, feed) for feed in FEEDS]
        )
        return self

    def version(self, *feeds: str) -> str:
        """Return a fingerprint that changes when the given feeds' files change."""
        return "; ".join(self._files.stamp(self._required_path(feed)) for feed in feeds)

    def _required_path(self, feed: str) -> str:
        if path := self._find(feed):
            return path
        raise MissingFeeds(self.location, [feed])

    def _find(self, feed: str) -> str | None:
        table_name = FEEDS[feed].name
        candidates = (
            [self._file_names[feed]]
            if feed in self._file_names
            else [f"{table_name}.parquet", f"{table_name}.csv"]
        )
        return next(
            filter(
                self._files.exists, (f"{self.location}/{name}" for name in candidates)
            ),
            None,
        )


def with_parsed_times(df: DataFrame) -> DataFrame:
    """Parse any feed timestamp columns present in ``df``. Unparseable values become null."""
    timestamp_columns = [
        name for name in df.columns if name in ORDER_TIMES + REVIEW_TIMES
    ]
    return df.withColumns(
        {name: parse_timestamp(F.col(name)) for name in timestamp_columns}
    )
