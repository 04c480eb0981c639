"""Lookup tables for streaming jobs: feeds reduced to the required data and sorted by lookup key."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stallbook.functions.delivery import delivery_timeline
from stallbook.plans.star.dimensions import build_dim_orders
from stallbook.plans.star.sales import aggregate_items_by_order, build_order_attributes
from stallbook.sources.feeds import FeedFrames, Feeds
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Warehouse

_FEED_VERSION = "feed_version"


@dataclass(frozen=True)
class Lookup:
    """A lookup table built from ``sources`` on first use and rebuilt only when their files change."""

    name: str
    key: str
    sources: tuple[str, ...]
    build: Callable[[FeedFrames], DataFrame]

    def rows_for(
        self, keys_df: DataFrame, feeds: Feeds, warehouse: Warehouse
    ) -> DataFrame:
        """Return rows whose key is in the materialized ``keys_df``, rebuilding the table first if it is stale."""
        version = {_FEED_VERSION: feeds.version(*self.sources)}
        if warehouse.progress(Table(self.name, {})) != version:
            lookup_df = self.build(feeds)
            warehouse.replace(
                Table(self.name, dict(lookup_df.dtypes), lookup_by=self.key),
                lookup_df,
                version,
            )
        return warehouse.lookup(warehouse.declaration(self.name), keys_df)


CUSTOMER_LOOKUP = Lookup(
    "lookup_buyers",
    "customer_id",
    ("customers",),
    lambda feeds: feeds["customers"]
    .groupBy("customer_id", "customer_unique_id")
    .count(),
)
ITEM_TOTALS_LOOKUP = Lookup(
    "lookup_baskets",
    "order_id",
    ("order_items",),
    lambda feeds: aggregate_items_by_order(feeds).select("order_id", "revenue"),
)
ORDER_ATTRIBUTES_LOOKUP = Lookup(
    "lookup_terms",
    "order_id",
    ("payments", "reviews"),
    lambda feeds: build_order_attributes(feeds["payments"], feeds["reviews"]),
)
TIMELINE_LOOKUP = Lookup(
    "lookup_timelines",
    "order_id",
    ("orders",),
    lambda feeds: build_dim_orders(feeds).select("order_id", delivery_timeline()),
)
