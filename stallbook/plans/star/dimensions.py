"""Builders for the five dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.dedup import first_per_key
from stallbook.operators.joins import lookup_join
from stallbook.operators.ranking import ascending, unpack_sort_key, sort_key
from stallbook.sources.feeds import PRODUCT_SIZES, FeedFrames, with_parsed_times
from stallbook.sources.tables import (
    DIM_CUSTOMERS,
    DIM_GEOLOCATION,
    DIM_ORDERS,
    DIM_PRODUCTS,
    DIM_SELLERS,
)

CUSTOMER = "customer_unique_id"
ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def get_customer_addresses(feeds: FeedFrames) -> DataFrame:
    """Return distinct customer and address pairs, before string truncation."""
    return feeds["customers"].select(CUSTOMER, *ADDRESS).distinct()


def address_key() -> Column:
    """Build an address sort key that orders by zip, city and state, with nulls last."""
    return sort_key(*map(ascending, ADDRESS))


def unpack_address_key(key: str) -> list[Column]:
    """Extract the address columns from a column built with ``address_key``."""
    return unpack_sort_key(key, ADDRESS)


def build_dim_customers(feeds: FeedFrames) -> DataFrame:
    """Build one row per customer and address. Customers with multiple addresses cause join fan-out."""
    return DIM_CUSTOMERS.project(get_customer_addresses(feeds))


def build_dim_sellers(feeds: FeedFrames) -> DataFrame:
    """Build one row per seller and address."""
    return DIM_SELLERS.project(feeds["sellers"].select(*DIM_SELLERS.columns).distinct())


def build_dim_products(feeds: FeedFrames) -> DataFrame:
    """Deduplicate products, keeping the first record, and translate categories to English where possible.

    Sizes are truncated to integers; missing sizes become 0 and sizes that overflow an int become null.
    """
    translations = first_per_key(
        feeds["category_translation"], "product_category_name"
    ).drop("line_no")
    products = lookup_join(
        first_per_key(feeds["products"], "product_id"),
        translations,
        "product_category_name",
        "left",
    )
    sizes = {name: F.col(name).try_cast("int") for name in PRODUCT_SIZES}
    category = F.coalesce("product_category_name_english", "product_category_name")
    return DIM_PRODUCTS.project(
        products.fillna(0, list(PRODUCT_SIZES)).withColumns(
            {"product_category_name": category, **sizes}
        )
    )


def build_dim_geolocation(feeds: FeedFrames) -> DataFrame:
    """Keep the first coordinates for each zip prefix, without checking plausibility, and replace NaN with null."""
    locations = first_per_key(feeds["geolocation"], "geolocation_zip_code_prefix")
    coordinates = {
        name: F.when(~F.isnan(name), F.col(name))
        for name in ("geolocation_lat", "geolocation_lng")
    }
    return DIM_GEOLOCATION.project(locations.withColumns(coordinates))


def build_dim_orders(feeds: FeedFrames) -> DataFrame:
    """Parse timestamps and deduplicate orders, keeping the first record of each."""
    return DIM_ORDERS.project(
        first_per_key(with_parsed_times(feeds["orders"]), "order_id")
    )
