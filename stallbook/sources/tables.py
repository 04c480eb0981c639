"""Table definitions and the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.money import AMOUNT_TYPE, TOTAL_TYPE

TIME = "timestamp_ntz"

# Declared column widths in characters. Longer strings are truncated on write.
TEXT_WIDTHS = {
    "customer_city": 256,
    "customer_state": 2,
    "order_status": 32,
    "payment_type": 32,
    "product_category_name": 256,
    "seller_city": 256,
    "seller_state": 2,
}

# IDs also have a declared width, but are never truncated because that could cause key collisions.
ID_WIDTHS = {
    "customer_id": 32,
    "customer_unique_id": 32,
    "order_id": 32,
    "product_id": 32,
    "seller_id": 32,
}


class SchemaMismatchError(ValueError):
    """Raised when the columns of a DataFrame or file do not match the declared schema."""


def truncate_to_width(name: str) -> Column:
    """Truncate a string column to its declared warehouse width."""
    return F.substring(name, 1, TEXT_WIDTHS[name]).alias(name)


def with_cut_text(rows: DataFrame) -> DataFrame:
    """Truncate every column of ``rows`` that is listed in ``TEXT_WIDTHS``."""
    return rows.withColumns(
        {name: truncate_to_width(name) for name in rows.columns if name in TEXT_WIDTHS}
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, keys and storage layout. Keys are not enforced on write; the audits check them.

    ``lookup_by`` is the column the table is sorted by for ``Warehouse.lookup``. ``belongs_to`` ties the table
    to one load of a base table, so it is invalidated as soon as the base table is replaced or dropped.
    """

    name: str
    columns: Mapping[str, str]
    widths: Mapping[str, int] = field(default_factory=dict)
    primary_key: str | None = None
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()
    lookup_by: str | None = None
    belongs_to: str | None = None

    @classmethod
    def like(cls, name: str, rows: DataFrame) -> Table:
        """Create a table definition from the schema of ``rows``."""
        return cls(name, dict(rows.dtypes))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def narrowed_to(self, column_names: list[str]) -> Table:
        """Return a copy of this definition with only the given columns."""
        return replace(
            self,
            columns={
                name: self.columns[name]
                for name in self.columns
                if name in column_names
            },
        )

    def project(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from ``rows`` in schema order, truncating non-ID strings to their widths."""
        text_widths = {
            name: width for name, width in self.widths.items() if name not in ID_WIDTHS
        }
        return rows.select(
            *[
                (
                    F.substring(name, 1, text_widths[name]).alias(name)
                    if name in text_widths
                    else name
                )
                for name in self.columns
            ]
        )

    def check(self, columns: Mapping[str, str]) -> None:
        """Raise ``SchemaMismatchError`` unless ``columns`` exactly match the declared names and types."""
        missing = sorted(self.columns.items() - columns.items())
        unexpected = sorted(columns.items() - self.columns.items())
        if missing or unexpected:
            raise SchemaMismatchError(
                f"{self.name}: missing columns {missing}, unexpected columns {unexpected}"
            )


def _define_star_table(name: str, columns: dict[str, str], **table_options) -> Table:
    widths = {
        column: width
        for column, width in (ID_WIDTHS | TEXT_WIDTHS).items()
        if column in columns
    }
    return Table(name, columns, widths, **table_options)


DIM_CUSTOMERS = _define_star_table(
    "dim_customers",
    {
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    primary_key="customer_unique_id",
)

DIM_PRODUCTS = _define_star_table(
    "dim_products",
    {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "int",
        "product_length_cm": "int",
        "product_height_cm": "int",
        "product_width_cm": "int",
    },
    primary_key="product_id",
)

DIM_SELLERS = _define_star_table(
    "dim_sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    primary_key="seller_id",
)

DIM_GEOLOCATION = _define_star_table(
    "dim_geolocation",
    {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
    },
    primary_key="geolocation_zip_code_prefix",
)

DIM_ORDERS = _define_star_table(
    "dim_orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    primary_key="order_id",
    bucket_by="order_id",
    sort_by=("order_purchase_timestamp",),
)

FACT_ORDER_ITEMS = _define_star_table(
    "fact_order_items",
    {
        "order_id": "string",
        "order_item_id": "smallint",
        "product_id": "string",
        "seller_id": "string",
        "customer_unique_id": "string",
        "order_purchase_timestamp": TIME,
        "price": AMOUNT_TYPE,
        "freight_value": AMOUNT_TYPE,
        "payment_value": AMOUNT_TYPE,
        "payment_installments": "smallint",
        "payment_type": "string",
        "review_score": "smallint",
    },
    foreign_keys={
        "product_id": "dim_products",
        "seller_id": "dim_sellers",
        "customer_unique_id": "dim_customers",
    },
    bucket_by="order_id",
    sort_by=("order_purchase_timestamp",),
)

CUSTOMER_RFM = _define_star_table(
    "customer_rfm",
    {
        "customer_unique_id": "string",
        "customer_city": "string",
        "customer_state": "string",
        "recency": "int",
        "frequency": "bigint",
        "monetary": TOTAL_TYPE,
        "recency_score": "bigint",
        "frequency_score": "bigint",
        "monetary_score": "bigint",
        "rfm_segment": "string",
    },
    bucket_by="customer_unique_id",
    sort_by=("monetary_score", "frequency_score", "recency_score"),
)

# The star schema in load order: dimensions referenced by the fact table are loaded before it.
STAR_TABLES = (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_SELLERS,
    DIM_GEOLOCATION,
    FACT_ORDER_ITEMS,
    DIM_ORDERS,
)
