"""Write extracts for all six dashboard sheets from a single warehouse snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.plans.customers.rfm import build_customer_rfm
from stallbook.plans.dashboard import sheets
from stallbook.plans.load.refresh import create_temp_warehouse
from stallbook.plans.star.sales import (
    ITEM_DETAILS,
    sale_rows,
    with_revenue,
    with_review_score,
)
from stallbook.scratch import materialize
from stallbook.session import run_concurrently
from stallbook.sources.feeds import Feeds
from stallbook.sources.tables import (
    DIM_CUSTOMERS,
    DIM_GEOLOCATION,
    DIM_ORDERS,
    FACT_ORDER_ITEMS,
    Table,
)
from stallbook.sources.warehouse import Warehouse

EXECUTIVE_DASHBOARD = "Executive Overview"
CUSTOMER_DASHBOARD = "Customer Deep Dive"
LOGISTICS_DASHBOARD = "Logistics and Reviews"


class Sheet(NamedTuple):
    """A sheet's title, dashboard, rows and primary measure column."""

    title: str
    dashboard: str
    rows: DataFrame
    measure: str

    @property
    def extract(self) -> Table:
        return Table.like("extract_" + self.title.lower().replace(" ", "_"), self.rows)


def build_sheets(
    warehouse: Warehouse, states: Sequence[str] | None, segments: Sequence[str]
) -> list[Sheet]:
    """Build all six sheets, opening each table once to isolate them from concurrently committed loads.

    For the same reason, RFM scores are recomputed instead of read from the stored RFM table.
    """
    sales = with_revenue(warehouse.read_bucketed(FACT_ORDER_ITEMS))
    customers, geolocation, orders = map(
        warehouse.read, (DIM_CUSTOMERS, DIM_GEOLOCATION, DIM_ORDERS)
    )
    kpi_cards, customer_rfm = run_concurrently(
        warehouse.spark,
        [
            partial(materialize, sheets.kpi_cards(sales)),
            partial(build_customer_rfm, sales, customers),
        ],
    )
    sales_map = sheets.sales_map(sales, customers, geolocation, states)
    reviews = sheets.review_by_delivery(sheets.with_delivery_timeline(sales, orders))

    def build_kpi_sheet(title: str, measure_col: str, text_col: str) -> Sheet:
        return Sheet(
            title,
            EXECUTIVE_DASHBOARD,
            kpi_cards.select(measure_col, text_col),
            measure_col,
        )

    return [
        build_kpi_sheet("Total Revenue KPI", "total_revenue", "revenue_text"),
        build_kpi_sheet("Total Orders KPI", "total_orders", "orders_text"),
        build_kpi_sheet("AOV KPI", "average_order_value", "average_order_value_text"),
        Sheet("Sales by State Map", EXECUTIVE_DASHBOARD, sales_map, "total_revenue"),
        Sheet(
            "RFM Analysis",
            CUSTOMER_DASHBOARD,
            sheets.build_rfm_sheet(customer_rfm, segments),
            "monetary",
        ),
        Sheet(
            "Review Score by Delivery", LOGISTICS_DASHBOARD, reviews, "review_score_sum"
        ),
    ]


def refresh_extracts(
    spark: SparkSession,
    warehouse_dir: str,
    states: Sequence[str] | None = None,
    segments: Sequence[str] = sheets.DEFAULT_SEGMENTS,
) -> DataFrame:
    """Overwrite each sheet's extract in a loaded warehouse and return its row count and measure total."""
    warehouse = Warehouse(spark, warehouse_dir)
    extracts = {
        sheet.extract: sheet for sheet in build_sheets(warehouse, states, segments)
    }
    warehouse.replace_in_order(
        {extract: sheet.rows for extract, sheet in extracts.items()}
    )
    return reduce(
        DataFrame.union,
        [
            _summarize_sheet(sheet, warehouse.read(extract))
            for extract, sheet in extracts.items()
        ],
    )


def _summarize_sheet(sheet: Sheet, extract_df: DataFrame) -> DataFrame:
    return extract_df.agg(
        F.lit(sheet.title).alias("sheet"),
        F.lit(sheet.dashboard).alias("dashboard"),
        F.count("*").alias("mark_count"),
        F.sum(sheet.measure).cast("double").alias("measure_total"),
    )


def dashboard_refresh(
    spark: SparkSession,
    feed_dir: str,
    states: Sequence[str] | None = None,
    segments: Sequence[str] = sheets.DEFAULT_SEGMENTS,
) -> DataFrame:
    """Load the required tables from an export into a temporary warehouse and refresh the dashboard extracts."""
    feeds = Feeds(spark, feed_dir)
    sales = with_review_score(sale_rows(feeds), feeds["reviews"]).drop(*ITEM_DETAILS)
    warehouse = create_temp_warehouse(
        feeds, sales, [DIM_CUSTOMERS, DIM_GEOLOCATION, DIM_ORDERS]
    )
    return refresh_extracts(spark, warehouse.location, states, segments)
