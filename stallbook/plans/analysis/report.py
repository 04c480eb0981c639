"""Run a list of analyses against the warehouse, continuing on failure."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.money import TOTAL_TYPE
from stallbook.plans.analysis import headline
from stallbook.plans.customers.rfm import aggregate_purchases, with_recency
from stallbook.plans.load.refresh import create_temp_warehouse
from stallbook.plans.star.sales import ITEM_DETAILS, sale_rows, with_revenue
from stallbook.scratch import materialize
from stallbook.session import summarize_error, create_local_dataframe
from stallbook.sources.feeds import Feeds
from stallbook.sources.tables import DIM_CUSTOMERS, FACT_ORDER_ITEMS
from stallbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    f"analysis_type string, row_no int, total_revenue {TOTAL_TYPE}, total_orders bigint, average_order_value double, "
    f"customer_state string, customer_unique_id string, recency int, frequency bigint, monetary {TOTAL_TYPE}, "
    "recency_score bigint, frequency_score bigint, monetary_score bigint"
)


class SalesSnapshot:
    """A warehouse snapshot that opens each table once and caches aggregates shared between analyses."""

    def __init__(self, warehouse: Warehouse):
        self.read = cache(warehouse.read_bucketed)

    @property
    def items(self) -> DataFrame:
        return with_revenue(self.read(FACT_ORDER_ITEMS))

    @cached_property
    def per_customer(self) -> DataFrame:
        return materialize(aggregate_purchases(self.items)).withColumn(
            "revenue", F.col("monetary")
        )


ANALYSES: dict[str, Callable[[SalesSnapshot], DataFrame]] = {
    headline.KPIS: lambda snapshot: headline.compute_kpis(snapshot.items),
    headline.SALES_BY_STATE: lambda snapshot: headline.sales_by_state(
        snapshot.per_customer, snapshot.read(DIM_CUSTOMERS)
    ),
    headline.TOP_RFM_CUSTOMERS: lambda snapshot: headline.highest_rfm_scores(
        with_recency(snapshot.per_customer)
    ),
}


@dataclass(frozen=True)
class AnalysisResult:
    """The result of an analysis: materialized ``rows`` on success, or an ``error`` on failure."""

    name: str
    rows: DataFrame | None = None
    error: str | None = None


def run_analyses(
    analyses: Mapping[str, Callable[[], DataFrame]],
) -> list[AnalysisResult]:
    """Run the analyses in order, materializing each eagerly to isolate failures."""
    results = []
    for name, analysis in analyses.items():
        try:
            results.append(AnalysisResult(name, rows=materialize(analysis())))
            log.info("%s is done", name)
        except Exception as error:
            results.append(AnalysisResult(name, error=summarize_error(error)))
            log.error("%s failed: %s", name, results[-1].error)
    return results


def run_report(
    spark: SparkSession, warehouse_dir: str, analyses: Sequence[str] = tuple(ANALYSES)
) -> DataFrame:
    """Run standard analyses on a loaded warehouse and union the results. Failed analyses are logged and skipped."""
    if unknown := [name for name in analyses if name not in ANALYSES]:
        raise ValueError(f"unknown analyses {unknown}; choose from {list(ANALYSES)}")
    snapshot = SalesSnapshot(Warehouse(spark, warehouse_dir))
    results = run_analyses(
        {name: partial(ANALYSES[name], snapshot) for name in analyses}
    )
    result_dfs = [result.rows for result in results if result.error is None]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name, result_dfs, create_local_dataframe(spark, [], REPORT_SCHEMA)
    ).fillna({"row_no": 1})


def analysis_report(
    spark: SparkSession, feed_dir: str, analyses: Sequence[str] = tuple(ANALYSES)
) -> DataFrame:
    """Load the required tables from an export into a temporary warehouse and run the standard report."""
    feeds = Feeds(spark, feed_dir)
    warehouse = create_temp_warehouse(
        feeds, sale_rows(feeds).drop(*ITEM_DETAILS), [DIM_CUSTOMERS]
    )
    return run_report(spark, warehouse.location, analyses)
