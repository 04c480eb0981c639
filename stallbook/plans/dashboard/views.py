"""User-defined dashboard views over the five related warehouse tables.

Joining all tables before aggregating would inflate totals through join fan-out: the spend of a customer
with two addresses would be counted twice. Instead, each measure is aggregated at its own table's grain,
and each row counts once per combination of dimension values it is related to.

A field is a column name, optionally qualified as ``table.column``, or one of ``CALCULATED_FIELDS``. A measure is
one of ``NAMED_MEASURES`` or ``aggregation:field``, such as ``avg:monetary``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.delivery import delivery_timeline
from stallbook.functions.money import dashboard_revenue, item_revenue, safe_divide
from stallbook.functions.times import date_of, month_of
from stallbook.operators.joins import lookup_join
from stallbook.plans.customers.rfm import refresh_stored_rfm
from stallbook.plans.dashboard.sheets import single_value_or_asterisk
from stallbook.plans.load.refresh import create_temp_warehouse
from stallbook.plans.star.sales import ITEM_DETAILS, build_fact
from stallbook.sources.feeds import Feeds
from stallbook.sources.tables import (
    CUSTOMER_RFM,
    DIM_CUSTOMERS,
    DIM_GEOLOCATION,
    DIM_ORDERS,
    FACT_ORDER_ITEMS,
    Table,
)
from stallbook.sources.warehouse import TableReader, Warehouse

# An unqualified column name resolves to the first of these tables that contains it.
VIEW_TABLES = (
    FACT_ORDER_ITEMS,
    DIM_CUSTOMERS,
    DIM_ORDERS,
    DIM_GEOLOCATION,
    CUSTOMER_RFM,
)

# Listed in join order. The last two can fan out; joining them last avoids reshuffling the extra rows by order_id.
RELATIONSHIPS = (
    {FACT_ORDER_ITEMS: "order_id", DIM_ORDERS: "order_id"},
    {
        DIM_CUSTOMERS: "customer_zip_code_prefix",
        DIM_GEOLOCATION: "geolocation_zip_code_prefix",
    },
    {FACT_ORDER_ITEMS: "customer_unique_id", CUSTOMER_RFM: "customer_unique_id"},
    {FACT_ORDER_ITEMS: "customer_unique_id", DIM_CUSTOMERS: "customer_unique_id"},
)

CALCULATED_FIELDS = {
    "delivery_timeline": (DIM_ORDERS, delivery_timeline),
    "purchase_date": (FACT_ORDER_ITEMS, partial(date_of, "order_purchase_timestamp")),
    "purchase_month": (FACT_ORDER_ITEMS, partial(month_of, "order_purchase_timestamp")),
}

# All three are computed on the fact table.
NAMED_MEASURES = {
    "total_revenue": dashboard_revenue,
    "total_orders": lambda: F.count_distinct("order_id"),
    "average_order_value": lambda: safe_divide(
        F.sum(item_revenue()), F.count_distinct("order_id")
    ),
}

AGGREGATIONS = {
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
    "count": F.count,
    "count_distinct": F.count_distinct,
    "only": lambda column: single_value_or_asterisk(F.min(column), F.max(column)),
}

# The default view, shown when the user has made no selection. It uses all five tables.
DEFAULT_DIMENSIONS = ("customer_state", "delivery_timeline")
DEFAULT_MEASURES = (
    *NAMED_MEASURES,
    "avg:review_score",
    "avg:recency",
    "avg:geolocation_lat",
    "avg:geolocation_lng",
)

# Fact columns that can be pruned unless the view references them.
OPTIONAL_FACT_COLUMNS = (
    *ITEM_DETAILS,
    "payment_value",
    "payment_installments",
    "payment_type",
    "review_score",
)

Filters = Mapping[str, Sequence[object]]


def build_view(
    read_table: TableReader,
    dimensions: Sequence[str],
    measures: Sequence[str],
    filters: Filters | None = None,
) -> DataFrame:
    """Aggregate ``measures`` for each combination of ``dimensions`` present in the data.

    ``filters`` maps each field to its allowed values; include ``None`` to match nulls. Filters propagate
    across relationships, dropping rows of other tables that have no match among the filtered rows.
    Without a filter, unmatched rows are still counted, under null dimension values. Only the required
    tables are read, each once.
    """
    if not measures:
        raise ValueError("a view needs at least one measure")
    aggs_by_table = defaultdict(list)
    for measure in measures:
        table, expr = _resolve_measure(measure)
        aggs_by_table[table].append(expr.alias(_to_column_name(measure)))

    resolver = _RelationshipResolver(cache(read_table), dimensions, filters or {})
    agg_dfs = [
        resolver.labelled(table).groupBy(*resolver.labels).agg(*aggs)
        for table, aggs in aggs_by_table.items()
    ]
    # Each measure is populated in only one DataFrame, so union plus max acts as a null-safe full outer join.
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), agg_dfs
    )
    view_df = combined_df.groupBy(*resolver.labels).agg(
        *[F.max(_to_column_name(measure)) for measure in measures]
    )
    return view_df.toDF(*map(_to_column_name, [*dimensions, *measures]))


class _RelationshipResolver:
    """Propagates dimension values and filters across relationships to a measure's table."""

    def __init__(
        self, read_table: TableReader, dimensions: Sequence[str], filters: Filters
    ):
        self.labels = [f"_dimension{index}" for index in range(len(dimensions))]
        self._read = read_table
        self._values: dict[Table, list[Column]] = {}
        self._conditions: dict[Table, list[Column]] = {}
        for label, field in zip(self.labels, dimensions, strict=True):
            table, expr = _resolve_field(field)
            self._values.setdefault(table, []).append(expr.alias(label))
        for field, allowed_values in filters.items():
            table, expr = _resolve_field(field)
            condition = expr.isin(list(allowed_values)) | (
                expr.isNull() & (None in allowed_values)
            )
            self._conditions.setdefault(table, []).append(condition)

    def labelled(self, table: Table, parent: Table | None = None) -> DataFrame:
        """Return the table's filtered rows, once per related combination of dimension values.

        Relationships are traversed recursively, excluding the one back to ``parent``.
        """
        df = self._read(table).select("*", *self._values.get(table, []))
        df = reduce(DataFrame.where, self._conditions.get(table, []), df)
        for neighbour, join_keys in _get_related_tables(table, parent):
            reachable_tables = _get_reachable_tables(neighbour, table)
            is_filtered = not reachable_tables.isdisjoint(self._conditions)
            if is_filtered or not reachable_tables.isdisjoint(self._values):
                neighbour_df = self.labelled(neighbour, table)
                labels = [
                    label for label in self.labels if label in neighbour_df.columns
                ]
                lookup_df = neighbour_df.select(
                    F.col(join_keys[neighbour]).alias(join_keys[table]), *labels
                ).distinct()
                df = lookup_join(
                    df, lookup_df, join_keys[table], "inner" if is_filtered else "left"
                )
        return df


def _get_related_tables(
    table: Table, parent: Table | None
) -> list[tuple[Table, Mapping[Table, str]]]:
    relationships = [join_keys for join_keys in RELATIONSHIPS if table in join_keys]
    return [
        (other, join_keys)
        for join_keys in relationships
        for other in join_keys
        if other not in (table, parent)
    ]


def _get_reachable_tables(table: Table, parent: Table) -> set[Table]:
    return {table}.union(
        *[
            _get_reachable_tables(neighbour, table)
            for neighbour, _ in _get_related_tables(table, parent)
        ]
    )


def _resolve_field(name: str) -> tuple[Table, Column]:
    if name in CALCULATED_FIELDS:
        table, build_expr = CALCULATED_FIELDS[name]
        return table, build_expr()
    table_name, _, column = name.rpartition(".")
    for table in VIEW_TABLES:
        if table_name in ("", table.name) and column in table.columns:
            return table, F.col(column)
    raise ValueError(f"unknown field {name!r}")


def _resolve_measure(name: str) -> tuple[Table, Column]:
    if name in NAMED_MEASURES:
        return FACT_ORDER_ITEMS, NAMED_MEASURES[name]()
    aggregation, _, field = name.partition(":")
    if aggregation not in AGGREGATIONS:
        raise ValueError(f"unknown measure {name!r}")
    table, expr = _resolve_field(field)
    return table, AGGREGATIONS[aggregation](expr)


def _to_column_name(field_or_measure: str) -> str:
    return field_or_measure.replace(":", "_").replace(".", "_")


def query_view(
    spark: SparkSession,
    warehouse_dir: str,
    dimensions: Sequence[str] = DEFAULT_DIMENSIONS,
    measures: Sequence[str] = DEFAULT_MEASURES,
    filters: Filters | None = None,
) -> DataFrame:
    """Query a user-defined view from a loaded warehouse, aggregating each measure at its own table's grain."""
    return build_view(
        Warehouse(spark, warehouse_dir).read, dimensions, measures, filters
    )


def dashboard_custom_view(
    spark: SparkSession,
    feed_dir: str,
    dimensions: Sequence[str] = DEFAULT_DIMENSIONS,
    measures: Sequence[str] = DEFAULT_MEASURES,
    filters: Filters | None = None,
) -> DataFrame:
    """Load the five tables from an export into a temporary warehouse and query a user-defined view."""
    feeds = Feeds(spark, feed_dir)
    references = [*dimensions, *measures, *(filters or {})]
    unused_columns = [
        name
        for name in OPTIONAL_FACT_COLUMNS
        if not any(ref.endswith(name) for ref in references)
    ]
    fact_df = build_fact(feeds).drop(*unused_columns)
    warehouse = create_temp_warehouse(
        feeds, fact_df, [DIM_CUSTOMERS, DIM_GEOLOCATION, DIM_ORDERS]
    )
    refresh_stored_rfm(spark, warehouse.location)
    return query_view(spark, warehouse.location, dimensions, measures, filters)
