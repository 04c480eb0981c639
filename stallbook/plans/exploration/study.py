"""Run all exploratory analyses as a single job."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.plans.exploration import distributions, lateness, profiles
from stallbook.session import run_concurrently
from stallbook.sources.feeds import FeedFrames, Feeds
from stallbook.sources.tables import Table
from stallbook.sources.warehouse import Warehouse

ANALYSES = {
    "orders_preview": profiles.first_orders,
    "orders_profile": profiles.feed_profile,
    "statuses": distributions.status_counts,
    "scores": distributions.score_counts,
    "categories": distributions.largest_categories,
    "states": distributions.largest_states,
    "category_revenue": distributions.best_earning_categories,
    "score_boxes": lateness.score_boxes,
}

# Maps each summary section to its (source analysis, label column, value column).
SECTIONS = {
    "missing": ("orders_profile", "column_name", "null_count"),
    "unique": ("orders_profile", "column_name", "distinct_count"),
    "status": ("statuses", "order_status", "order_count"),
    "score": ("scores", "review_score", "review_count"),
    "category": ("categories", "product_category_name", "product_count"),
    "state": ("states", "customer_state", "customer_count"),
    "category_revenue": (
        "category_revenue",
        "product_category_name_english",
        "revenue",
    ),
    "median_score": ("score_boxes", "delivery_timeliness", "median"),
}


def run_study(feeds: FeedFrames, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Run each analysis, write its full result to ``study_<name>``, and return the results keyed by name."""

    def run_analysis(name: str) -> tuple[str, DataFrame]:
        result_df = ANALYSES[name](feeds)
        return name, warehouse.replace(
            Table.like(f"study_{name}", result_df), result_df
        )

    return dict(
        run_concurrently(
            warehouse.spark, [partial(run_analysis, name) for name in ANALYSES]
        )
    )


def exploration_report(
    spark: SparkSession, feed_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the exploratory analyses, store their results, and return a summary of (section, label, value) rows."""
    results = run_study(Feeds(spark, feed_dir), Warehouse(spark, warehouse_dir))
    section_dfs = [
        results[analysis].select(
            F.lit(section).alias("section"),
            F.col(label_col).cast("string").alias("label"),
            F.col(value_col).cast("double").alias("value"),
        )
        for section, (analysis, label_col, value_col) in SECTIONS.items()
    ]
    return reduce(DataFrame.union, section_dfs)
