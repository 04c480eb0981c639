"""Feed previews and column profiling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.operators.profile import estimate_cardinality, profile_columns
from stallbook.operators.quantiles import describe_by_group
from stallbook.session import create_local_dataframe
from stallbook.sources.feeds import FEEDS, PRODUCT_SIZES, FeedFrames, Feeds

NUMERIC_MEASURES = {
    "order_items": ("price", "freight_value"),
    "payments": ("payment_value", "payment_installments"),
    "reviews": ("review_score",),
    "products": PRODUCT_SIZES,
}


def first_orders(feeds: FeedFrames, count: int = 5) -> DataFrame:
    return feeds["orders"].orderBy("line_no").limit(count)


def feed_profile(feeds: FeedFrames, feed: str = "orders") -> DataFrame:
    return profile_columns(feeds[feed].drop("line_no"))


def orders_preview(spark: SparkSession, feed_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows of the orders feed, unchanged and in export order."""
    return first_orders(Feeds(spark, feed_dir), count)


def orders_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile each column of the orders feed: data type, mode, and non-null, null and distinct counts."""
    return feed_profile(Feeds(spark, feed_dir))


def profile_feed(spark: SparkSession, feed_dir: str, feed: str) -> DataFrame:
    """Profile any of the nine feeds, with the same statistics as ``orders_profile``."""
    return feed_profile(Feeds(spark, feed_dir), feed)


def numeric_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles over each measure's finite values."""
    feeds = Feeds(spark, feed_dir)
    unpivoted_dfs = [
        feeds[feed]
        .select(*[F.col(name).cast("double") for name in names])
        .unpivot([], list(names), "column_name", "x")
        for feed, names in NUMERIC_MEASURES.items()
    ]
    finite_df = reduce(DataFrame.union, unpivoted_dfs).filter(F.abs("x") < float("inf"))
    measure_rows = [(name,) for names in NUMERIC_MEASURES.values() for name in names]
    measures_df = create_local_dataframe(spark, measure_rows, "column_name string")
    return measures_df.join(
        describe_by_group(finite_df, "column_name", "x"), "column_name", "left"
    ).fillna({"value_count": 0})


def approx_feed_cardinality(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per column, scanning each of the nine feeds once."""
    profile_dfs = [
        estimate_cardinality(df.drop("line_no")).select(
            F.lit(FEEDS[feed].name).alias("table_name"), "*"
        )
        for feed, df in Feeds(spark, feed_dir).items()
    ]
    return reduce(DataFrame.union, profile_dfs)
