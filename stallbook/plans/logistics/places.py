"""Zip prefix coordinates and seller-to-customer shipping distances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.delivery import DELIVERED_AT_COL, PURCHASED_AT_COL
from stallbook.functions.geo import great_circle_km, is_valid_coordinate
from stallbook.functions.money import safe_divide
from stallbook.functions.times import days_between
from stallbook.operators.geometric_median import geometric_medians
from stallbook.operators.joins import lookup_join
from stallbook.plans.star.dimensions import build_dim_geolocation
from stallbook.plans.star.sales import build_item_sales
from stallbook.scratch import materialize
from stallbook.sources.feeds import FeedFrames, Feeds

ZIP = "geolocation_zip_code_prefix"

# Sentinel band for sales with an unknown distance.
UNKNOWN_DISTANCE_BAND = -1


def with_distance(sales: DataFrame, feeds: FeedFrames) -> DataFrame:
    """Add ``distance_km`` from the seller's lowest zip prefix to the customer's; null if either lacks valid coordinates."""
    # Materialize once, which also tells the optimizer the table is small: zip prefixes don't grow with sales volume.
    zip_coordinates = materialize(
        build_dim_geolocation(feeds).filter(_is_valid_geolocation())
    )
    seller_zips = (
        feeds["sellers"]
        .groupBy("seller_id")
        .agg(F.min("seller_zip_code_prefix").alias("seller_zip"))
    )
    return (
        lookup_join(sales, seller_zips, "seller_id", "left")
        .join(
            zip_coordinates.toDF("seller_zip", "from_lat", "from_lng"),
            "seller_zip",
            "left",
        )
        .join(
            zip_coordinates.toDF("customer_zip_code_prefix", "to_lat", "to_lng"),
            "customer_zip_code_prefix",
            "left",
        )
        .withColumn(
            "distance_km", great_circle_km("from_lat", "from_lng", "to_lat", "to_lng")
        )
        .select(*sales.columns, "distance_km")
    )


def _is_valid_geolocation() -> Column:
    return F.isnotnull(ZIP) & is_valid_coordinate("geolocation_lat", "geolocation_lng")


def shipping_distance_bands(
    spark: SparkSession, feed_dir: str, band_km: int = 250
) -> DataFrame:
    """Return the mean freight and delivery time per seller-to-customer distance band."""
    feeds = Feeds(spark, feed_dir)
    band = F.coalesce(
        (F.floor(F.col("distance_km") / band_km) * band_km).cast("int"),
        F.lit(UNKNOWN_DISTANCE_BAND),
    )
    return (
        with_distance(
            build_item_sales(
                feeds, "customer_zip_code_prefix", PURCHASED_AT_COL, DELIVERED_AT_COL
            ),
            feeds,
        )
        .groupBy(band.alias("band_km"))
        .agg(
            F.sum("item_rows").alias("item_rows"),
            _mean_per_sale(F.col("freight_value")).alias("mean_freight"),
            _mean_per_sale(
                F.col("item_rows") * days_between(PURCHASED_AT_COL, DELIVERED_AT_COL)
            ).alias("mean_delivery_days"),
        )
    )


def _mean_per_sale(subtotal: Column) -> Column:
    return safe_divide(
        F.sum(subtotal), F.sum(F.when(subtotal.isNotNull(), F.col("item_rows")))
    )


def zip_median_points(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return the geometric median of each zip prefix's coordinates, which is robust to outliers."""
    valid_points = Feeds(spark, feed_dir)["geolocation"].filter(_is_valid_geolocation())
    medians = geometric_medians(valid_points, ZIP, "geolocation_lat", "geolocation_lng")
    return medians.withColumnsRenamed(
        {"geolocation_lat": "latitude", "geolocation_lng": "longitude"}
    )
