-- uses: sale_rows, dim_geolocation
WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng
    FROM dim_geolocation
    WHERE abs(geolocation_lat) <= 90 AND abs(geolocation_lng) <= 180
), trips AS (
    SELECT
        freight_value,
        epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400 AS delivery_days,
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2 AS haversine
    FROM sale_rows
    LEFT JOIN (SELECT seller_id, min(seller_zip_code_prefix) AS origin FROM raw_sellers GROUP BY seller_id) USING (seller_id)
    LEFT JOIN points a ON a.zip = origin
    LEFT JOIN points b ON b.zip = customer_zip_code_prefix
)
SELECT
    CAST(if(haversine IS NULL, -1, floor(2 * 6371 * asin(sqrt(least(haversine, 1))) / 250) * 250) AS INTEGER) AS band_km,
    count(*) AS item_rows,
    avg(CAST(freight_value AS DOUBLE)) AS mean_freight,
    avg(delivery_days) AS mean_delivery_days
FROM trips
GROUP BY band_km
