SELECT * REPLACE (left(seller_city, 256) AS seller_city, left(seller_state, 2) AS seller_state)
FROM (SELECT DISTINCT * FROM raw_sellers)
