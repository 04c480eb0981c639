SELECT DISTINCT ON (geolocation_zip_code_prefix)
    geolocation_zip_code_prefix,
    if(isnan(geolocation_lat), NULL, geolocation_lat) AS geolocation_lat,
    if(isnan(geolocation_lng), NULL, geolocation_lng) AS geolocation_lng
FROM raw_geolocation
ORDER BY line_no
