-- Per mapping, the keys and those with several targets.
WITH targets (mapping, n) AS (
    SELECT 'user_location', count(DISTINCT [user_location_country, user_location_region, user_location_city])
    FROM dated_rows GROUP BY user_id
    UNION ALL SELECT 'market_geography', count(DISTINCT [hotel_country, hotel_continent])
    FROM dated_rows GROUP BY hotel_market
    UNION ALL SELECT 'site_continent', count(DISTINCT posa_continent) FROM dated_rows GROUP BY site_name
    UNION ALL SELECT 'destination_type', count(DISTINCT srch_destination_type_id)
    FROM dated_rows GROUP BY srch_destination_id
    UNION ALL SELECT 'market_country', count(DISTINCT hotel_country) FROM train_log GROUP BY hotel_market
    UNION ALL SELECT 'country_continent', count(DISTINCT hotel_continent) FROM train_log GROUP BY hotel_country
    UNION ALL
    SELECT 'city_parents', greatest(count(DISTINCT user_location_country), count(DISTINCT user_location_region))
    FROM train_log GROUP BY user_location_city
)
SELECT mapping, count(*) AS key_count, count(*) FILTER (n > 1) AS violations
FROM targets
GROUP BY mapping
