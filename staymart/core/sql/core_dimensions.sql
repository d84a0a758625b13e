-- The members of the eight code dimensions.
WITH members (dimension, member_id, codes) AS (
    SELECT 'dim_user_location', user_location_id, [user_location_country, user_location_region, user_location_city]
    FROM wide_events
    UNION SELECT 'dim_platform', platform_id, [site_name, posa_continent] FROM wide_events
    UNION SELECT 'dim_hotel_market', hotel_market_id, [hotel_market, hotel_country, hotel_continent] FROM wide_events
    UNION SELECT 'dim_search_params', search_params_id, [srch_adults_cnt, srch_children_cnt, srch_rm_cnt, stay_nights]
    FROM wide_events
    UNION SELECT 'dim_user', user_id, NULL FROM wide_events
    UNION SELECT 'dim_destination_type', srch_destination_type_id, NULL FROM wide_events
    UNION SELECT 'dim_hotel_cluster', hotel_cluster, NULL FROM wide_events
    UNION SELECT 'dim_hour', unnest(range(24)), NULL
)
SELECT
    dimension, member_id, codes[1] AS value_1, codes[2] AS value_2, codes[3] AS value_3, codes[4] AS value_4,
    if(dimension = 'dim_hour', ['night', 'morning', 'afternoon', 'evening'][member_id // 6 + 1], NULL) AS daypart
FROM members
WHERE member_id IS NOT NULL
