-- Every row of every mart as JSON, with the mart's row type and grain.
WITH marts (mart_name, content, row_type, grain) AS (
    SELECT 'mart_product_daily', to_json(m), typeof(m), ['date_key'] FROM mart_product_daily m
    UNION ALL SELECT 'mart_session_daily', to_json(m), typeof(m), ['date_key'] FROM mart_session_daily m
    UNION ALL SELECT 'mart_travel_calendar_daily', to_json(m), typeof(m), ['date_key'] FROM mart_travel_calendar_daily m
    UNION ALL SELECT 'mart_data_quality_daily', to_json(m), typeof(m), ['date_key'] FROM mart_data_quality_daily m
    UNION ALL SELECT 'mart_user_360', to_json(m), typeof(m), ['user_id'] FROM mart_user_360 m
    UNION ALL
    SELECT 'mart_channel_platform', to_json(m), typeof(m), ['year_month', 'channel', 'platform_id', 'is_mobile']
    FROM mart_channel_platform m
    UNION ALL
    SELECT 'mart_destination_performance', to_json(m), typeof(m), ['year_month', 'destination_id', 'hotel_market_id']
    FROM mart_destination_performance m
    UNION ALL SELECT 'mart_origin_destination', to_json(m), typeof(m), ['year_month', 'user_country', 'hotel_country']
    FROM mart_origin_destination m
    UNION ALL SELECT 'mart_trip_profile', to_json(m), typeof(m),
        ['year_month', 'lead_time_bucket', 'stay_length_bucket', 'party_segment']
    FROM mart_trip_profile m
    UNION ALL SELECT 'mart_package_profile', to_json(m), typeof(m),
        ['year_month', 'is_package', 'lead_time_bucket', 'stay_length_bucket', 'party_segment', 'channel', 'is_mobile']
    FROM mart_package_profile m
    UNION ALL SELECT 'mart_retention_cohort', to_json(m), typeof(m), ['cohort_month', 'months_since_first_booking']
    FROM mart_retention_cohort m
    UNION ALL SELECT 'mart_booking_frequency', to_json(m), typeof(m), ['booking_count_bucket']
    FROM mart_booking_frequency m
    UNION ALL SELECT 'mart_booking_frequency_exact', to_json(m), typeof(m), ['bookings']
    FROM mart_booking_frequency_exact m
    UNION ALL SELECT 'mart_distance_quality', to_json(m), typeof(m), ['imputation_level', 'min_support']
    FROM mart_distance_quality m
)
SELECT *, [content ->> name FOR name IN grain] AS grain_value FROM marts
