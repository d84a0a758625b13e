-- The session fact.
SELECT
    * EXCLUDE (channels, platforms, places, devices),
    channels[1] AS first_channel, channels[-1] AS last_channel,
    platforms[1] AS first_platform_id, platforms[-1] AS last_platform_id,
    places[1] AS first_destination_id, places[-1] AS last_destination_id,
    devices[1] AS first_is_mobile, devices[-1] AS last_is_mobile
FROM (
    SELECT
        session_id, 'gap_30m_v1' AS session_rule_version, user_id, source_dataset,
        min(event_ts) AS session_start_ts,
        max(event_ts) AS session_end_ts,
        min(date_key) AS session_date_key,
        hour(session_start_ts) AS session_start_hour_key,
        epoch(session_end_ts - session_start_ts)::BIGINT AS session_duration_seconds,
        count(*) AS row_count,
        sum(weight)::BIGINT AS weighted_event_count,
        count(DISTINCT COLUMNS('^(destination|hotel_market|search_params)_id$')) AS "distinct_\1_count",
        sum(booked) > 0 AS has_booking,
        sum(booked)::BIGINT AS booking_row_count,
        min(event_ts) FILTER (booked = 1) AS first_booking_ts,
        epoch(first_booking_ts - session_start_ts)::BIGINT AS time_to_first_booking_seconds,
        sum(booked + booked_package)::BIGINT AS booking_value_proxy_total,
        sum(booked_package)::BIGINT AS package_booking_count,
        list(channel ORDER BY event_ts, event_id) FILTER (channel IS NOT NULL) AS channels,
        list(platform_id ORDER BY event_ts, event_id) AS platforms,
        list(destination_id ORDER BY event_ts, event_id) FILTER (destination_id IS NOT NULL) AS places,
        list(is_mobile ORDER BY event_ts, event_id) FILTER (is_mobile IS NOT NULL) AS devices
    FROM session_events
    GROUP BY session_id, user_id, source_dataset
)
