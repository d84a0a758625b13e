-- Sessions by the day on which they start.
SELECT
    session_date_key AS date_key,
    count(DISTINCT user_id) AS active_users,
    count(*) AS sessions,
    count(first_booking_ts) AS booking_sessions,
    booking_sessions / sessions AS session_booking_rate,
    sessions / active_users AS sessions_per_user,
    sum(row_count) / sessions AS avg_rows_per_session,
    sum(weighted_event_count) / sessions AS avg_weighted_events_per_session,
    median(epoch(session_end_ts - session_start_ts)) AS median_session_duration_seconds,
    avg(epoch(first_booking_ts - session_start_ts)) AS avg_time_to_first_booking_seconds,
    count_if(distinct_destination_count > 1) / sessions AS multi_destination_session_share,
    sum(booking_row_count + package_booking_count)::BIGINT AS booking_value_proxy_total,
    avg(booking_row_count + package_booking_count) AS booking_value_proxy_per_session
FROM fct_session
GROUP BY session_date_key
