-- The daily figures of a full build, each day with its late events.
SELECT
    strftime(t, '%Y%m%d')::BIGINT AS date_key,
    count(*) AS row_events,
    sum(weight)::BIGINT AS weighted_events,
    count(*) FILTER (is_booking = 1) AS bookings,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (is_booking = 1) AS bookers,
    bookings / row_events AS booking_row_rate,
    count(*) FILTER (is_late) AS added_events,
    added_events > 0 AS refreshed
FROM merged_events
GROUP BY date_key
