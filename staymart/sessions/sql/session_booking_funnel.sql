-- Sessions per month by how they get from click to booking.
WITH visits AS (
    SELECT
        min(year_month) AS year_month,
        min(event_ts) FILTER (is_booking = 0) AS clicked_at,
        min(event_ts) FILTER (is_booking = 1) AS booked_at,
        sum(booked) AS bookings,
        count(DISTINCT destination_id) FILTER (is_booking = 1) AS places,
        count(DISTINCT hotel_cluster) FILTER (is_booking = 1) AS clusters
    FROM session_events
    GROUP BY session_id
)
SELECT
    year_month,
    count(*) AS sessions,
    count(clicked_at) AS click_sessions,
    count(booked_at) AS booking_sessions,
    count(*) FILTER (clicked_at < booked_at) AS booked_after_click_sessions,
    booking_sessions - booked_after_click_sessions AS booked_without_prior_click_sessions,
    count(*) FILTER (bookings > 1) AS multi_booking_sessions,
    count(*) FILTER (places > 1) AS multi_booked_destination_sessions,
    count(*) FILTER (clusters > 1) AS multi_booked_cluster_sessions
FROM visits
GROUP BY year_month
