-- Monthly conversion of valid trips, by rows and by sessions.
SELECT
    year_month, lead_time_bucket, stay_length_bucket, party_segment,
    count(DISTINCT user_id) AS users,
    count(*) AS events,
    sum(weight)::BIGINT AS weighted_events,
    sum(booked)::BIGINT AS bookings,
    avg(booked) AS booking_row_rate,
    sum(booked * weight) / nullif(weighted_events, 0) AS booking_weighted_event_rate,
    sum(booked_package) / nullif(bookings, 0) AS package_share,
    avg(mobile) AS mobile_share,
    sum(booked + booked_package)::BIGINT AS booking_value_proxy_total,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT if(session_booked, session_id, NULL)) AS booking_sessions,
    booking_sessions / sessions AS session_booking_rate
FROM (SELECT *, max(booked) OVER (PARTITION BY session_id) AS session_booked FROM session_events)
WHERE valid_trip
GROUP BY year_month, lead_time_bucket, stay_length_bucket, party_segment
