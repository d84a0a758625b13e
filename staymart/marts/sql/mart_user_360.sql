-- One profile per user.
SELECT
    user_id,
    min(event_date) AS first_seen_date,
    max(event_date) AS last_seen_date,
    count(DISTINCT date_key) AS active_days,
    count(DISTINCT date_key // 100) AS active_months,
    count(*) AS row_events,
    sum(weight)::BIGINT AS weighted_events,
    sum(booked)::BIGINT AS bookings,
    min(if(booked, event_date, NULL)) AS first_booking_date,
    max(if(booked, event_date, NULL)) AS last_booking_date,
    sum(booked + booked_package)::BIGINT AS booking_value_proxy_total,
    booking_value_proxy_total / nullif(bookings, 0) AS avg_booking_value_proxy,
    booking_value_proxy_total - bookings AS package_bookings,
    package_bookings / nullif(bookings, 0) AS package_booking_share,
    avg(mobile) AS mobile_event_share,
    count(DISTINCT COLUMNS('^(destination|hotel_market)_id$')) AS "distinct_\1s",
    avg(lead_days) AS avg_valid_lead_days,
    avg(stay_nights) AS avg_valid_stay_nights,
    avg(distance_filled) AS avg_distance_filled,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT if(booked, session_id, NULL)) AS booking_sessions,
    observation_end_date - last_booking_date AS days_since_last_booking,
    bookings / active_months AS booking_frequency,
    sessions / active_months AS session_frequency,
    observation_end_date
FROM (SELECT *, max(event_date) OVER () AS observation_end_date FROM session_events)
JOIN impute_distance USING (event_id)
GROUP BY user_id, observation_end_date
