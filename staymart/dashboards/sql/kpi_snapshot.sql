-- Headline figures of the whole period.
SELECT
    min(event_date) AS min_event_date,
    max(event_date) AS max_event_date,
    count(*) AS row_events,
    sum(weight)::BIGINT AS weighted_events,
    sum(booked)::BIGINT AS bookings,
    avg(booked) AS booking_row_rate,
    sum(booked * weight) / nullif(weighted_events, 0) AS booking_weighted_event_rate,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT if(booked, user_id, NULL)) AS unique_bookers,
    unique_bookers / unique_users AS unique_booker_share,
    count(DISTINCT (date_key, user_id)) / count(DISTINCT date_key) AS avg_daily_active_users,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT if(booked, session_id, NULL)) AS booking_sessions,
    booking_sessions / sessions AS session_booking_rate,
    avg(mobile) AS mobile_row_share,
    sum(booked * mobile) / nullif(bookings, 0) AS mobile_booking_share,
    sum(booked_package) / nullif(bookings, 0) AS package_booking_share,
    count_if(quality_issue_count > 0) / row_events AS quality_issue_share,
    count_if(distance_was_missing) / row_events AS missing_distance_share,
    count_if(distance_is_imputed) / row_events AS distance_imputed_share
FROM session_events
JOIN impute_distance USING (event_id)
