-- The monthly product overview.
SELECT
    year_month,
    count(DISTINCT (date_key, user_id)) AS user_days,
    user_days / count(DISTINCT date_key) AS avg_daily_active_users,
    count(*) AS row_events,
    sum(booked)::BIGINT AS bookings,
    avg(booked) AS booking_row_rate,
    avg(mobile) AS mobile_row_share,
    sum(booked * mobile) / nullif(bookings, 0) AS mobile_booking_share,
    count(DISTINCT session_id) FILTER (start_month = year_month) AS sessions,
    count(DISTINCT session_id) FILTER (start_month = year_month AND session_booked = 1) AS booking_sessions,
    booking_sessions / nullif(sessions, 0) AS session_booking_rate
FROM (
    SELECT *, min(year_month) OVER visit AS start_month, max(booked) OVER visit AS session_booked
    FROM session_events
    WINDOW visit AS (PARTITION BY session_id)
)
GROUP BY year_month
