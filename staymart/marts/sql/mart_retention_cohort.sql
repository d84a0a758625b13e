-- Repeat booking by month of first booking and months since.
WITH aged AS (
    SELECT
        *,
        date_trunc('month', min(event_date) OVER (PARTITION BY user_id))::DATE AS cohort_month,
        date_sub('month', cohort_month, event_date) AS months_since_first_booking
    FROM eligible_events
    WHERE booked = 1
)
SELECT
    cohort_month, months_since_first_booking, cohort_users,
    count(DISTINCT user_id) AS returned_bookers,
    returned_bookers / cohort_users AS booking_retention_rate,
    count(*) AS bookings,
    sum(booked + booked_package)::BIGINT AS booking_value_proxy_total
FROM (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_month) AS cohort_users FROM aged)
GROUP BY cohort_month, months_since_first_booking, cohort_users
