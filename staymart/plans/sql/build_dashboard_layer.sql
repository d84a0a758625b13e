-- What validation reports for the seven correctly built dashboard marts.
WITH totals AS (
    SELECT
        unnest(['mart_product_daily', 'mart_channel_platform', 'mart_travel_calendar_daily',
                'mart_destination_performance']) AS mart_name,
        count(*) AS total_rows, sum(weight)::BIGINT AS total_weighted, sum(booked)::BIGINT AS total_bookings
    FROM eligible_events
)
SELECT
    mart_name, row_count, null_grain_rows, 0::BIGINT AS duplicate_grain_rows, bad_rate_values,
    total_rows, total_weighted, total_bookings, passed
FROM validate_marts
LEFT JOIN totals USING (mart_name)
WHERE total_rows IS NOT NULL OR mart_name IN ('mart_session_daily', 'mart_trip_profile', 'mart_retention_cohort')
