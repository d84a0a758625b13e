-- What reconciliation reports for correctly built marts.
WITH checks AS (
    SELECT unnest([
        'product_vs_channel_row_events', 'product_vs_destination_row_events', 'product_vs_origin_row_events',
        'product_vs_calendar_events', 'product_vs_quality_rows'
    ]) AS check_name, count(*) AS total FROM eligible_events
    UNION ALL
    SELECT unnest([
        'product_vs_channel_bookings', 'product_vs_destination_bookings', 'product_vs_origin_bookings',
        'product_vs_calendar_bookings', 'user360_vs_product_bookings'
    ]), sum(booked)::BIGINT FROM eligible_events
    UNION ALL
    SELECT
        unnest(['user360_vs_booking_frequency_users', 'user360_vs_booking_frequency_exact_users']),
        count(DISTINCT user_id)
    FROM eligible_events
)
SELECT check_name, total AS left_value, total AS right_value, 0::BIGINT AS delta, true AS passed FROM checks
