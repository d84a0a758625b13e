-- Rows and bookings of the two session tables and the twelve main marts.
SELECT 'event_session_map' AS table_name, 'core' AS layer, count(*) AS row_count, NULL::BIGINT AS booking_total
FROM event_session_map
UNION ALL
SELECT 'fct_session', 'core', count(*), sum(booking_row_count)::BIGINT FROM fct_session
UNION ALL
SELECT
    mart_name, 'marts', count(*),
    sum(coalesce(content ->> 'bookings', content ->> 'bookings_made_on_date')::BIGINT)::BIGINT
FROM mart_rows
WHERE mart_name NOT IN ('mart_package_profile', 'mart_booking_frequency_exact')
GROUP BY mart_name
