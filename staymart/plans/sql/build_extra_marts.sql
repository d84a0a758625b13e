-- Rows, users and bookings of the two supplementary marts.
SELECT
    'mart_package_profile' AS table_name, count(*) AS row_count,
    sum(users)::BIGINT AS users_total, sum(bookings)::BIGINT AS booking_total
FROM mart_package_profile
UNION ALL
SELECT 'mart_booking_frequency_exact', count(*), sum(users)::BIGINT, sum(users * bookings)::BIGINT
FROM mart_booking_frequency_exact
