-- Users by band of their number of bookings.
SELECT
    ['0', '1', '2', '3', '4_plus'][band + 1] AS booking_count_bucket,
    band AS booking_count_bucket_order,
    count(*) AS users,
    count(*) / (SELECT count(*) FROM mart_user_360) AS user_share,
    sum(sessions) / users AS avg_sessions,
    sum(active_months) / users AS avg_active_months,
    sum(booking_value_proxy_total) / users AS avg_booking_value_proxy,
    sum(package_booking_share) / users AS avg_package_booking_share
FROM (SELECT *, least(bookings, 4)::INTEGER AS band FROM mart_user_360)
GROUP BY band
