-- Monthly activity by channel, platform and device.
SELECT
    year_month, channel, platform_id, is_mobile,
    count(DISTINCT user_id) AS active_users,
    count(*) AS row_events,
    sum(weight)::BIGINT AS weighted_events,
    sum(booked)::BIGINT AS bookings,
    avg(booked) AS booking_row_rate,
    sum(booked * weight) / nullif(weighted_events, 0) AS booking_weighted_event_rate,
    sum(booked + booked_package)::BIGINT AS booking_value_proxy_total,
    booking_value_proxy_total / active_users AS booking_value_proxy_per_active_user,
    sum(booked_package) / nullif(bookings, 0) AS package_booking_share,
    avg(lead_days) AS avg_valid_lead_days,
    avg(stay_nights) AS avg_valid_stay_nights
FROM eligible_events
GROUP BY year_month, channel, platform_id, is_mobile
