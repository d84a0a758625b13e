-- Volume and conversion by channel and device.
SELECT
    CASE grouping(year_month, channel, is_mobile)
        WHEN 5 THEN 'channel' WHEN 6 THEN 'device' WHEN 4 THEN 'channel_device' ELSE 'month_device'
    END AS cut,
    year_month, channel, is_mobile,
    count(*) AS row_events,
    sum(weight)::BIGINT AS weighted_events,
    sum(booked)::BIGINT AS bookings,
    sum(booked + booked_package)::BIGINT AS booking_value_proxy_total,
    avg(booked) AS booking_row_rate,
    sum(booked * weight) / nullif(weighted_events, 0) AS booking_weighted_event_rate,
    bookings / (SELECT nullif(sum(booked), 0) FROM eligible_events) AS booking_share
FROM eligible_events
GROUP BY GROUPING SETS (channel, is_mobile, (channel, is_mobile), (year_month, is_mobile))
