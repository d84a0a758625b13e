-- Monthly package and hotel-only activity of valid trips.
SELECT
    year_month, is_package, lead_time_bucket, stay_length_bucket, party_segment, channel, is_mobile,
    count(DISTINCT user_id) AS users,
    count(*) AS events,
    sum(weight)::BIGINT AS weighted_events,
    sum(booked)::BIGINT AS bookings,
    sum(booked * weight)::BIGINT AS weighted_bookings,
    avg(booked) AS booking_row_rate,
    weighted_bookings / nullif(weighted_events, 0) AS booking_weighted_event_rate,
    sum(booked + booked_package)::BIGINT AS booking_value_proxy_total
FROM eligible_events
WHERE valid_trip
GROUP BY year_month, is_package, lead_time_bucket, stay_length_bucket, party_segment, channel, is_mobile
