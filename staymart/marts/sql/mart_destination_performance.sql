-- Monthly demand by destination and hotel market.
SELECT
    year_month, destination_id, hotel_market_id,
    count(DISTINCT user_id) AS active_users,
    count(*) AS row_events,
    sum(weight)::BIGINT AS weighted_events,
    sum(booked)::BIGINT AS bookings,
    count(DISTINCT if(booked, user_id, NULL)) AS bookers,
    avg(booked) AS booking_row_rate,
    sum(booked * weight) / nullif(weighted_events, 0) AS booking_weighted_event_rate,
    sum(booked_package) / nullif(bookings, 0) AS package_booking_share,
    sum(booked + booked_package)::BIGINT AS booking_value_proxy_total,
    avg(distance_filled) AS avg_distance_filled,
    avg(lead_days) AS avg_valid_lead_days,
    avg(stay_nights) AS avg_valid_stay_nights,
    row_events >= 100 AS meets_min_volume_flag,
    bookings >= 10 AS meets_booking_min_volume_flag
FROM filled_events
GROUP BY year_month, destination_id, hotel_market_id
