-- Monthly flows from user country to hotel country.
SELECT
    year_month, user_location_country AS user_country, market_country AS hotel_country,
    count(DISTINCT user_id) AS active_users,
    count(*) AS row_events,
    sum(weight)::BIGINT AS weighted_events,
    sum(booked)::BIGINT AS bookings,
    avg(booked) AS booking_row_rate,
    sum(booked + booked_package)::BIGINT AS booking_value_proxy_total,
    avg(distance_filled) AS avg_distance_filled,
    sum(booked_package) / nullif(bookings, 0) AS package_booking_share,
    avg(stay_nights) AS avg_valid_stay_nights,
    avg(lead_days) AS avg_valid_lead_days
FROM filled_events
GROUP BY year_month, user_location_country, market_country
