-- Audience, activity, conversion and trip averages per day.
SELECT
    date_key,
    count(DISTINCT user_id) AS active_users,
    count(*) AS row_events,
    sum(weight)::BIGINT AS weighted_events,
    sum(booked)::BIGINT AS bookings,
    count(DISTINCT if(booked, user_id, NULL)) AS bookers,
    avg(booked) AS booking_row_rate,
    sum(booked * weight) / nullif(weighted_events, 0) AS booking_weighted_event_rate,
    bookers / active_users AS booker_rate,
    sum(booked + booked_package)::BIGINT AS booking_value_proxy_total,
    booking_value_proxy_total / active_users AS booking_value_proxy_per_active_user,
    booking_value_proxy_total / nullif(bookings, 0) AS avg_booking_value_proxy_per_booking,
    avg(mobile) AS mobile_row_share,
    sum(booked * mobile) / nullif(bookings, 0) AS mobile_booking_share,
    sum(booked_package) / nullif(bookings, 0) AS package_booking_share,
    avg(lead_days) AS avg_valid_lead_days,
    avg(stay_nights) AS avg_valid_stay_nights,
    avg(distance_filled) AS avg_distance_filled,
    count(distance_imputation_support) / row_events AS distance_imputed_share
FROM filled_events
GROUP BY date_key
