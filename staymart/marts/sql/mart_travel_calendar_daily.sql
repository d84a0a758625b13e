-- Search activity, check-ins and check-outs of every calendar day.
WITH stays AS (SELECT * FROM eligible_events WHERE booked = 1)
SELECT
    date_key, full_date, year, month, year_month,
    (SELECT count(*) FROM eligible_events WHERE event_date = full_date) AS events_on_date,
    (SELECT coalesce(sum(weight), 0)::BIGINT FROM eligible_events WHERE event_date = full_date)
        AS weighted_events_on_date,
    (SELECT count(*) FROM stays WHERE event_date = full_date) AS bookings_made_on_date,
    (SELECT count(*) FROM stays WHERE checkin_date = full_date) AS checkins_on_date,
    (SELECT count(*) FROM stays WHERE checkout_date = full_date) AS checkouts_on_date,
    (SELECT coalesce(sum(1 + booked_package), 0)::BIGINT FROM stays WHERE checkin_date = full_date)
        AS booking_value_proxy_for_checkins,
    (SELECT count(*) FROM stays WHERE checkin_date = full_date AND is_package = 1) AS package_checkins,
    (SELECT avg(stay_nights) FROM stays WHERE checkin_date = full_date) AS avg_stay_nights_for_checkins,
    (SELECT avg(lead_days) FROM stays WHERE checkin_date = full_date) AS avg_lead_days_for_checkins
FROM dim_date
