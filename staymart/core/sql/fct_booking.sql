-- The booking fact.
SELECT
    event_id AS booking_id, event_id, user_id, user_location_id, platform_id, destination_id, COLUMNS('^hotel_'),
    COLUMNS('_date_key$'), is_package, lead_days, stay_nights, distance_filled, booking_value_proxy
FROM fct_event
WHERE is_booking = 1
