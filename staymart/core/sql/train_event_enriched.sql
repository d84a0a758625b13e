-- The eligible events with month, geography and trip labels.
SELECT
    event_id, user_id, event_ts, year_month, user_location_country AS user_country, market_country AS hotel_country,
    lead_days, stay_nights, lead_time_bucket, stay_length_bucket, party_segment, valid_trip
FROM eligible_events
