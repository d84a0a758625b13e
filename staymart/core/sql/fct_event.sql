-- The event fact.
SELECT
    event_id, source_row_id, source_dataset, event_ts, event_date_key, hour(event_ts) AS event_hour_key,
    checkin_date_key, checkout_date_key, user_id, user_location_id, platform_id, destination_id, hotel_market_id,
    hotel_cluster AS hotel_cluster_id, search_params_id, channel, is_mobile, is_package, is_booking, cnt,
    lead_days, stay_nights, party_size, has_children, booking_value_proxy,
    impute_distance.* EXCLUDE (event_id), COLUMNS('^valid_for_'), quality_issue_count
FROM wide_events
JOIN impute_distance USING (event_id)
