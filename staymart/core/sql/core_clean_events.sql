-- The deduplicated, numbered events with their trip features.
SELECT
    event_id, source_dataset, source_row_id, event_ts, user_id, COLUMNS('^valid_for_'),
    lead_days, stay_nights, party_size, has_children, booking_value_proxy
FROM wide_events
