-- The size of the raw train log.
WITH different AS (SELECT DISTINCT * FROM train_log),
clickless AS (
    SELECT user_id FROM train_log WHERE is_booking = 1 EXCEPT SELECT user_id FROM train_log WHERE is_booking = 0
)
SELECT
    count(*) AS row_count,
    (SELECT count(*) FROM different) AS distinct_rows,
    count(*) - (SELECT count(*) FROM different) AS duplicate_rows,
    count(DISTINCT user_id) AS users,
    (SELECT count(user_id) FROM clickless) AS bookers_without_click,
    count(*) FILTER (is_booking = 1) AS booking_rows,
    count(*) FILTER (is_booking = 0) AS click_rows,
    sum(weight)::BIGINT AS weighted_events,
    sum(booked_weight)::BIGINT AS booking_events,
    sum(if(is_booking = 0, weight, 0))::BIGINT AS click_events,
    count(*) FILTER (cnt > 1) AS multi_event_rows,
    100 * booking_rows / nullif(row_count, 0) AS booking_row_rate_pct,
    100 * booking_events / nullif(weighted_events, 0) AS booking_event_rate_pct
FROM dated_train_rows
