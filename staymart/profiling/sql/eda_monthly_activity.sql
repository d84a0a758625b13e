-- Monthly activity and audience of the raw train log.
SELECT
    date_trunc('month', event_date)::DATE AS month,
    count(*) AS row_count,
    sum(weight)::BIGINT AS events,
    sum(booked_weight)::BIGINT AS booking_events,
    100 * booking_events / nullif(events, 0) AS booking_event_rate_pct,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (is_booking = 1) AS bookers
FROM dated_train_rows
GROUP BY month
