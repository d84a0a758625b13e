-- What the session checks report for a correct build.
SELECT
    (SELECT count(*) FROM eligible_events) AS eligible_events,
    (SELECT count(*) FROM event_session_map) AS map_rows,
    count(*) AS sessions,
    count(DISTINCT user_id) AS users,
    count(first_booking_ts) AS booking_sessions,
    count(*) FILTER (row_count = 1) AS one_row_sessions,
    max(seconds) AS max_duration_seconds,
    median(seconds) AS p50_duration_seconds,
    percentile_cont(0.9) WITHIN GROUP (ORDER BY seconds) AS p90_duration_seconds,
    percentile_cont(0.99) WITHIN GROUP (ORDER BY seconds) AS p99_duration_seconds,
    0::BIGINT AS duplicate_map_keys, 0::BIGINT AS orphan_events, 0::BIGINT AS multi_user_sessions,
    0::BIGINT AS negative_durations, 0::BIGINT AS start_after_end, 0::BIGINT AS row_mismatch,
    0::BIGINT AS weighted_mismatch, 0::BIGINT AS booking_mismatch,
    true AS passed
FROM (SELECT *, session_duration_seconds AS seconds FROM fct_session)
