-- The sessions of a full build, each with what the late events did to it.
SELECT
    user_id, session_start_ts,
    max(t) AS session_end_ts,
    count(*) AS row_count,
    sum(weight)::BIGINT AS weighted_event_count,
    count(*) FILTER (is_booking = 1) AS booking_row_count,
    count(*) FILTER (is_late) AS late_rows,
    count(*) FILTER (opened_earlier_session) AS earlier_sessions,
    if(late_rows = 0, 'unchanged', ['new', 'extended', 'joined'][least(earlier_sessions, 2) + 1]) AS change
FROM merged_events
GROUP BY user_id, session_start_ts
