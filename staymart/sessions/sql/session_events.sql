-- The eligible events, each with the id of the last event at or before it that opened a session.
WITH openers AS (
    SELECT user_id, event_id AS opener_id
    FROM eligible_events
    QUALIFY (epoch(event_ts) - lag(epoch(event_ts)) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) <= 1800)
        IS NOT TRUE
)
SELECT e.*, md5(format('gap_30m_v1|train|{}|{}', e.user_id, opener_id)) AS session_id
FROM eligible_events e
ASOF JOIN openers o ON e.user_id = o.user_id AND e.event_id >= o.opener_id
