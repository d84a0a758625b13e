-- The session of every eligible event.
SELECT event_id, session_id, 'gap_30m_v1' AS session_rule_version FROM session_events
