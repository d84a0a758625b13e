-- Exact session statistics under four inactivity limits.
WITH paused AS (
    SELECT *, epoch(event_ts) AS t, t - lag(epoch(event_ts)) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
    FROM eligible_events
), opened AS (
    SELECT
        *,
        max(if(pause <= 60 * gap_minutes, NULL, t)) OVER (PARTITION BY gap_minutes, user_id ORDER BY t) AS opened_at
    FROM (SELECT *, unnest([15, 30, 60, 120]) AS gap_minutes FROM paused)
), visits AS (
    SELECT
        gap_minutes, user_id, count(*) AS n, sum(weight)::BIGINT AS weight, max(t) - opened_at AS seconds,
        sum(booked) AS booked, count(DISTINCT destination_id) AS places
    FROM opened
    GROUP BY gap_minutes, user_id, opened_at
)
SELECT
    gap_minutes,
    count(*) AS sessions,
    count(DISTINCT user_id) AS active_users,
    sessions / active_users AS sessions_per_active_user,
    median(n) AS median_rows_per_session,
    median(weight) AS median_weighted_events_per_session,
    median(seconds) AS median_session_duration_seconds,
    percentile_cont(0.9) WITHIN GROUP (ORDER BY seconds) AS p90_session_duration_seconds,
    avg(if(n = 1, 100, 0)) AS one_row_session_share_pct,
    avg(if(booked > 0, 100, 0)) AS booking_session_rate_pct,
    avg(if(places > 1, 100, 0)) AS multi_destination_session_share_pct,
    avg(if(booked > 1, 100, 0)) AS multi_booking_row_session_share_pct
FROM visits
GROUP BY gap_minutes
