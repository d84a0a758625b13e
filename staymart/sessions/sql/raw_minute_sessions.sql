-- The sessions of the raw train log under four limits, with times cut to minutes.
WITH paused AS (
    SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) AS pause
    FROM (SELECT *, floor(epoch(event_ts) / 60) AS t FROM dated_rows)
    WHERE source_dataset = 'train' AND user_id IS NOT NULL AND t IS NOT NULL
), opened AS (
    SELECT *, max(if(pause <= gap_minutes, NULL, t)) OVER (PARTITION BY gap_minutes, user_id ORDER BY t) AS opened_at
    FROM (SELECT *, unnest([15, 30, 60, 120]) AS gap_minutes FROM paused)
)
SELECT
    gap_minutes,
    count(*) AS row_count,
    coalesce(sum(cnt), 0) AS events,
    max(t) - opened_at AS minutes,
    count(*) FILTER (is_booking = 1) AS bookings,
    count(*) FILTER (is_booking = 0) AS clicks,
    count(DISTINCT srch_destination_id) AS places
FROM opened
GROUP BY gap_minutes, user_id, opened_at
