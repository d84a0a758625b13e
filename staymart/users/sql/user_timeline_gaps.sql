-- Bursts, pauses and time between bookings per user.
WITH steps AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY user_id, event_ts) AS burst,
        epoch(event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts))::BIGINT AS pause,
        if(booked, event_date - lag(event_date) OVER (PARTITION BY user_id, booked ORDER BY event_ts), NULL) AS wait
    FROM eligible_events
)
SELECT
    user_id,
    count(*) AS row_events,
    count(DISTINCT event_date) AS active_days,
    row_events - count(DISTINCT event_ts) AS tied_events,
    max(burst) AS largest_burst,
    max(pause) AS max_gap_seconds,
    sum(booked)::BIGINT AS bookings,
    avg(wait) AS avg_days_between_bookings,
    median(wait) AS median_days_between_bookings,
    count(hotel_cluster) FILTER (booked = 1) - count(DISTINCT hotel_cluster) FILTER (booked = 1)
        AS repeat_cluster_bookings
FROM steps
GROUP BY user_id
