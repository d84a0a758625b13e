-- Recency and frequency quintiles of the bookers.
WITH per_user AS (
    SELECT
        user_id,
        sum(booked)::BIGINT AS bookings,
        min(age) AS days_since_last_event,
        min(age) FILTER (booked = 1) AS days_since_last_booking
    FROM (SELECT *, max(event_date) OVER () - event_date AS age FROM eligible_events)
    GROUP BY user_id
), scores AS (
    SELECT
        user_id,
        (1 + 5 * (rank() OVER (ORDER BY days_since_last_booking DESC) - 1) // count(*) OVER ())::INTEGER
            AS recency_score,
        (1 + 5 * (rank() OVER (ORDER BY bookings) - 1) // count(*) OVER ())::INTEGER AS frequency_score
    FROM per_user
    WHERE bookings > 0
)
SELECT *, if(bookings = 0, 'no_booking', format('R{}F{}', recency_score, frequency_score)) AS segment
FROM per_user
LEFT JOIN scores USING (user_id)
