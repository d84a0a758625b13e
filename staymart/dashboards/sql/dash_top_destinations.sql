-- The top destinations by bookings and by conversion, over cells of sufficient volume.
WITH kept AS (
    SELECT * FROM eligible_events
    WHERE destination_id IS NOT NULL
    WINDOW cell AS (PARTITION BY year_month, destination_id, hotel_market_id)
    QUALIFY count(*) OVER cell >= 100 AND sum(booked) OVER cell >= 10
), totals AS (
    SELECT destination_id, count(*) AS row_events, sum(booked)::BIGINT AS bookings, bookings / row_events AS conversion
    FROM kept
    GROUP BY destination_id
), lists AS (
    SELECT 'bookings' AS ranking, (row_number() OVER (ORDER BY bookings DESC, destination_id))::INTEGER AS position, *
    FROM totals
    UNION ALL
    SELECT 'conversion', (row_number() OVER (ORDER BY conversion DESC, destination_id))::INTEGER, *
    FROM totals WHERE row_events >= 1000
)
SELECT * FROM lists WHERE position <= 20
