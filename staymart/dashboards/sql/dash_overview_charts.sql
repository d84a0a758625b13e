-- The points of the four overview charts.
WITH points (chart, axis_value, value) AS (
    SELECT 'bookings_by_day', date_key, sum(booked) FROM eligible_events GROUP BY date_key
    UNION ALL SELECT 'conversion_by_day', date_key, avg(booked) FROM eligible_events GROUP BY date_key
    UNION ALL SELECT 'bookings_by_channel', channel, sum(booked) FROM eligible_events GROUP BY channel
    UNION ALL (
        SELECT 'top_destinations', destination_id, sum(booked) FROM eligible_events GROUP BY destination_id
        ORDER BY sum(booked) DESC, destination_id NULLS LAST LIMIT 100
    )
)
SELECT chart, axis_value::VARCHAR AS axis_value, value::DOUBLE AS value FROM points
