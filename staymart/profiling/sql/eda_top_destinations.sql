-- The thirty busiest destinations with at least 1000 events.
SELECT (row_number() OVER (ORDER BY events DESC, srch_destination_id NULLS LAST))::INTEGER AS position, *
FROM (
    SELECT
        srch_destination_id,
        count(*) AS row_count,
        sum(weight)::BIGINT AS events,
        sum(booked_weight)::BIGINT AS booking_events,
        100 * booking_events / events AS booking_event_rate_pct,
        count(DISTINCT user_id) AS users,
        count(DISTINCT hotel_cluster) AS hotel_clusters
    FROM dated_train_rows
    GROUP BY srch_destination_id
)
WHERE events >= 1000
QUALIFY position <= 30
