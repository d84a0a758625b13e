-- The fifteen busiest values of four dimensions, and the concentration of all their values.
WITH volumes AS (
    SELECT dimension, value, sum(weight)::BIGINT AS events
    FROM dated_train_rows
    UNPIVOT INCLUDE NULLS (value FOR dimension IN (srch_destination_id, hotel_market, hotel_cluster, channel))
    GROUP BY dimension, value
)
SELECT
    dimension,
    (row_number() OVER busiest)::INTEGER AS position,
    value, events,
    100 * events / total AS event_share_pct,
    100 * sum(events) OVER busiest / total AS cumulative_share_pct,
    sum(events ** 2) OVER (PARTITION BY dimension) / total ** 2 AS hhi
FROM (SELECT *, nullif(sum(events) OVER (PARTITION BY dimension), 0) AS total FROM volumes)
WINDOW busiest AS (PARTITION BY dimension ORDER BY events DESC, value NULLS LAST)
QUALIFY position <= 15
