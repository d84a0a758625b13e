-- Per month and dimension, how strongly events concentrate on few values.
WITH volumes AS (
    SELECT date_trunc('month', event_date)::DATE AS month, dimension, sum(weight) AS volume
    FROM dated_train_rows
    UNPIVOT INCLUDE NULLS (value FOR dimension IN (srch_destination_id, hotel_market, hotel_cluster, channel))
    GROUP BY month, dimension, value
)
SELECT
    month, dimension,
    count(*) AS value_count,
    sum(volume)::BIGINT AS events,
    100 * max(volume) / nullif(events, 0) AS top_share_pct,
    sum(volume ** 2) / nullif(events, 0) ** 2 AS hhi
FROM volumes
GROUP BY month, dimension
