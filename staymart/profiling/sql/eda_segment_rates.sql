-- Booking rates of product segments with at least 1000 rows.
SELECT
    dimension, segment,
    count(*) AS row_count,
    sum(weight)::BIGINT AS events,
    100 * avg(is_booking) AS booking_row_rate_pct,
    100 * sum(booked_weight) / nullif(events, 0) AS booking_event_rate_pct
FROM dated_train_rows
UNPIVOT INCLUDE NULLS (segment FOR dimension IN (is_mobile, is_package, channel, posa_continent, hotel_continent))
GROUP BY dimension, segment
HAVING row_count >= 1000
