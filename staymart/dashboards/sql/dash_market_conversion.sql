-- Hotel markets ranked by volume and by low conversion.
WITH markets AS (
    SELECT
        hotel_market_id, hotel_market, hotel_country,
        count(*) AS row_events,
        sum(weight)::BIGINT AS weighted_events,
        sum(booked)::BIGINT AS bookings,
        sum(booked * weight)::BIGINT AS weighted_bookings,
        weighted_bookings / nullif(weighted_events, 0) AS weighted_conversion,
        row_events >= 100 AND bookings >= 10 AND weighted_events <> 0 AS is_ranked
    FROM eligible_events
    WHERE hotel_market IS NOT NULL
    GROUP BY hotel_market_id, hotel_market, hotel_country
)
SELECT
    * EXCLUDE (is_ranked),
    row_number() OVER (ORDER BY weighted_events DESC, hotel_market_id) AS volume_position,
    if(is_ranked, row_number() OVER (PARTITION BY is_ranked ORDER BY weighted_conversion, hotel_market_id), NULL)
        AS low_conversion_position
FROM markets
