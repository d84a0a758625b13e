-- Monthly segment shares and rates against those of a year before.
WITH mix AS (
    SELECT
        year_month, dimension, segment,
        count(*) AS row_events,
        row_events / sum(count(*)) OVER (PARTITION BY year_month, dimension) AS row_share,
        avg(booked) AS booking_row_rate,
        strftime(min(event_date) - INTERVAL 1 YEAR, '%Y-%m') AS year_before
    FROM eligible_events UNPIVOT INCLUDE NULLS (segment FOR dimension IN (channel, is_mobile, is_package))
    GROUP BY year_month, dimension, segment
)
SELECT
    now.* EXCLUDE (year_before),
    if(now.year_before IN (SELECT year_month FROM mix), now.row_share - coalesce(past.row_share, 0), NULL)
        AS share_change,
    now.booking_row_rate - past.booking_row_rate AS rate_change
FROM mix now
LEFT JOIN mix past
    ON past.year_month = now.year_before
    AND past.dimension = now.dimension
    AND past.segment IS NOT DISTINCT FROM now.segment
