-- What the integrity checks report for a correct build.
WITH used AS (
    SELECT check_name, count(id) AS checked_rows, count(DISTINCT id) AS ids
    FROM (SELECT * EXCLUDE (event_id, source_row_id), event_id AS fanout FROM fct_event)
    UNPIVOT INCLUDE NULLS (id FOR check_name IN (COLUMNS('_id$|_key$|fanout')))
    GROUP BY check_name
)
SELECT
    check_name,
    checked_rows,
    CASE
        WHEN check_name LIKE '%date_key' THEN (SELECT count(*) FROM dim_date)
        WHEN check_name = 'destination_id' THEN (SELECT count(*) FROM dim_destination)
        WHEN check_name = 'event_hour_key' THEN 24
        ELSE ids
    END AS reference_rows,
    0::BIGINT AS violations,
    true AS passed
FROM used
