-- What a correct build of the staging and core layers reports.
WITH sizes (table_name, row_count) AS (
    SELECT 'stg_interaction', count(*) FROM stg_interaction
    UNION ALL SELECT 'stg_destinations', count(*) FROM destinations
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'dim_destination', count(*) FROM dim_destination
    UNION ALL SELECT 'ref_distance_stats', count(*) FROM ref_distance_stats
    UNION ALL SELECT 'fct_event', count(*) FROM fct_event
    UNION ALL SELECT 'fct_booking', count(*) FROM fct_booking
    UNION ALL SELECT dimension, count(*) FROM core_dimensions GROUP BY dimension
)
SELECT
    table_name, if(table_name LIKE 'stg%', 'staging', 'core') AS layer, row_count,
    0::BIGINT AS null_pk, 0::BIGINT AS duplicate_pk_groups, true AS passed
FROM sizes
