-- The destinations whose complete features are also those of another id.
SELECT
    srch_destination_id AS destination_id,
    min(srch_destination_id) OVER twins AS lowest_twin_id,
    count(*) OVER twins AS twin_count
FROM (SELECT srch_destination_id, [*COLUMNS('^d\d+$')] AS features FROM destinations WHERE COLUMNS(*) IS NOT NULL)
WINDOW twins AS (PARTITION BY features)
QUALIFY twin_count > 1
