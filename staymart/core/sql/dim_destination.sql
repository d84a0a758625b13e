-- Every destination of the logs or of the feature table, with its highest type and its features.
WITH mentions AS (
    SELECT srch_destination_id AS destination_id, srch_destination_type_id AS type_id FROM dated_rows
    UNION ALL
    SELECT srch_destination_id, NULL FROM destinations
)
SELECT * EXCLUDE (srch_destination_id)
FROM (SELECT destination_id, max(type_id) AS destination_type_id FROM mentions GROUP BY destination_id)
LEFT JOIN destinations ON srch_destination_id = destination_id
WHERE destination_id IS NOT NULL
