-- Every event's distance, filled from the first of four levels with five observations.
WITH fills AS (
    SELECT DISTINCT ON (event_id) event_id, imputation_level AS level, median_distance, observations
    FROM distance_groups
    WHERE distance IS NULL AND priority < 4 AND observations >= 5
    ORDER BY event_id, priority
)
SELECT
    event_id,
    orig_destination_distance AS distance_raw,
    coalesce(distance_raw, median_distance) AS distance_filled,
    distance_is_missing AS distance_was_missing,
    level IS NOT NULL AS distance_is_imputed,
    if(distance_is_missing, level, 'observed') AS distance_imputation_level,
    observations AS distance_imputation_support,
    mae AS distance_imputation_mae
FROM wide_events
LEFT JOIN fills USING (event_id)
LEFT JOIN mart_distance_quality ON imputation_level = level AND min_support = 5
