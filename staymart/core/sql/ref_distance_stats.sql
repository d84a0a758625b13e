-- The median distance of every group, with its level's hold-out error.
SELECT DISTINCT
    g.imputation_level,
    if(g.imputation_level LIKE 'city%', origin_id, NULL) AS origin_city,
    if(g.imputation_level LIKE 'region%', origin_id, NULL) AS origin_region,
    if(g.imputation_level LIKE 'country%', origin_id, NULL) AS origin_country,
    if(g.imputation_level LIKE '%destination', target_id, NULL) AS destination_id,
    if(g.imputation_level LIKE '%market', target_id, NULL) AS hotel_market,
    if(g.imputation_level LIKE '%hotel_country', target_id, NULL) AS hotel_country,
    median_distance, observations, 5::BIGINT AS minimum_support,
    COLUMNS('^(coverage_pct|mae|.*_absolute_error)$') AS "validation_\1"
FROM distance_groups g
LEFT JOIN mart_distance_quality q ON q.imputation_level = g.imputation_level AND min_support = 5
WHERE observations > 0
