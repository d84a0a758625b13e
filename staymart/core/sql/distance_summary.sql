-- Missing, filled and still unknown distances.
SELECT
    count(*) AS total_rows,
    total_rows - count(distance_raw) AS raw_missing_rows,
    count(distance_imputation_support) AS imputed_rows,
    raw_missing_rows - imputed_rows AS final_missing_rows,
    count(*) FILTER (distance_imputation_level = 'city_destination') AS city_destination_rows,
    count(*) FILTER (distance_imputation_level = 'city_market') AS city_market_rows,
    count(*) FILTER (distance_imputation_level = 'region_destination') AS region_destination_rows,
    count(*) FILTER (distance_imputation_level = 'region_market') AS region_market_rows,
    100 * raw_missing_rows / nullif(total_rows, 0) AS raw_missing_pct,
    100 * imputed_rows / nullif(total_rows, 0) AS imputed_pct,
    100 * count(distance_filled) / nullif(total_rows, 0) AS final_coverage_pct
FROM impute_distance
